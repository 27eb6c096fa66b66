"""URL verdicts, archives, main text and vector groups on small made-up tables."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import embeddings, extraction, urls, warc
from feedlens.llm.graph import forest
from feedlens.sources.storage import shared_dir

RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}


def test_rules_and_parts_of_urls(spark):
    cases = [
        ("http://WWW.Example.ORG/es/1?x#y", "www.example.org", "/es/1", "example.org/es/", "block"),
        ("https://a.org/ES/", "a.org", "/ES/", "org/", "allow"),
        ("https://a.org?x=/es/", "a.org", "", None, None),
        ("x://notorg/", "notorg", "/", None, None),
        ("http://example.com/de/9#t", "example.com", "/de/9", "com/de/", "block"),
        ("no scheme/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(k, c[0], "h") for k, c in enumerate(cases)], "page_id long, url string, host string")
    found = {r.page_id: r for r in urls.judge_urls(pages, RULES).collect()}
    for k, (_, host, path, rule, verdict) in enumerate(cases):
        assert (found[k].host, found[k].path, found[k].rule) == (host, path, rule)
        assert found[k].verdict == verdict if verdict else found[k].verdict in ("allow", "block")
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in urls.judge_urls(pages, {}).collect()} == {"allow"}


def test_unruled_urls_follow_the_likelier_model(spark):
    rng = random.Random(1)
    good, bad = ("garden", "museum", "lake"), ("winbig", "pillz", "xbets")
    rows = [(k, f"http://{rng.choice(good if k % 2 else bad)}{rng.randrange(99)}.{'org' if k % 2 else 'com'}/{'en' if k % 2 else 'de'}/{k}") for k in range(400)]
    rows += [(1000, "http://garden7.net/en/5"), (1001, "http://xbets3.net/de/5")]
    found = {r.page_id: r.verdict for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    assert (found[1000], found[1001]) == ("allow", "block")


def test_url_scores_equal_a_plain_model(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcé😀") for _ in range(rng.randrange(5)))
    given = [(f"{x}.{'org' if k % 2 else 'com'}/de/?q={'ok' if k % 2 else 'spam'}{word()}", k % 2) for k, x in enumerate(word() + str(k) for k in range(60))]
    free = ["x.net/v?q=ok", "x.net/v?q=spam", "x.net/v#" + "long" * 25_000]
    rows = [(k, f"http://{u}") for k, u in enumerate([*(u for u, _ in given), *free])] + [(90, "no scheme?q=spam"), (91, "http://x.net/v?q=ok"), (92, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("key", F.lit("k"))
    found = {r.page_id: r for r in urls.judge_urls(pages, RULES).collect()}
    keys = {r.u: r.k for r in spark.createDataFrame([(u,) for u, _ in given], "u string").select("u", F.xxhash64("u").alias("k")).collect()}
    counts = ({}, {})
    for u, accepted in given:
        for k in range(len(u) if keys[u] % 4 else 0):
            for n in range(5):
                context = ("\u0002" * 4 + u)[k + 4 - n : k + 4]
                for key in ((context, u[k]), (context, None)):
                    counts[accepted][n, *key] = counts[accepted].get((n, *key), 0) + 1

    def chance(accepted, text, k):
        p = 1 / 256
        for n in range(5):
            context = text[k - n : k]
            p = (counts[accepted].get((n, context, text[k]), 0) + 2 * p) / (counts[accepted].get((n, context, None), 0) + 2)
        return p

    for k, url in rows[:-1]:
        text = "\u0002" * 4 + url.removeprefix("http://")
        expected = np.mean([np.log(chance(1, text, at) / chance(0, text, at)) for at in range(4, len(text))])
        assert found[k].score == pytest.approx(expected, abs=1e-9)
    assert found[60].score == found[91].score > 0 > found[61].score and found[92].score == 0
    assert (found[60].verdict, found[61].verdict) == ("allow", "block")


def test_archives_round_trip_in_global_order(spark):
    rng = random.Random(2)
    bodies = ["", None, "<p>é</p>", "x" * 100_000, *(f"<p>{k}</p>" for k in range(20))]
    rows = [(k, rng.choice(["http://b.org/1", "http://a.b.org/2 é", None, "http://c.com/\n"]), rng.choice(bodies), "t") for k in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured string").repartition(5)
    found = warc.capture_index(warc.write_archives(pages), entries_per_cut=60).orderBy("cut", "place").collect()
    largest = {}
    for k, _, html, _ in rows:
        largest[html or ""] = k
    assert len(found) == 300 and len({r.cut for r in found}) > 1
    assert [(r.url_key, r.captured) for r in found] == sorted((r.url_key, r.captured) for r in found)
    for r in found:
        payload = (rows[r.page_id][2] or "").encode()
        kept = largest[rows[r.page_id][2] or ""]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if kept == r.page_id else ("revisit", kept))
    assert warc.capture_index(warc.write_archives(pages.limit(0))).count() == 0


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7])
def test_loser_tree_merges_runs(runs):
    rng = random.Random(runs)
    parts = [sorted((str(rng.randrange(9)), "t", rng.randrange(99)) for _ in range(rng.randrange(6))) for _ in range(runs)]
    assert list(warc.merge_runs(parts)) == sorted(x for p in parts for x in p)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Head &amp; line</h1><p>One <b>bold</b>er<br>word %s</p><div class="ad">Buy</div><p>Two
 &lt;p&gt;  &eacute;</p><section id="comments"><p>Nice post</p></section></article>
<aside>More</aside><form><label>Mail</label></form><footer>&copy; x</footer></body></html>"""
PLAIN = "<html><body><div>Welcome to the site</div><div>Story number %s</div><div>All rights kept</div></body></html>"


def test_main_text(spark):
    rows = [(k, "http://a.org/", PAGE % k) for k in range(5)] + [(10 + k, "http://b.org/", PLAIN % k) for k in range(8)]
    rows += [(20, "http://a.org/", None), (21, None, ""), (22, "x", "<article"), (23, "x", "bare text"), (24, "http://a.org/", "<article>" + "<p>w</p>" * 20_000)]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string").repartition(3)
    found = {r.page_id: r.text for r in extraction.extract_text(pages).collect()}
    assert [found[k] for k in range(5)] == [f"Head & line One bolder word {k} Two <p> é" for k in range(5)]
    assert [found[10 + k] for k in range(8)] == [f"Story number {k}" for k in range(8)]
    assert (found[20], found[21], found[23], len(found[24])) == ("", "", "bare text", 39_999)
    assert extraction.extract_text(pages.limit(0)).count() == 0


def _texts(spark, bodies):
    pages = spark.createDataFrame([(k, "http://a.org/", f"<html><body>{b}</body></html>") for k, b in enumerate(bodies)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extraction.extract_text(pages.repartition(3)).collect()}
    return [found[k] for k in range(len(bodies))]


def test_template_decides_inside_and_outside_the_article(spark):
    page = "<div class='lead'>Lead of {0}</div><article><p>Story {0}</p><div class='hint'>Read this in our app</div><p>End {0}</p></article>"
    assert _texts(spark, [page.format(k) for k in range(6)]) == [f"Lead of {k} Story {k} End {k}" for k in range(6)]


def test_copied_articles_are_no_template(spark):
    page = "<nav>Menu {1}</nav><div>Welcome to the site</div><div>Story number {0}</div><div>It ends with {0}</div><div>All rights kept</div>"
    numbers = [*range(6), *[99] * 6]
    assert _texts(spark, [page.format(n, k) for k, n in enumerate(numbers)]) == [f"Story number {n} It ends with {n}" for n in numbers]


def _kept(page):
    return " ".join(text for _, aside, text in extraction.blocks(page) if not aside)


@pytest.mark.parametrize("around", [
    "<body class='single has-sidebar'>{}</body>", "<div class='page header-fixed'>{}</div>", "<form id='aspnetForm'>{}</form>",
    "<article class='post social-share-on'>{}</article>",
])
def test_names_around_the_article_do_not_drop_it(around):
    story = "<h2>Lead</h2><article><p>A long story.</p><div class='ad'>Buy</div><p>Its end.</p></article>"
    others = "<aside><article>Other</article></aside>", "<section id='comments'><article>Nice</article></section><footer>Us</footer>"
    assert _kept(around.format(story)) == "Lead A long story. Its end."
    assert _kept(around.format(story.join(others))) == "Lead A long story. Its end."


def test_pages_without_an_article_element():
    assert _kept("<form id='f'><p>All in</p><nav>Menu</nav><p>a form</p></form>") == "All in a form"
    assert _kept("<body class='menu'><p>Text</p><form>Mail</form></body>") == "Text"
    assert _kept("<nav>Menu</nav>") == _kept("") == ""


def test_slots_of_classes_in_and_out_of_order():
    frame, other = [0, 10, 12, 2], [20, 22]
    assert extraction.slots([0, 10, 20, 22, 12, 2], [frame, other]) == {0: 0, 10: 1, 12: 2, 2: 3, 20: 2, 22: 2}
    found = extraction.slots([0, 10, 22, 20, 12, 20, 2], [frame, other])
    assert found[20] == -1 and found[10] == 1


@pytest.mark.parametrize(("size", "part"), [(64, 1024), (16, 40), (2, 30)])
def test_vector_links_equal_brute_force(spark, size, part):
    rng = np.random.default_rng(size)
    base = rng.standard_normal((60, size))
    crowd = base[0] + 0.07 * rng.standard_normal((120, size)) * np.linalg.norm(base[0]) / np.sqrt(size) * 1.4
    near = base[:40] + 0.1 * rng.standard_normal((40, size))
    vectors = np.concatenate((base, crowd, near, base[:9], np.zeros((2, size)))).astype(np.float32)
    labels = [0 if 60 <= k < 180 else int(k % 3) for k in range(len(vectors))]
    rows = [(k, v.tolist(), lab) for k, (v, lab) in enumerate(zip(vectors, labels, strict=True))]
    rows += [(900, None, 1), (901, [float("nan")] * size, 1), (902, [None] * size, 1), (903, vectors[0].tolist(), None), (904, [], 1), (905, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit(1)).repartition(4)
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(table, part=part).collect()}
    x = vectors.astype(np.float64)
    lengths = np.linalg.norm(x, axis=1)
    with np.errstate(all="ignore"):
        links = ((x @ x.T) / np.outer(lengths, lengths) >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(links, False)
    roots = forest(np.argwhere(links).tolist())
    assert found == {k: (int(links[k].sum()), roots.get(k, k)) for k in range(len(x))} | {k: (0, k) for k in range(900, 906)}
    assert embeddings.near_duplicates(table.limit(0)).count() == 0


def test_vectors_are_stored_once(spark):
    folder = Path(shared_dir(spark).removeprefix("file:")) / "feedlens" / "embeddings"
    before = set(folder.glob("*"))
    vectors = np.random.default_rng(3).standard_normal((600, 64)).astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    assert embeddings.near_duplicates(table).where("n_links > 0").count() == 0
    assert sum(spark.read.parquet(str(path)).count() for path in set(folder.glob("*")) - before) == 600
