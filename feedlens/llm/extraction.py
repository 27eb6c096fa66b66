"""Main text of pages by deducing each site's template.

A page is a sequence of tokens: its structural tags and its text blocks, each
under the path of tags, classes and ids around it. Over the pages of one host,
each token has an occurrence vector: how often each page holds it. Tokens with
equal vectors on enough pages form an equivalence class. The class on every page
is the frame of the template, and the gaps between its tokens are the slots.
Other classes belong to the template where their tokens keep their order and
stay in one slot. Pages with equal text count once, so copied articles do not
look like a template. What the template does not hold is filled anew by each
page; of that, parts that serve other ends are left out, and the rest is the main
text. Vectors are compared by commutative hashes, so Spark sums them up without
bringing a host's pages together.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.graph import stored
from feedlens.llm.urls import host_of

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
#: Tags that neither hold text of their own nor begin a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark output picture q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks that end when their next of kind begins.
_SELF_ENDING = frozenset("p li dt dd tr td th option".split())
_ASIDE_TAGS = frozenset("nav header footer aside form button dialog head menu".split())
#: Parts of class, id and role names that mark what is not the article.
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|commentlist|cookies?|consent|disqus|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|alert|popup|promo\w*|related|replies|responses|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget|contentinfo|complementary|search)(?=$|[\s_-])",
    re.I,
)
_MAIN = re.compile(r"/(?:article|main)\b")


def _aside(tag: str, attributes: str) -> bool:
    if tag in _ASIDE_TAGS:
        return True
    for key, *values in _NAMED.findall(attributes) if attributes else ():
        value = "".join(values)
        if key.lower() == "hidden" or (key.lower() == "aria-hidden" and value == "true") or (key.lower() == "style" and "display:none" in value.replace(" ", "")):
            return True
        if key.lower() in ("class", "id", "role") and _ASIDE_NAMES.search(value):
            return True
    return False


def blocks(page: str) -> list[tuple[str, bool, str]]:
    """Text blocks of a page in order: path of block tags with their classes, whether it serves other ends, text.

    Tags and names tell which elements serve other ends, but never of one that holds the article: the
    outermost article or main element with the most text. Nor does a form around all text of a page.
    """
    # Of each open element: tag, path, the marked elements that it is in, and its article's number (0: none).
    stack: list[tuple[str, str, tuple[int, ...], int]] = [("", "", (), 0)]
    found: list[tuple[str, tuple[int, ...], str]] = []
    articles: list[tuple[int, tuple[int, ...]]] = [(0, ())]
    parts, at, marked, forms = [], 0, 0, set()

    def block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, path, marks, article = stack[-1]
            found.append((path, marks, text))
            if article:
                articles[article] = articles[article][0] + len(text), articles[article][1]

    for token in _TOKEN.finditer(page):
        parts.append(page[at : token.start()])
        at = token.end()
        if token[3] is None:
            continue
        end, tag, attributes = token[2], token[3].lower(), token[4]
        if tag == "br":
            parts.append(" ")
        elif tag in _INLINE and not (attributes and not end and _aside(tag, attributes)):
            if not end or stack[-1][0] != tag:
                continue
            block()
            stack.pop()
        elif end:
            block()
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), None)
            if depth:
                del stack[depth:]
        else:
            block()
            if tag in _VOID:
                continue
            if stack[-1][0] == "p" or (tag in _SELF_ENDING and stack[-1][0] == tag):
                stack.pop()
            names = " ".join(sorted("".join(v) for k, *v in _NAMED.findall(attributes) if k.lower() in ("class", "id"))) if attributes else ""
            _, path, marks, article = stack[-1]
            if tag not in ("html", "body") and _aside(tag, attributes):
                marked += 1
                marks = (*marks, marked)
                if tag == "form":
                    forms.add(marked)
            if tag in ("article", "main") and not article:
                article = len(articles)
                articles.append((0, marks))
            stack.append((tag, f"{path}/{tag}" + f"[{names}]" * bool(names), marks, article))
    parts.append(page[at:])
    block()
    around = set(max(articles, key=lambda a: a[0])[1])
    around |= forms.intersection(*(marks for _, marks, _ in found))
    return [(path, not around.issuperset(marks), text) for path, marks, text in found]


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) >> 1


#: Tokens before and after everything else on a page.
_BEGIN, _END = 0, 2


def _text_token(path: str, text: str) -> int:
    """A text under its path. Odd if it has several words: these are tokens with equal vectors, so a class by themselves."""
    return _hash(f"{path} {text}") & ~1 | (" " in text)


def _outlines(pages: DataFrame) -> DataFrame:
    """``(host, tokens)``: paths and texts in the order of the page, once for all pages of a host with equal text.

    Parts that serve other ends are left out, so copies of an article among other menus are equal.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[t for path, aside, text in blocks(page.as_py()) if not aside for t in (_hash(path) & ~1, _text_token(path, text))] for page in batch[1]]
            yield pa.record_batch([batch[0], pa.array([[_BEGIN, *x, _END] if x else None for x in found], pa.list_(pa.int64()))], ["host", "tokens"])

    return pages.select("host", "html").mapInArrow(run, "host string, tokens array<long>").where("tokens is not null").distinct()


def _vectors(outlines: DataFrame) -> DataFrame:
    """``(host, token, pages, vector, first)``: in how many pages a token occurs, its vector's hash, and its place on the first page that has it.

    A vector's hash is a sum over pages, so partial sums add up. Tokens with equal vectors have the same first page.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple[str, int], list] = {}
            for host, tokens in zip(batch[0].to_pylist(), batch[1], strict=True):
                tokens = tokens.values.to_numpy()
                own = xxhash.xxh64_intdigest(tokens.tobytes()) >> 1
                tokens = tokens.tolist()
                places = dict(zip(reversed(tokens), range(len(tokens) - 1, -1, -1), strict=True))
                for token, n in Counter(tokens).items():
                    cell = sums.setdefault((host, token), [0, 0, (own, places[token])])
                    cell[0] += 1
                    cell[1] = (cell[1] + (own * (2 * n + 1) & 0xFFFFFFFFFFFF)) & ((1 << 62) - 1)
                    cell[2] = min(cell[2], (own, places[token]))
            columns = [[h for h, _ in sums], [t for _, t in sums], *([c[k] for c in sums.values()] for k in (0, 1)), *([c[2][k] for c in sums.values()] for k in (0, 1))]
            yield pa.record_batch([pa.array(c, pa.int64() if k else pa.string()) for k, c in enumerate(columns)], ["host", "token", "pages", "vector", "page", "place"])

    found = outlines.mapInArrow(run, "host string, token long, pages long, vector long, page long, place long")
    return found.groupBy("host", "token").agg(
        F.sum("pages").alias("pages"), F.sum(F.col("vector").cast("decimal(38,0)")).alias("vector"), F.min(F.struct("page", "place")).alias("first")
    )


def _in_order(keys: list) -> set[int]:
    """Places of a longest rising part of ``keys``."""
    ends, at, before = [], [], []
    for k, key in enumerate(keys):
        n = bisect_left(ends, key)
        before.append(at[n - 1] if n else -1)
        ends[n:n + 1], at[n:n + 1] = [key], [k]
    out, k = set(), at[-1] if at else -1
    while k >= 0:
        out.add(k)
        k = before[k]
    return out


def slots(tokens: list[int], classes: list[list[int]]) -> dict[int, int]:
    """The slot of each token of ``classes`` on a page: how many tokens of the first class, the frame, come before it.

    Tokens that break the order of their class, or occur in several slots, have -1.
    """
    known = {t: (c, k) for c, members in enumerate(classes) for k, t in enumerate(members)}
    seen, parts = Counter(), defaultdict(list)
    for place, token in enumerate(tokens):
        if token in known:
            c, k = known[token]
            parts[c].append(((seen[token], k), place, token))
            seen[token] += 1
    out, frame = {}, []
    for c in sorted(parts):
        good = _in_order([key for key, *_ in parts[c]])
        if not c:
            frame = [(place, key[1] + 1) for k, (key, place, _) in enumerate(parts[c]) if k in good]
        for k, (key, place, token) in enumerate(parts[c]):
            before = bisect_left(frame, (place,))
            slot = (key[1] if not c else frame[before - 1][1] if before else 0) if k in good else -1
            out[token] = slot if out.get(token, slot) == slot else -1
    return out


def _slots(outlines: DataFrame, classes: DataFrame) -> DataFrame:
    """``(host, token, slot, n)``: on how many pages a token of the host's classes is in a slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for host, tokens, members in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found.update((host, t, slot) for t, slot in slots(tokens, members).items())
            yield pa.record_batch([pa.array([x[k] for x in found], pa.int64() if k else pa.string()) for k in range(3)] + [pa.array(found.values(), pa.int64())], ["host", "token", "slot", "n"])

    joined = outlines.join(classes, "host").select("host", "tokens", "classes")
    return joined.mapInArrow(run, "host string, token long, slot long, n long").groupBy("host", "token", "slot").agg(F.sum("n").alias("n"))


def site_templates(pages: DataFrame, min_pages: int = 4, min_share: float = 0.3, nearly_all: float = 0.9) -> DataFrame:
    """``(host, always, often)``: tokens of each host's template, from ``(host, html)``.

    A class belongs to it if it has several tokens and is on at least ``min_pages``
    pages and ``min_share`` of the host's. Its tokens keep their order and slot
    on the share ``nearly_all`` of their pages. ``always`` has those on that share of all pages.
    Hosts with fewer than ``min_pages`` different pages have no row.
    """
    outlines = stored(_outlines(pages), "extraction")
    sizes = outlines.groupBy("host").agg(F.count("*").alias("all")).where(F.col("all") >= min_pages)
    tokens = _vectors(outlines).where(F.col("pages") >= min_pages).join(sizes, "host").where(F.col("pages") >= min_share * F.col("all"))
    several = F.sum(F.lit(1) + F.col("token").bitwiseAND(1)) > 1
    members = F.array_sort(F.collect_list(F.struct("first", "token")))["token"]
    classes = tokens.groupBy("host", "all", "pages", "vector").agg(members.alias("tokens"), several.alias("several")).where("several")
    classes = stored(classes.select("host", "all", "pages", "vector", "tokens"), "extraction")
    frame_first = F.array_sort(F.collect_list(F.struct((~F.array_contains("tokens", F.lit(_BEGIN))).alias("other"), "vector", "tokens")))["tokens"]
    places = _slots(outlines, classes.groupBy("host").agg(frame_first.alias("classes")))
    steady = places.where("slot >= 0").groupBy("host", "token").agg(F.max("n").alias("n"))
    kept = classes.select("host", "all", "pages", F.explode("tokens").alias("token")).join(steady, ["host", "token"]).where(F.col("n") >= nearly_all * F.col("pages"))
    everywhere = F.col("pages") >= nearly_all * F.col("all")
    return kept.groupBy("host").agg(*(F.array_sort(F.collect_list(F.when(on, F.col("token")))).alias(name) for name, on in (("always", everywhere), ("often", ~everywhere))))


def main_text(page: str, always: frozenset[int] | None, often: frozenset[int] = frozenset()) -> str:
    """What the page fills into its site's template, joined by one space; ``always`` is None if the template is unknown.

    Texts that only some pages share are template outside the article's element,
    but not inside it, nor on a page that has nothing else. Without a template, the element alone
    tells the article.
    """
    found = [(bool(_MAIN.search(path)), _text_token(path, text), text) for path, aside, text in blocks(page) if not aside]
    if always is None:
        return " ".join(text for _, _, text in [x for x in found if x[0]] or found)
    own = [x for x in found if x[1] not in always]
    return " ".join(text for _, _, text in [x for x in own if x[0] or x[1] not in often] or own)


def extract_text(pages: DataFrame, **options) -> DataFrame:
    """``(page_id, url, text)`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    A null or empty html, and a page without article text, give an empty text.
    Pages lose the blocks that their host's template repeats; hosts with few
    pages have no template. Options are those of `site_templates`.
    """
    pages = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    templates = stored(site_templates(pages, **options), "extraction")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            texts = []
            for page, *template in zip(batch[2], batch[3], batch[4], strict=True):
                template = [t.values.to_numpy() if t.is_valid else None for t in template]
                key = tuple(None if t is None else t.tobytes() for t in template)
                if key not in known:
                    known = {key: [None if t is None else frozenset(t.tolist()) for t in template]}
                texts.append(main_text(page.as_py(), *known[key]))
            yield pa.record_batch([batch[0], batch[1], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = dict(pages.dtypes)["page_id"]
    return pages.join(templates, "host", "left").select("page_id", "url", "html", "always", "often").mapInArrow(run, f"page_id {kind}, url string, text string")
