"""Similar items and tag profiles against plain Python on small made-up logs."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import pandas as pd
import pytest

from feedlens.operators import similarity
from feedlens.operators.interests import device_tag_profile
from feedlens.operators.recommend import _best_items, interest_recommendations
from tests.conftest import frame


def brute_force(acts, top=10):
    devices = defaultdict(set)
    for device, item in acts:
        devices[item].add(device)
    out = []
    for a, of_a in devices.items():
        near = [(-len(of_a & of_b) / len(of_a | of_b), b, len(of_a & of_b)) for b, of_b in devices.items() if a != b and len(of_a & of_b) > 1]
        out += [(a, k + 1, b, shared, -s) for k, (s, b, shared) in enumerate(sorted(near)[:top])]
    return sorted(out)


@pytest.mark.parametrize(("active", "block"), [(1000, 500), (40, 7), (10, 3)])
def test_similar_items_equal_brute_force(spark, active, block):
    rng = random.Random(active)
    acts = [(f"d{rng.randrange(60)}", f"i{int(rng.random() ** 2 * 90)}") for _ in range(900)]
    # Four devices act on most items, and some items have no other device.
    acts += [(f"bot{b}", f"i{k}") for b in range(4) for k in range(130) if rng.random() < 0.9 - b / 10]
    acts += [("lone", "I1"), ("lone", "i1"), *acts[:50]]
    events = spark.createDataFrame(acts, "imei string, content_id string").repartition(4)
    found = similarity.similar_items(events, active=active, block=block).collect()
    assert sorted(tuple(r) for r in found) == brute_force(acts)


def _shuffled_rows(plan) -> int:
    """Rows written by all shuffles of an executed plan."""
    if "QueryStage" in plan.nodeName() or plan.nodeName() == "AdaptiveSparkPlan":
        return _shuffled_rows(plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    return (metric.get().value() if metric.isDefined() else 0) + sum(_shuffled_rows(children.apply(k)) for k in range(children.size()))


def test_similar_items_shuffle_acts_not_pairs(spark):
    devices, items = 40, 500
    acts = spark.range(devices * items).selectExpr(f"concat('d', id % {devices}) imei", f"concat('i', id div {devices}) content_id")
    found = similarity.similar_items(acts)
    assert len(found.collect()) == 10 * items
    # 20,000 acts and ten neighbours for each item, but 124,750 pairs of items.
    assert devices * items <= _shuffled_rows(found._jdf.queryExecution().executedPlan()) < 3 * devices * items


def test_no_neighbours(spark):
    events = spark.createDataFrame([("d", "a"), ("d", "b")], "imei string, content_id string")
    assert similarity.similar_items(events).count() == 0
    assert similarity.similar_items(events.limit(0)).count() == 0
    with pytest.raises(ValueError, match="one device"):
        similarity.similar_items(events, least=1)


def test_tag_profile_with_an_item_on_half_of_all_events(spark, rules):
    rng = random.Random(5)
    names = {"content_click": 1.0, "video_play": 2.0, "content_share": 4.0}
    tags = {"hot": "a:1:x,b:2:y,c:1:z", "i1": "a:2:x,bad,d::n", "i2": "", "i3": None, "i4": "q:T:x::\n,q:t:x:,e:9:y:\n"}
    rows = [(f"d{rng.randrange(9)}", "hot" if k % 2 else f"i{rng.randrange(6)}", rng.choice(list(names)), "0", 1) for k in range(400)]
    events = spark.createDataFrame(rows, "imei string, content_id string, event_name string, rate string, time long")
    versions = spark.createDataFrame(list(tags.items()), "content_id string, tag string")
    # An entry that ends in a line break has a fourth field, so it is no tag.
    ids = {"hot": {"1", "2"}, "i1": {"2", ""}, "i4": {"t"}}
    count, weight = Counter(), Counter()
    for device, item, name, *_ in rows:
        for tag in ids.get(item, ()):
            count[device, tag] += 1
            weight[device, tag] += names[name]
    device_sum, tag_sum, total = Counter(), Counter(), sum(weight.values())
    for (device, tag), w in weight.items():
        device_sum[device] += w
        tag_sum[tag] += w
    found = {(r.imei, r.tag_id): r for r in device_tag_profile(events, rules, versions).collect()}
    assert set(found) == set(weight)
    for (device, tag), r in found.items():
        share = weight[device, tag] / device_sum[device]
        assert (r.events, r.weight) == (count[device, tag], weight[device, tag])
        assert r.share == pytest.approx(share) and r.lift == pytest.approx(share / (tag_sum[tag] / total))


def test_profile_without_weight(spark):
    rules = frame(spark, "event_rules", [("seen", "content_id", "1", 0.0)])
    events = spark.createDataFrame([("d", "a", "seen", "0", 1)], "imei string, content_id string, event_name string, rate string, time long")
    versions = spark.createDataFrame([("a", "x:1:n")], "content_id string, tag string")
    (row,) = device_tag_profile(events, rules, versions).collect()
    assert (row.events, row.weight, row.share, row.lift) == (1, 0.0, None, None)


@pytest.mark.parametrize("blocks", [(8192, 32_768), (5, 40)])
def test_recommendations_equal_brute_force(spark, blocks):
    rng = random.Random(blocks[0])
    # Every item has tag 0; the last tag is on one item only.
    tags = {f"i{k}": sorted({0, *(rng.randrange(1, 9) for _ in range(rng.randrange(4)))} | ({9} if k == 7 else set())) for k in range(150)}
    times = {c: f"201807{rng.randrange(1, 9):02}000000" for c in tags}
    pool = spark.createDataFrame([(c, times[c], ",".join(f"x:{t}:n" for t in tags[c])) for c in tags] + [("bare", "20180701", None)], "content_id string, publish_time string, tag string")
    weights = {(f"d{d}", t): rng.choice([0.0, 0.5, 1.0, 3.0]) for d in range(30) for t in rng.sample(range(12), 4)}
    acts = {(f"d{rng.randrange(30)}", f"i{rng.randrange(200)}") for _ in range(400)} | {("d3", c) for c in list(tags)[:140]}
    idf = {t: math.log(len(tags) / sum(t in x for x in tags.values())) for t in range(10)}
    expected = []
    for device in {d for d, _ in weights}:
        mine = {t: w * idf[t] for (d, t), w in weights.items() if d == device and t in idf}
        length = math.sqrt(sum(x * x for x in mine.values()))
        scored = []
        for c, on in tags.items():
            norm = math.sqrt(sum(idf[t] ** 2 for t in on)) * length
            score = round(sum(mine.get(t, 0) * idf[t] for t in on) / norm, 9) if norm else 0
            if score > 0 and (device, c) not in acts:
                scored.append((-score, -int(times[c]), c))
        expected += [(device, k + 1, c, -s) for k, (s, _, c) in enumerate(sorted(scored)[:10])]
    found = interest_recommendations(
        spark.createDataFrame([(d, str(t), w) for (d, t), w in weights.items()], "imei string, tag_id string, weight double"),
        spark.createDataFrame(list(acts), "imei string, content_id string"), pool, 10, *blocks,
    ).collect()
    assert sorted((r.imei, r.rank, r.content_id) for r in found) == sorted(e[:3] for e in expected)
    assert sorted(r.score for r in found) == pytest.approx(sorted(e[3] for e in expected), abs=2e-9)
    assert len({r.content_id for r in found}) > 30


def test_memory_does_not_grow_with_the_number_of_tags():
    """Items that share no tags need no table of all items by all tags (here 72 MB)."""
    items = pd.DataFrame({"content_id": [f"i{k}" for k in range(3000)], "publish_time": "20180701", "tags": [[str(k)] for k in range(3000)], "shares": [[1.0]] * 3000})
    devices = pd.DataFrame({"imei": ["d", "e"], "tags": [["5"], ["7", "9"]], "shares": [[1.0], [0.6, 0.8]], "acted": [[], ["i9"]]})
    tracemalloc.start()
    found = _best_items(10)(devices, items)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[["imei", "content_id", "score"]].values.tolist() == [["d", "i5", 1.0], ["e", "i7", 0.6]]
    assert peak < 20_000_000
