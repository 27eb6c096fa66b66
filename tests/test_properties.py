"""Column expressions against plain-Python versions of the same rules, on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions.columns import int_part, numeric_version_gate, strip_control
from feedlens.operators import items as I
from feedlens.operators import report as R
from feedlens.sources.tables import read_table

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def java_split(s: str, sep: str) -> list[str]:
    """String.split on a one-character separator: trailing empty fields are dropped."""
    if sep not in s:
        return [s]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tags_by_hand(tag):
    out = []
    if tag is None:
        return out
    for entry in java_split(tag, ","):
        f = java_split(entry, ":")
        if len(f) == 3:
            out.append((f[0] + "#" + f[1], f[1], f[2]))
    return out


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab1:, ", max_size=14)), min_size=1, max_size=40))
def test_tag_parsing(spark, tags):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(tags)], "content_id string, tag string")
    got = sorted((int(r.content_id), r.tag_code, r.tag_id, r.tag_name) for r in I.item_tags(df).collect())
    want = sorted((i, *x) for i, t in enumerate(tags) for x in tags_by_hand(t))
    assert got == want


_INT = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0b\f\r]*$")


def int_part_by_hand(s):
    m = _INT.match(s) if s is not None else None
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0129.+- \tx", max_size=12)), min_size=1, max_size=40))
def test_int_part(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    assert [r[0] for r in df.select(int_part(F.col("s"))).collect()] == [int_part_by_hand(v) for v in values]


def numeric_gate_by_hand(v, minimum=(1, 0, 7)):
    if v is None or v == "":
        return None
    parts = v.split(".")
    if not all(re.fullmatch(r"[0-9]{1,30}", p) for p in parts):
        return None
    nums = [int(p) for p in parts] + [0] * max(0, len(minimum) - len(parts))
    return nums >= list(minimum)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0179.x", max_size=9)), min_size=1, max_size=40))
def test_numeric_version_gate(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(numeric_version_gate(F.col("v"))).collect()]
    assert got == [numeric_gate_by_hand(v) for v in values]


@SETTINGS
@given(st.lists(st.text(alphabet="a \t\x00\x1f\x20b", max_size=8), min_size=1, max_size=30))
def test_strip_control(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    chars = "".join(chr(i) for i in range(33))
    assert [r[0] for r in df.select(strip_control(F.col("s"))).collect()] == [v.strip(chars) for v in values]


def test_report_does_not_depend_on_partitioning(spark, sf001):
    raw = read_table(spark, sf001, "raw_events")
    arms = read_table(spark, sf001, "report_arms")
    one = R.daily_ab_report(raw.repartition(1), arms, "20180702").collect()
    many = R.daily_ab_report(raw.repartition(13), arms, "20180702").collect()
    assert one == many
    by_name = {r.name: r for r in one}
    assert all(by_name["app"].pv >= r.pv for r in one)


def components_by_hand(rows):
    """Union-find over the ids seen together on a row; identity = smallest node of the group."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in rows:
        nodes = [n for n in ids if n is not None]
        for n in nodes:
            parent.setdefault(n, n)
        for a, b in zip(nodes, nodes[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


ids = st.one_of(st.none(), st.sampled_from([f"{i}" for i in range(8)]))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(ids, ids, ids), min_size=1, max_size=25))
def test_identity_components_match_union_find(spark, triples):
    from feedlens.operators.identity import device_identity_components
    from tests.conftest import frame, raw_row

    # Made-up device ids: small numbers, so random rows chain into larger groups.
    rows = [raw_row(umid=u and f"u{u}", imei=i and f"I{i}", ios=s and f"S{s}") for u, i, s in triples]
    nodes = [
        tuple(n for n in (u and f"umid:u{u}", i and f"imei:i{i}", s and f"ios:s{s}"))
        for u, i, s in triples
    ]
    got = {r.node: r.identity for r in device_identity_components(frame(spark, "raw_events", rows)).collect()}
    assert got == components_by_hand(nodes)
