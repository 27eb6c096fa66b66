"""The streamed item pool equals the daily build, whatever arrives first and wherever it stops."""

import pytest

from feedlens.functions.dates import lookback_start
from feedlens.plans.items import pool
from feedlens.sources.snapshots import merge_batch, read_current, replace_keys
from feedlens.sources.tables import read_table
from feedlens.streaming.pool import stream_item_pool
from tests.conftest import frame


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("ahead", ["item_log", "author_status"])
def test_stream_equals_build_whichever_runs_ahead(spark, sf001, workdir, ahead):
    tables, where = f"{workdir}/tables", {"location": f"{workdir}/pool", "checkpoint": f"{workdir}/ckpt"}
    read_table(spark, sf001, "ban_list").write.parquet(f"{tables}/ban_list.parquet")
    logs = {name: read_table(spark, sf001, name) for name in ("item_log", "author_status")}
    for name, log in logs.items():
        (log.repartition(2) if name == ahead else log.limit(0)).write.parquet(f"{tables}/{name}.parquet")
    early = stream_item_pool(spark, tables, "20180620120000", max_files_per_trigger=1, **where)
    assert rows(early) == rows(pool(spark, tables, "20180620120000"))
    for name, log in logs.items():
        # What ran behind arrives, and some rows of the other log come again.
        (log if name != ahead else log.sample(0.2, seed=1)).write.mode("append").parquet(f"{tables}/{name}.parquet")
    # The same call goes on from its checkpoint at a later time.
    expected = rows(pool(spark, sf001, "20180705120000"))
    assert rows(stream_item_pool(spark, tables, **where)) == expected and expected
    # Without new rows the pool still follows the time, forward and back.
    assert rows(stream_item_pool(spark, tables, "20180925000000", **where)) == rows(pool(spark, sf001, "20180925000000"))
    assert rows(stream_item_pool(spark, tables, **where)) == expected


def test_scheduled_and_old_items_follow_the_time(spark, workdir):
    # Made-up items: one due on the next day, one whose newest version arrived before the older one.
    def item(cid, published, arrived, author="a1"):
        return (cid, "video", author, "n", "ch", published, arrived + "0000", "", "1", arrived)

    log = [item("due", "2018-07-06 00:00:00", "2018070100"), item("old", "2018-04-02 00:00:00", "2018040400"), item("old", "2018-04-01 00:00:00", "2018050100")]
    tables, where = f"{workdir}/t", {"location": f"{workdir}/pool", "checkpoint": f"{workdir}/c"}
    frame(spark, "item_log", log).write.parquet(f"{tables}/item_log.parquet")
    frame(spark, "author_status", [("a1", "1", "1530000000000")]).write.parquet(f"{tables}/author_status.parquet")
    frame(spark, "ban_list", []).write.parquet(f"{tables}/ban_list.parquet")
    at = lambda as_of: {r.content_id: r.publish_time[:8] for r in stream_item_pool(spark, tables, as_of, **where).collect()}
    assert lookback_start("20180704000000") == "2018040400"
    assert at("20180704000000") == {"old": "20180402"}
    assert at("20180706000000") == {"old": "20180401", "due": "20180706"}
    # The author is banned, then allowed again; then a ban with an older time arrives late.
    for status, time, expected in (("0", "1531000000000", {}), ("1", "1532000000000", {"old", "due"}), ("2", "1531500000000", {"old", "due"})):
        frame(spark, "author_status", [("a1", status, time)]).write.mode("append").parquet(f"{tables}/author_status.parquet")
        assert set(at("20180706000000")) == set(expected)


def test_merges_rewrite_only_their_buckets(spark, workdir):
    from pathlib import Path

    schema, loc = "k string, v int", f"{workdir}/state"
    newest = lambda df: df.groupBy("k").agg({"v": "max"}).withColumnRenamed("max(v)", "v")
    merge_batch(spark, loc, "all", spark.createDataFrame([(f"k{n}", 0) for n in range(200)], schema), schema, newest)
    for v in range(1, 6):
        merge_batch(spark, loc, f"one{v}", spark.createDataFrame([("k7", v)], schema), schema, newest)
    state = {r.k: r.v for r in read_current(spark, loc, schema).collect()}
    assert state == {f"k{n}": 5 if n == 7 else 0 for n in range(200)}
    kept = [len(list(p.glob("bucket=*"))) for p in sorted(Path(loc).iterdir())]
    # Of the changed bucket the last three copies stay; all snapshots keep their markers.
    assert kept == [15, 0, 0, 1, 1, 1] and all((p / "_SUCCESS").exists() for p in Path(loc).iterdir())
    gone = spark.createDataFrame([(f"k{n}",) for n in range(200)], "k string")
    replace_keys(spark, loc, "none", gone, spark.createDataFrame([("k3", 9)], schema), schema)
    assert rows(read_current(spark, loc, schema)) == [("k3", 9)]
