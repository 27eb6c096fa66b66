"""Partition sinks, current-state merges and the resumable daily batch."""

import pytest
from pyspark.sql import functions as F

from feedlens.operators import items as I
from feedlens.plans import merges as M
from feedlens.plans import named_tables as N
from feedlens.plans import report as R
from feedlens.sources.sinks import overwrite_partition, overwrite_present_partitions, read_partitioned, table_name_for
from feedlens.sources.snapshots import list_snapshots, read_current
from tests.conftest import frame


def test_overwrite_partition_replaces_one_day(spark, workdir):
    loc = f"{workdir}/t"
    day1 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    day2 = spark.createDataFrame([("c", 3)], "k string, v bigint")
    overwrite_partition(day1, loc, "20180701")
    overwrite_partition(day2, loc, "20180702")
    overwrite_partition(day2, loc, "20180702")  # rerun: same partition
    back = read_partitioned(spark, loc, "k string, v bigint, stat_date bigint")
    assert sorted(tuple(r) for r in back.collect()) == [("a", 1, 20180701), ("b", 2, 20180701), ("c", 3, 20180702)]
    overwrite_partition(day2.where("false"), loc, "20180702")  # empty rerun empties the day
    back = read_partitioned(spark, loc, "k string, v bigint, stat_date bigint")
    assert sorted(tuple(r) for r in back.collect()) == [("a", 1, 20180701), ("b", 2, 20180701)]


def test_overwrite_present_partitions_keeps_others(spark, workdir):
    loc = f"{workdir}/t"
    df = spark.createDataFrame([("a", 20180701), ("b", 20180702)], "k string, stat_date bigint")
    overwrite_present_partitions(df, loc)
    overwrite_present_partitions(spark.createDataFrame([("z", 20180702)], "k string, stat_date bigint"), loc)
    back = read_partitioned(spark, loc, "k string, stat_date bigint")
    assert sorted(tuple(r) for r in back.collect()) == [("a", 20180701), ("z", 20180702)]


@pytest.fixture
def status_rows(spark):
    return frame(spark, "author_status", [
        ("a1", "1", "1000"), ("a1", "2", "2000"), ("a2", "0", "1500"), (" a2", "1", "1500"), ("a3", "1", "900"),
    ])


def test_author_merge_is_order_free_and_replay_safe(spark, workdir, status_rows):
    valid = I.valid_author_rows(status_rows)
    expected = sorted(tuple(r) for r in I.latest_author_status(status_rows).collect())
    loc = f"{workdir}/cur"
    newer, older = valid.where(F.col("update_time") >= 1500), valid.where(F.col("update_time") < 1500)
    for batch_id, rows in (("newer", newer), ("older", older), ("newer", newer), ("older", older)):
        M.merge_author_batch(spark, loc, batch_id, rows)
    assert sorted(tuple(r) for r in read_current(spark, loc, M.AUTHOR_STATE_SCHEMA).collect()) == expected
    assert len(list_snapshots(spark, loc)) == 4


def test_item_version_merge_resumes(spark, workdir, sf0001):
    loc = f"{workdir}/items"
    full = I.latest_item_versions(
        spark.read.schema("content_id string, type string, author_id string, author string, channel string, "
                          "publish_time string, update_time string, tag string, status string, stat_date string")
        .parquet(f"{sf0001}/item_log.parquet"), None)
    expected = sorted(tuple(r) for r in full.collect())
    # A first run stopped after March; the second resumes and finishes.
    M.item_version_merge(spark, sf0001, first="20180101", last="20180331", location=loc)
    done_before = {s.batch for s in list_snapshots(spark, loc)}
    out = M.item_version_merge(spark, sf0001, first="20180101", last="20180708", location=loc)
    assert sorted(tuple(r) for r in out.collect()) == expected
    assert done_before <= {s.batch for s in list_snapshots(spark, loc)}
    # Replaying a day changes nothing.
    again = M.item_version_merge(spark, sf0001, first="20180101", last="20180708", location=loc, days_per_snapshot=1)
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_daily_batch_resumes_after_a_stop(spark, workdir, sf0001):
    loc = f"{workdir}/batch"
    first = M.daily_batch_run(spark, sf0001, "20180702", location=loc, stop_after="daily_ab_report")
    assert [r.job for r in first.collect()] == ["action_table_build", "daily_ab_report"]
    done = M.daily_batch_run(spark, sf0001, "20180702", location=loc).collect()
    assert [r.job for r in done] == list(M.BATCH_JOBS)
    rows = {r.job: r.rows for r in done}
    assert rows["daily_ab_report"] == 6
    with pytest.raises(ValueError):
        M.daily_batch_run(spark, sf0001, "20180231", location=loc)


def test_fresh_batch_counts_anew_and_resumes(spark, workdir, sf0001):
    """After the log lost its rows, a fresh run reports none; stopped, it goes on where it stopped."""
    changed = f"{workdir}/tables"
    for name in ("item_log", "author_status", "event_rules", "ban_list", "report_arms", "raw_events"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.where("false" if name == "raw_events" else "true").write.parquet(f"{changed}/{name}.parquet")
    loc = f"{workdir}/batch"
    before = {r.job: r.rows for r in M.daily_batch_run(spark, sf0001, "20180702", location=loc).collect()}
    stopped = M.daily_batch_run(spark, changed, "20180702", location=loc, fresh=True, stop_after="action_table_build")
    assert [tuple(r) for r in stopped.collect()] == [("action_table_build", 20180702, 0)]
    after = {r.job: r.rows for r in M.daily_batch_run(spark, changed, "20180702", location=loc).collect()}
    assert before["action_table_build"] > 0 and before["user_item_rating_build"] > 0
    assert after == before | {"action_table_build": 0, "user_item_rating_build": 0}


def test_backfilled_report_shows_by_table_name(spark, workdir, sf0001):
    loc = f"{workdir}/report"
    assert R.report_backfill(spark, sf0001, location=loc).count() == 84
    assert spark.table(table_name_for(loc)).count() == 84


def test_jobs_on_named_tables(spark, sf0001):
    rows = N.named_table_run(spark, sf0001).collect()
    assert sorted({r.stat_date for r in rows}) == [20180701, 20180702] and len(rows) == 12
    by_key = {(r.stat_date, r.name): r for r in rows}
    for day in (20180701, 20180702):
        app = by_key[day, "app"]
        assert app.shown > 0 and 0 < app.coverage <= 1
        assert app.shown >= max(r.shown for r in rows if r.stat_date == day)
