"""Streaming jobs over many micro-batches equal their batch counterparts; restarts add nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from feedlens.functions.dates import day_range
from feedlens.operators import actions as A
from feedlens.operators import items as I
from feedlens.operators import profiles as P
from feedlens.operators import report as R
from feedlens.sources.tables import read_table
from feedlens.streaming import jobs as S


@pytest.fixture(scope="module")
def split_tables(spark, sf001):
    """The sf0.01 tables, with the logs split into several files (one micro-batch each)."""
    folder = tempfile.mkdtemp(prefix="feedlens-stream-src-")
    for name, parts in (("raw_events", 6), ("author_status", 3), ("item_log", 4)):
        df = read_table(spark, sf001, name)
        df.repartition(parts, F.xxhash64(*df.columns[-1:], F.monotonically_increasing_id() % 7)).write.parquet(
            f"{folder}/{name}.parquet"
        )
    for name in ("event_rules", "report_arms", "ban_list"):
        read_table(spark, sf001, name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_action_table_stream_and_restart(spark, split_tables, workdir):
    loc, ckpt = f"{workdir}/actions", f"{workdir}/ckpt"
    out = S.stream_action_table(spark, split_tables, location=loc, checkpoint=ckpt, max_files_per_trigger=1)
    raw = read_table(spark, split_tables, "raw_events")
    expected = A.normalize_actions(raw, read_table(spark, split_tables, "event_rules"), None, keep_day=True)
    assert rows(out) == rows(expected)
    again = S.stream_action_table(spark, split_tables, location=loc, checkpoint=ckpt, max_files_per_trigger=1)
    assert again.count() == expected.count()


def test_daily_report_stream_equals_batch(spark, split_tables, workdir):
    out = S.stream_daily_report(spark, split_tables, location=f"{workdir}/r", checkpoint=f"{workdir}/c", max_files_per_trigger=1)
    raw, arms = read_table(spark, split_tables, "raw_events"), read_table(spark, split_tables, "report_arms")
    expected = R.report_by_day(raw, arms, day_range("20180625", "20180708"))
    assert rows(out) == rows(expected)
    again = S.stream_daily_report(spark, split_tables, location=f"{workdir}/r", checkpoint=f"{workdir}/c")
    assert rows(again) == rows(expected)


def test_dedup_stream(spark, split_tables, workdir):
    out = S.stream_event_dedup(spark, split_tables, location=f"{workdir}/d", checkpoint=f"{workdir}/c", max_files_per_trigger=1)
    raw = read_table(spark, split_tables, "raw_events")
    distinct = raw.select(P.row_fingerprint()).distinct().count()
    assert out.count() == distinct
    assert out.select(P.row_fingerprint()).distinct().count() == distinct
    # A restart from the same checkpoint emits no row twice.
    again = S.stream_event_dedup(spark, split_tables, location=f"{workdir}/d", checkpoint=f"{workdir}/c", max_files_per_trigger=1)
    assert again.count() == distinct


def test_validation_stream(spark, split_tables, workdir):
    out = S.stream_raw_event_validation(spark, split_tables, location=f"{workdir}/v", checkpoint=f"{workdir}/c", max_files_per_trigger=1)
    raw = read_table(spark, split_tables, "raw_events")
    expected = P.reason_counts(P.classify_raw_events(raw, None).withColumn("day", F.substring("stat_date", 1, 8)), ["day"])
    assert rows(out.select("day", "reason", "n")) == rows(expected.select("day", "reason", "n"))


def test_windowed_ctr_stream(spark, split_tables, workdir):
    out = S.stream_windowed_arm_ctr(spark, split_tables, location=f"{workdir}/w", checkpoint=f"{workdir}/c", max_files_per_trigger=1)
    totals = out.where(F.col("name") == "app").agg(F.sum("exposures"), F.sum("clicks")).first()
    ev = R.report_events(read_table(spark, split_tables, "raw_events"))
    ms = F.when(F.col("event_time").rlike("^[0-9]{13}$"), F.col("event_time").cast("bigint"))
    inside = ev.where((ms >= S.WINDOW_FIRST_MS) & (ms < S.WINDOW_END_MS) & F.col("umid").isNotNull())
    assert totals[0] == inside.where("is_exp").count() and totals[1] == inside.where("is_click").count()


def test_current_table_streams(spark, split_tables, workdir):
    authors = S.stream_author_status(spark, split_tables, location=f"{workdir}/a", checkpoint=f"{workdir}/ca", max_files_per_trigger=1)
    assert rows(authors) == rows(I.latest_author_status(read_table(spark, split_tables, "author_status")))
    items = S.stream_item_version_upsert(spark, split_tables, location=f"{workdir}/i", checkpoint=f"{workdir}/ci", max_files_per_trigger=1)
    assert rows(items) == rows(I.latest_item_versions(read_table(spark, split_tables, "item_log"), None))


def test_dedup_shuffles_its_rows_once(spark, split_tables, workdir, monkeypatch):
    shuffles, write = [], S.overwrite_present_partitions

    def watched(df, *args, **options):
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffles.append(plan.count("Exchange hashpartitioning") + bool(options.get("sized_files")))
        return write(df, *args, **options)

    monkeypatch.setattr(S, "overwrite_present_partitions", watched)
    monkeypatch.setattr(S, "DEDUP_ROWS", 1000, raising=False)
    out = S.stream_event_dedup(spark, split_tables, location=f"{workdir}/d", checkpoint=f"{workdir}/c", max_files_per_trigger=1)
    raw = read_table(spark, split_tables, "raw_events")
    assert out.count() == raw.select(P.row_fingerprint()).distinct().count()
    assert len(shuffles) > 1 and max(shuffles) == 1
