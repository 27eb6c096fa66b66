"""Report jobs: the daily A/B report, its parts, reruns and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import day_range, valid_day
from feedlens.operators import report as R
from feedlens.sources.sinks import overwrite_partition, overwrite_present_partitions, read_partitioned
from feedlens.sources.storage import run_dir
from feedlens.sources.tables import read_table

REPORT_SCHEMA = (
    "name string, pv bigint, pv_device bigint, uv bigint, uv_device bigint, duration bigint, "
    "pv_ctr double, uv_ctr double, duration_pp double, stat_date bigint"
)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "raw_events"), read_table(spark, tables_dir, "report_arms")


def store_report(report: DataFrame, location: str, day: str) -> None:
    """Replace partition ``day`` of the report table at ``location`` (one file per day)."""
    overwrite_partition(report.select(*R.REPORT_COLUMNS), location, day, files=1)


def daily_ab_report(
    spark: SparkSession, tables_dir: str, day: str = "20180702", location: str | None = None,
    missing: int | None = -1, version_order: str = "text",
) -> DataFrame:
    """Compute the day's six report rows, store them as partition ``day``, return them.

    The write is the job's one action; the returned rows are read back from
    the stored partition, so collecting them does not rescan the event log.
    """
    valid_day(day)
    raw, arms = _inputs(spark, tables_dir)
    location = location or run_dir(spark, "daily_ab_report")
    store_report(R.daily_ab_report(raw, arms, day, missing, version_order), location, day)
    back = read_partitioned(spark, location, REPORT_SCHEMA, day)
    return back.join(R.report_names(arms).select("name", "seq"), "name", "left").orderBy(
        F.col("seq").asc_nulls_last()
    ).select(*R.REPORT_COLUMNS)


def exposure_stats(spark: SparkSession, tables_dir: str, day: str = "20180702") -> DataFrame:
    """Exposures and exposed devices for the app and each configured arm with exposures."""
    raw, arms = _inputs(spark, tables_dir)
    return R.exposure_stats(raw, arms, valid_day(day))


def click_stats(spark: SparkSession, tables_dir: str, day: str = "20180702") -> DataFrame:
    """Clicks and clicking devices for the app and each configured arm with clicks."""
    raw, arms = _inputs(spark, tables_dir)
    return R.click_stats(raw, arms, valid_day(day))


def dwell_stats(spark: SparkSession, tables_dir: str, day: str = "20180702") -> DataFrame:
    """Dwell time on feed, video and article pages for the app and per configured arm."""
    raw, arms = _inputs(spark, tables_dir)
    return R.dwell_stats(raw, arms, valid_day(day))


def report_partition_rerun(
    spark: SparkSession, tables_dir: str, days: tuple[str, ...] = ("20180701", "20180702", "20180702"),
    location: str | None = None,
) -> DataFrame:
    """Store the report for each day in turn (a day may repeat) and read the table back.

    Each write replaces only its own day, so a repeated day appears once.
    """
    raw, arms = _inputs(spark, tables_dir)
    location = location or run_dir(spark, "report_partition_rerun")
    for d in days:
        store_report(R.daily_ab_report(raw, arms, valid_day(d)), location, d)
    return read_partitioned(spark, location, REPORT_SCHEMA)


def report_backfill(
    spark: SparkSession, tables_dir: str, first: str = "20180625", last: str = "20180708",
    location: str | None = None,
) -> DataFrame:
    """Rebuild the report of every day in ``first..last`` from one scan and store each day.

    Days outside the range stay as they are in the table.
    """
    raw, arms = _inputs(spark, tables_dir)
    days = day_range(first, last)
    location = location or run_dir(spark, "report_backfill")
    report = R.report_by_day(raw, arms, days)
    # One scan and one write for the whole range: every day of the range has
    # its six rows, so a dynamic overwrite replaces exactly those days.
    overwrite_present_partitions(
        report.select(*R.REPORT_COLUMNS, F.col("stat_date").cast("bigint").alias("stat_date")),
        location, one_file_per_partition=True,
    )
    back = read_partitioned(spark, location, REPORT_SCHEMA)
    return back.where(F.col("stat_date").between(int(first), int(last))).select(
        "stat_date", *R.REPORT_COLUMNS
    )
