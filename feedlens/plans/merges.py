"""Current-state merges and the resumable daily batch run."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import digits_only
from feedlens.functions.dates import day_range, valid_day
from feedlens.operators import items as I
from feedlens.plans.actions import action_table_build
from feedlens.plans.interactions import user_item_rating_build
from feedlens.plans.items import item_pool_build
from feedlens.plans.report import daily_ab_report
from feedlens.sources.snapshots import filesystem, merge_batch, merged_batches, read_current
from feedlens.sources.storage import run_dir
from feedlens.sources.tables import read_table, small_values

log = logging.getLogger(__name__)

AUTHOR_STATE_SCHEMA = "author_id string, author_status int, update_time bigint"
ITEM_STATE_SCHEMA = (
    "content_id string, type string, author_id string, author_name string, channel string, "
    "publish_time string, update_time string, tag string, status string"
)

# Status changes before 2018-05-01 00:00 UTC form the older batch of the merge check.
AUTHOR_SPLIT_MS = 1525104000000


def merge_author_batch(spark: SparkSession, location: str, batch_id: str, rows: DataFrame) -> None:
    """Merge validated author status rows into the current author status table."""
    merge_batch(spark, location, batch_id, rows, AUTHOR_STATE_SCHEMA, I.reduce_author_status)


def merge_item_batch(spark: SparkSession, location: str, batch_id: str, rows: DataFrame) -> None:
    """Merge normalised item versions into the current item version table."""
    merge_batch(spark, location, batch_id, rows, ITEM_STATE_SCHEMA, I.reduce_versions)


def author_status_merge(
    spark: SparkSession, tables_dir: str, location: str | None = None, split_ms: int = AUTHOR_SPLIT_MS
) -> DataFrame:
    """Merge the status history as two batches, newer first, then replay the newer one.

    The stored table equals the newest status per author whatever the order,
    because the merge keeps the greater row under the status order.
    """
    location = location or run_dir(spark, "author_status_current")
    valid = I.valid_author_rows(read_table(spark, tables_dir, "author_status"))
    older = valid.where(F.col("update_time") < split_ms)
    newer = valid.where(F.col("update_time") >= split_ms)
    for batch_id, rows in (("newer", newer), ("older", older), ("newer", newer)):
        merge_author_batch(spark, location, batch_id, rows)
    return read_current(spark, location, AUTHOR_STATE_SCHEMA)


def _batch_days(batch_id: str) -> list[str]:
    """Days covered by a merge batch id ``first-last`` (or a single day)."""
    first, _, last = batch_id.partition("-")
    return day_range(first, last or first)


def item_version_merge(
    spark: SparkSession, tables_dir: str, first: str = "20180101", last: str = "20180708",
    location: str | None = None, days_per_snapshot: int = 7,
) -> DataFrame:
    """Merge the item log into the current version table by arrival day.

    Pending days are merged in order, up to ``days_per_snapshot`` consecutive
    days per stored snapshot (1 gives one snapshot per day). A snapshot is
    the atomic unit of progress: after a stop the next run resumes at the
    first day not covered by a complete snapshot. Because the merge keeps the
    winning version under a total order, the table is the same whatever the
    grouping of days, and replaying a day changes nothing.
    """
    location = location or run_dir(spark, "item_versions_current")
    item_log = read_table(spark, tables_dir, "item_log")
    days = day_range(first, last)
    # Days whose rows include a valid published version; other days change nothing.
    valid = item_log.select(F.substring("stat_date", 1, 8).alias("day"), *I.ITEM_LOG_COLUMNS[:-1])
    in_range = valid.where(F.col("day").between(first, last)).where(
        I.status_published(F.col("status")) & F.col("content_id").isNotNull() & F.col("publish_time").isNotNull()
        & F.col("channel").isNotNull() & F.col("update_time").isNotNull()
        & (F.length(digits_only(F.col("publish_time"))) >= 10) & (F.length(digits_only(F.col("update_time"))) >= 10)
    )
    present = set(small_values(in_range, "day", limit=len(days)))
    done = {d for b in merged_batches(spark, location) for d in _batch_days(b)}
    pending = [d for d in days if d not in done]
    for k in range(0, len(pending), max(1, days_per_snapshot)):
        chunk = pending[k:k + max(1, days_per_snapshot)]
        with_rows = [d for d in chunk if d in present]
        if not with_rows:
            continue
        # A plain range of the partition column, so that the scan skips all other days.
        on_days = (F.col("stat_date") >= with_rows[0]) & (F.col("stat_date") < with_rows[-1] + ":")
        batch = I.normalised_versions(item_log.where(on_days))
        batch_id = chunk[0] if len(chunk) == 1 else f"{chunk[0]}-{chunk[-1]}"
        merge_item_batch(spark, location, batch_id, batch)
    return read_current(spark, location, ITEM_STATE_SCHEMA)


# ---------------------------------------------------------------- daily batch

BATCH_JOBS = ("action_table_build", "daily_ab_report", "item_pool_build", "user_item_rating_build")
RECORD_SCHEMA = "job string, stat_date bigint, rows bigint"


def _newest_run(spark: SparkSession, progress: str, day: str) -> int:
    """Number of the day's newest run, 0 if there is none."""
    fs, root = filesystem(spark, f"{progress}/stat_date={day}")
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    return max((int(name.removeprefix("run=")) for name in names), default=0)


def _finished(spark: SparkSession, records: str) -> dict[str, str]:
    """Complete job records of a run: job name to record folder."""
    fs, root = filesystem(spark, records)
    jvm = spark.sparkContext._jvm
    paths = {status.getPath().getName().rsplit("_", 1)[0]: status.getPath() for status in fs.listStatus(root)}
    return {job: path.toString() for job, path in paths.items() if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))}


def daily_batch_run(
    spark: SparkSession, tables_dir: str, day: str = "20180702", location: str | None = None,
    fresh: bool = False, stop_after: str | None = None,
) -> DataFrame:
    """Run one day's jobs in order and record each finished job; resume after a stop.

    Jobs: the action table, the A/B report, the item pool (as of the day's
    last second) and the user-item ratings, each stored as partition ``day``
    of its table under ``location``. The day's newest run is resumed: jobs that
    it has a record of are skipped. ``fresh`` starts a new run, which replaces
    every partition. ``stop_after`` ends the run after that job. Returns one
    row per finished job of the run with the rows it stored.
    """
    valid_day(day)
    root = (location or run_dir(spark, "daily_batch")).rstrip("/")
    progress = f"{root}/progress"
    runs = {
        "action_table_build": lambda: action_table_build(spark, tables_dir, day, location=f"{root}/actions"),
        "daily_ab_report": lambda: daily_ab_report(spark, tables_dir, day, location=f"{root}/report"),
        "item_pool_build": lambda: item_pool_build(
            spark, tables_dir, as_of=day + "235959", day=day, location=f"{root}/item_pool"
        ),
        "user_item_rating_build": lambda: user_item_rating_build(spark, tables_dir, day, location=f"{root}/ratings"),
    }
    run = _newest_run(spark, progress, day)
    records = f"{progress}/stat_date={day}/run={run + 1 if fresh or not run else run:06d}"
    # The folder marks the run as the newest one before any job has finished.
    fs, path = filesystem(spark, records)
    fs.mkdirs(path)
    done = _finished(spark, records)
    for job in BATCH_JOBS:
        if job not in done:
            rows = runs[job]().count()
            record = spark.createDataFrame([(job, int(day), rows)], RECORD_SCHEMA)
            record.write.parquet(f"{records}/{job}_{uuid.uuid4().hex}")
            log.info("finished %s for %s: %d rows", job, day, rows)
        if job == stop_after:
            break
    done = _finished(spark, records)
    if not done:
        return spark.createDataFrame([], RECORD_SCHEMA)
    order = F.array_position(F.array(*[F.lit(j) for j in BATCH_JOBS]), F.col("job"))
    return spark.read.schema(RECORD_SCHEMA).parquet(*done.values()).orderBy(order)


def _daily_batch_sql() -> str:
    from feedlens.operators.actions import DAY_ACTIONS_CTE
    from feedlens.operators.interactions import user_events_cte
    from feedlens.operators.items import pool_sql

    ratings = "WITH " + user_events_cte("stat_date LIKE '20180702%'") + (
        "SELECT DISTINCT imei, content_id, event_name FROM user_events"
    )
    return f"""
SELECT 'action_table_build' AS job, CAST(20180702 AS BIGINT) AS stat_date,
  CAST((SELECT count(*) FROM (WITH {DAY_ACTIONS_CTE} SELECT * FROM actions)) AS BIGINT) AS rows
UNION ALL SELECT 'daily_ab_report', 20180702, 6
UNION ALL SELECT 'item_pool_build', 20180702,
  CAST((SELECT count(*) FROM ({pool_sql("2018040223", "20180702235959")})) AS BIGINT)
UNION ALL SELECT 'user_item_rating_build', 20180702, CAST((SELECT count(*) FROM ({ratings})) AS BIGINT)
"""


# DuckDB SQL of the rows each job of the 20180702 batch stores.
DAILY_BATCH_RUN_SQL = _daily_batch_sql()
