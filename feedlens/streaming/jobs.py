"""Structured Streaming versions of the batch jobs.

Every job reads a table folder as a file stream with a declared schema, keeps
its progress in a checkpoint under the shared folder, and runs with an
``availableNow`` trigger: it processes what has arrived and stops, so the
same code serves a scheduled run and a continuous one (swap the trigger).

Sinks are exactly-once: the file sink's commit log for appends, and for
``foreachBatch`` jobs writes keyed by the micro-batch id, so a batch that is
replayed after a restart overwrites its own output instead of adding to it.
Results never depend on how rows are split into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import day_of, epoch_ms_13
from feedlens.operators import actions as A
from feedlens.operators import interactions as U
from feedlens.operators import items as I
from feedlens.operators import profiles as P
from feedlens.operators import report as R
from feedlens.plans.merges import (
    AUTHOR_STATE_SCHEMA,
    ITEM_STATE_SCHEMA,
    merge_author_batch,
    merge_item_batch,
)
from feedlens.plans.report import REPORT_SCHEMA
from feedlens.sources.sinks import overwrite_present_partitions, read_partitioned
from feedlens.sources.snapshots import path_exists, read_current
from feedlens.sources.storage import run_dir
from feedlens.sources.tables import SCHEMAS, read_table, small_values, stream_table

ACTION_TABLE_SCHEMA = (
    "imei string, algo_v string, content_id string, actions string, actions_value string, stat_date bigint"
)
USER_EVENT_TABLE_SCHEMA = "imei string, content_id string, event_name string, rate string, time bigint, stat_date bigint"

# Window length of the windowed CTR stream, and the window starts it keeps:
# 2018-06-25 00:00 to before 2018-07-09 00:00 in UTC+8, as epoch milliseconds.
WINDOW_MS = 10 * 60 * 1000
WINDOW_FIRST_MS = 1529856000000
WINDOW_END_MS = 1531065600000

# Rows of one arrival hour that one task of the repeat filter takes at most, about.
DEDUP_ROWS = 250_000


def _run(writer, checkpoint: str) -> None:
    """Start a stream with its checkpoint, process what is available, and wait."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _dirs(spark: SparkSession, job: str, location: str | None, checkpoint: str | None) -> tuple[str, str]:
    root = run_dir(spark, job)
    return location or f"{root}/table", checkpoint or f"{root}/checkpoint"


def _for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    _run(stream.writeStream.foreachBatch(fn), checkpoint)


# ---------------------------------------------------------------- appends


def stream_action_table(
    spark: SparkSession, tables_dir: str, location: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Normalise raw events into the action table as they arrive, by arrival day."""
    location, checkpoint = _dirs(spark, "stream_action_table", location, checkpoint)
    raw = stream_table(spark, tables_dir, "raw_events", max_files_per_trigger)
    actions = A.normalize_actions(raw, read_table(spark, tables_dir, "event_rules"), None, keep_day=True)
    _run(actions.writeStream.format("parquet").partitionBy("stat_date").option("path", location), checkpoint)
    return spark.read.schema(ACTION_TABLE_SCHEMA).parquet(location)


def stream_user_events(
    spark: SparkSession, tables_dir: str, location: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Extract clean scored user-item events from the raw stream, appended by arrival day."""
    location, checkpoint = _dirs(spark, "stream_user_events", location, checkpoint)
    raw = stream_table(spark, tables_dir, "raw_events", max_files_per_trigger)
    events = U.user_events(raw, read_table(spark, tables_dir, "event_rules"), None, keep_day=True)
    _run(events.writeStream.format("parquet").partitionBy("stat_date").option("path", location), checkpoint)
    return spark.read.schema(USER_EVENT_TABLE_SCHEMA).parquet(location)


# ---------------------------------------------------------------- daily report


def stream_daily_report(
    spark: SparkSession, tables_dir: str, location: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, missing: int | None = -1,
) -> DataFrame:
    """Keep each arrival day's A/B report current as events arrive.

    Each micro-batch stores its exact per-(day, arm, device) counters under
    its own batch id, then recomputes the report of the days it touched from
    all counters of those days and replaces those days' report rows. Device
    counts therefore stay exact, and a replayed batch rewrites its counters
    instead of adding them twice.
    """
    root = run_dir(spark, "stream_daily_report")
    location = location or f"{root}/report"
    checkpoint = checkpoint or f"{root}/checkpoint"
    counters_at = f"{location.rstrip('/')}_counters"
    arms = read_table(spark, tables_dir, "report_arms")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        ev = R.report_events(batch).withColumn("day", day_of(F.col("stat_date")))
        counters = R.device_counters(ev, ["day"]).withColumn("batch", F.lit(batch_id).cast("bigint"))
        overwrite_present_partitions(counters, counters_at, ["day", "batch"], in_catalog=False)
        stored = spark.read.schema(counters.schema).parquet(counters_at)
        # Every day that occurs gets its report, also one without a counted row.
        days = batch.select(day_of(F.col("stat_date")).alias("day")).where("day is not null").distinct()
        touched = sorted(r.day for r in days.collect())
        if not touched:
            return
        merged = R.combine_device_counters(
            stored.where(F.col("day").isin(*touched)).drop("batch"), ["day"], merge_batches=True
        )
        names = R.report_names(arms).withColumn("day", F.explode(F.array(*[F.lit(d) for d in touched])))
        m = merged.withColumn("name", F.when(F.col("total"), F.lit(R.APP)).otherwise(F.col("arm"))).drop("arm")
        report = R.finish_report(names.join(m, ["day", "name", "total"], "left"), missing, keys=["day"])
        overwrite_present_partitions(
            report.select(*R.REPORT_COLUMNS, F.col("day").cast("bigint").alias("stat_date")),
            location, one_file_per_partition=True,
        )

    _for_each_batch(stream_table(spark, tables_dir, "raw_events", max_files_per_trigger), per_batch, checkpoint)
    return read_partitioned(spark, location, REPORT_SCHEMA).select("stat_date", *R.REPORT_COLUMNS)


# ---------------------------------------------------------------- windowed CTR


def stream_windowed_arm_ctr(
    spark: SparkSession, tables_dir: str, location: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Exposures, clicks and CTR per arm in ten-minute event-time windows.

    A stateful aggregation in update mode: each micro-batch emits the windows
    it changed, stored under the batch id; the newest value per window and
    name is the current count. No watermark drops late rows; the state stays
    bounded because only windows inside the reporting range are kept.
    """
    root = run_dir(spark, "stream_windowed_arm_ctr")
    location = location or f"{root}/updates"
    checkpoint = checkpoint or f"{root}/checkpoint"
    arm_names = small_values(read_table(spark, tables_dir, "report_arms"), "arm")
    ev = R.report_events(stream_table(spark, tables_dir, "raw_events", max_files_per_trigger))
    ms = epoch_ms_13(F.col("event_time"))
    start = ms - F.pmod(ms, F.lit(WINDOW_MS))
    ev = ev.select(
        start.alias("window_start"),
        F.explode(F.array(F.lit(R.APP), F.when(F.col("arm").isin(*arm_names), F.col("arm")))).alias("name"),
        (F.col("is_exp") & F.col("umid").isNotNull()).alias("e"),
        (F.col("is_click") & F.col("umid").isNotNull()).alias("k"),
    ).where(
        F.col("name").isNotNull() & (F.col("window_start") >= WINDOW_FIRST_MS) & (F.col("window_start") < WINDOW_END_MS)
    )
    counts = ev.groupBy("window_start", "name").agg(
        F.count_if("e").alias("exposures"), F.count_if("k").alias("clicks")
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        overwrite_present_partitions(batch.withColumn("batch", F.lit(batch_id).cast("bigint")), location, "batch", in_catalog=False)

    _run(counts.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)
    updates = spark.read.schema("window_start bigint, name string, exposures bigint, clicks bigint, batch bigint").parquet(location)
    latest = updates.groupBy("window_start", "name").agg(
        F.max_by(F.struct("exposures", "clicks"), F.col("batch")).alias("v")
    )
    return latest.select(
        "window_start", "name", F.col("v.exposures").alias("exposures"), F.col("v.clicks").alias("clicks"),
        F.try_divide(F.col("v.clicks").cast("double"), F.col("v.exposures").cast("double")).alias("pv_ctr"),
    )


# ---------------------------------------------------------------- current tables


def stream_author_status(
    spark: SparkSession, tables_dir: str, location: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain each author's current status from the status change stream."""
    location, checkpoint = _dirs(spark, "stream_author_status", location, checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        merge_author_batch(spark, location, f"b{batch_id}", I.valid_author_rows(batch))

    _for_each_batch(stream_table(spark, tables_dir, "author_status", max_files_per_trigger), per_batch, checkpoint)
    return read_current(spark, location, AUTHOR_STATE_SCHEMA)


def stream_item_version_upsert(
    spark: SparkSession, tables_dir: str, location: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply the item change stream to the current item version table by upsert."""
    location, checkpoint = _dirs(spark, "stream_item_version_upsert", location, checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        merge_item_batch(spark, location, f"b{batch_id}", I.normalised_versions(batch))

    _for_each_batch(stream_table(spark, tables_dir, "item_log", max_files_per_trigger), per_batch, checkpoint)
    return read_current(spark, location, ITEM_STATE_SCHEMA)


# ---------------------------------------------------------------- dedup and validation


def stream_event_dedup(
    spark: SparkSession, tables_dir: str, location: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drop exact repeats of raw events; store each distinct row once, by arrival hour.

    Repeats are exact copies, so they share ``stat_date``. Each micro-batch is
    dealt once by arrival hour (a large hour in several pieces), together with
    the fingerprints that earlier batches stored for its span of hours. There
    repeats are dropped and the rest is written, under the batch's id, so the
    rows with their wide maps are shuffled only once. A replayed batch
    overwrites its own rows.
    """
    location, checkpoint = _dirs(spark, "stream_event_dedup", location, checkpoint)
    cols = ["platform", "event_infos", "event_values", "pkg_ver", "stat_date"]
    schema = SCHEMAS["raw_events"] + ", fingerprint binary, batch bigint"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # A narrow first pass finds the arrival hours; the rows themselves are
        # not cached (wide map columns make in-memory batches expensive).
        first, last, most, total = batch.groupBy("stat_date").count().agg(
            F.min("stat_date"), F.max("stat_date"), F.max("count"), F.sum("count")
        ).first()
        if first is None:
            return
        rows = batch.select(*cols, F.substring(P.row_fingerprint(), 1, 16).alias("fingerprint"), F.lit(False).alias("known"))
        if path_exists(spark, location):
            earlier = spark.read.schema(schema).parquet(location).where(
                F.col("stat_date").between(first, last) & (F.col("batch") < batch_id)
            )
            known = earlier.select("stat_date", F.substring("fingerprint", 1, 16).alias("fingerprint"), F.lit(True).alias("known"))
            rows = rows.unionByName(known, allowMissingColumns=True)
        pieces = -(-most // DEDUP_ROWS)
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // DEDUP_ROWS))
        key = ["stat_date", "piece"]
        dealt = rows.withColumn("piece", F.pmod(F.xxhash64("fingerprint"), F.lit(pieces)).cast("int")).repartition(parts, *key)
        once = dealt.groupBy(*key, "fingerprint").agg(F.max("known").alias("known"), *[F.first(c).alias(c) for c in cols[:-1]])
        out = once.where(~F.col("known")).select(*cols, "fingerprint", F.lit(batch_id).cast("bigint").alias("batch"))
        overwrite_present_partitions(out, location, ["stat_date", "batch"], in_catalog=False)

    _for_each_batch(stream_table(spark, tables_dir, "raw_events", max_files_per_trigger), per_batch, checkpoint)
    return spark.read.schema(schema).parquet(location).select(*cols)


def stream_raw_event_validation(
    spark: SparkSession, tables_dir: str, location: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sort arriving raw events into accepted and quarantined; count per day and reason.

    Rejected rows go to the quarantine table by day and batch; counts are
    stored per batch, so the running totals are their sum and a replayed
    batch replaces its own counts.
    """
    root = run_dir(spark, "stream_raw_event_validation")
    location = location or f"{root}/counts"
    checkpoint = checkpoint or f"{root}/checkpoint"
    quarantine = f"{location.rstrip('/')}_quarantine"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Two passes over the micro-batch (rejects, then counts) instead of
        # caching rows with wide map columns.
        classified = P.classify_raw_events(batch, None).withColumn("day", day_of(F.col("stat_date")))
        classified = classified.withColumn("batch", F.lit(batch_id).cast("bigint"))
        rejected = classified.where(F.col("reason") != P.ACCEPTED)
        overwrite_present_partitions(rejected, quarantine, ["day", "batch"], sized_files=True, in_catalog=False)
        counts = P.reason_counts(classified, ["day"]).withColumn("batch", F.lit(batch_id).cast("bigint"))
        overwrite_present_partitions(counts, location, "batch", in_catalog=False)

    _for_each_batch(stream_table(spark, tables_dir, "raw_events", max_files_per_trigger), per_batch, checkpoint)
    counts = spark.read.schema("day string, reason string, n bigint, batch bigint").parquet(location)
    return counts.groupBy("day", "reason").agg(F.sum("n").alias("n"))


# DuckDB SQL stating the final tables of the streams over the whole log.
def _all_days_sql() -> dict[str, str]:
    from feedlens.operators.actions import DAY_ACTIONS_CTE
    from feedlens.operators.interactions import user_events_cte

    actions = DAY_ACTIONS_CTE.replace("stat_date LIKE '20180702%' AND ", "").replace(
        "event_values AS v\n", "event_values AS v, stat_date AS sd\n"
    ).replace("content_id, actions,\n", "content_id, actions, CAST(substr(sd, 1, 8) AS BIGINT) AS stat_date,\n")
    return {
        "actions": "WITH " + actions
        + "SELECT imei, algo_v, content_id, actions, actions_value, stat_date FROM actions",
        "user_events": "WITH " + user_events_cte("true").replace(
            "event_infos['_time_'] AS t\n", "event_infos['_time_'] AS t, stat_date\n"
        ).replace("rate,\n         CASE", "rate, stat_date,\n         CASE").replace(
            "SELECT imei, content_id, event_name, rate, time FROM ue1",
            "SELECT imei, content_id, event_name, rate, time, CAST(substr(stat_date, 1, 8) AS BIGINT) AS stat_date FROM ue1",
        ) + "SELECT * FROM user_events",
    }


STREAM_ACTION_TABLE_SQL = _all_days_sql()["actions"]
STREAM_USER_EVENTS_SQL = _all_days_sql()["user_events"]

STREAM_RAW_EVENT_VALIDATION_SQL = """
SELECT substr(stat_date, 1, 8) AS day, reason, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT stat_date,
         CASE WHEN pkg_ver IS NULL OR pkg_ver < '1.0.7' THEN 'old_client'
              WHEN platform['_umid_'] IS NULL THEN 'no_device'
              WHEN event_values['content_id'] IS NULL THEN 'no_content'
              WHEN TRY_CAST(event_values['content_id'] AS DOUBLE) IS NULL THEN 'bad_content'
              WHEN TRY_CAST(event_values['content_id'] AS DOUBLE) = 0 THEN 'placeholder_content'
              ELSE 'accepted' END AS reason
  FROM raw_events
) GROUP BY 1, 2
"""

STREAM_WINDOWED_ARM_CTR_SQL = """
WITH ev AS (
  SELECT CAST(event_infos['_time_'] AS BIGINT) AS ms, platform['_umid_'] AS u, event_infos['_name_'] AS n,
         event_values['algoVersion'] AS arm
  FROM raw_events WHERE pkg_ver >= '1.0.7' AND regexp_matches(event_infos['_time_'], '^[0-9]{13}$')
), w AS (
  SELECT ms - (ms % 600000) AS window_start, u, n, 'app' AS name FROM ev
  UNION ALL
  SELECT ms - (ms % 600000), u, n, arm FROM ev WHERE arm IN (SELECT arm FROM report_arms)
)
SELECT window_start, name,
  CAST(count(u) FILTER (WHERE n IN ('content_exposure', 'channel_item_exposure')) AS BIGINT) AS exposures,
  CAST(count(u) FILTER (WHERE n = 'content_click') AS BIGINT) AS clicks,
  count(u) FILTER (WHERE n = 'content_click')::DOUBLE
    / NULLIF(count(u) FILTER (WHERE n IN ('content_exposure', 'channel_item_exposure')), 0) AS pv_ctr
FROM w WHERE window_start >= 1529856000000 AND window_start < 1531065600000
GROUP BY 1, 2
"""
