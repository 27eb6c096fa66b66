"""Action table jobs: build a day's partition and the statistics read from it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import valid_day
from feedlens.operators import actions as A
from feedlens.sources.sinks import overwrite_partition, read_partitioned
from feedlens.sources.storage import run_dir
from feedlens.sources.tables import read_table

log = logging.getLogger(__name__)

ACTION_SCHEMA = (
    "imei string, algo_v string, content_id string, actions string, actions_value string, stat_date bigint"
)


def day_actions(spark: SparkSession, tables_dir: str, day: str, version_order: str = "text") -> DataFrame:
    """The day's normalised action rows, computed from the raw log."""
    raw = read_table(spark, tables_dir, "raw_events")
    rules = read_table(spark, tables_dir, "event_rules")
    return A.normalize_actions(raw, rules, valid_day(day), version_order=version_order)


def store_actions(actions: DataFrame, location: str, day: str) -> int:
    """Replace partition ``day`` of the action table; return the rows written."""
    seen = Observation("actions_written")
    overwrite_partition(actions.observe(seen, F.count(F.lit(1)).alias("rows")), location, day)
    return int(seen.get.get("rows", 0))


def normalize_actions(spark: SparkSession, tables_dir: str, day: str = "20180702") -> DataFrame:
    """Flatten one day's raw events into action rows."""
    return day_actions(spark, tables_dir, day)


def action_table_build(
    spark: SparkSession, tables_dir: str, day: str = "20180702", location: str | None = None,
    version_order: str = "text",
) -> DataFrame:
    """Daily job: store the day's action rows as partition ``day`` and return them.

    Logs the row count (observed while writing) and the arm shares, which are
    computed from the stored partition rather than by rescanning the raw log.
    """
    location = location or run_dir(spark, "action_table")
    written = store_actions(day_actions(spark, tables_dir, day, version_order), location, day)
    stored = read_partitioned(spark, location, ACTION_SCHEMA, day)
    log.info("actions of %s: %d rows", day, written)
    for row in A.arm_action_share(stored).toLocalIterator():
        log.info("arm %s: %d rows, share %.4f", row["algo_v"], row["n"], row["share"])
    return stored


def stored_actions(
    spark: SparkSession, tables_dir: str, day: str, actions_location: str | None
) -> DataFrame:
    """The day's partition of an action table, building one when no location is given."""
    if actions_location is None:
        actions_location = run_dir(spark, "action_table")
        store_actions(day_actions(spark, tables_dir, day), actions_location, day)
    return read_partitioned(spark, actions_location, ACTION_SCHEMA, day)


def arm_action_share(spark: SparkSession, tables_dir: str, day: str = "20180702") -> DataFrame:
    """Number and share of the day's actions per arm."""
    return A.arm_action_share(day_actions(spark, tables_dir, day))


def action_type_counts(spark: SparkSession, tables_dir: str, day: str = "20180702") -> DataFrame:
    """Count per event name among the day's actions of the configured arms."""
    arms = read_table(spark, tables_dir, "report_arms")
    return A.action_type_counts(day_actions(spark, tables_dir, day), arms)


def identified_action_count(
    spark: SparkSession, tables_dir: str, day: str = "20180702", actions_location: str | None = None
) -> DataFrame:
    """Number of the day's stored actions that carry a device id."""
    return A.identified_action_count(stored_actions(spark, tables_dir, day, actions_location))


def ctr_from_actions(
    spark: SparkSession, tables_dir: str, day: str = "20180702", actions_location: str | None = None
) -> DataFrame:
    """Event and device click-through rate per configured arm, from the stored action table."""
    arms = read_table(spark, tables_dir, "report_arms")
    return A.ctr_from_actions(stored_actions(spark, tables_dir, day, actions_location), arms)


def item_ctr(spark: SparkSession, tables_dir: str, day: str = "20180702") -> DataFrame:
    """Exposures, clicks and click-through rates per item on the day."""
    return A.item_ctr(day_actions(spark, tables_dir, day))


def arm_item_ctr(spark: SparkSession, tables_dir: str, day: str = "20180702") -> DataFrame:
    """Exposures, clicks and click-through rate per configured arm and item."""
    arms = read_table(spark, tables_dir, "report_arms")
    return A.arm_item_ctr(day_actions(spark, tables_dir, day), arms)
