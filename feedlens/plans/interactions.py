"""User event and rating jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.dates import day_range, valid_day
from feedlens.operators import interactions as U
from feedlens.operators import interests as T
from feedlens.operators import recommend as R
from feedlens.operators.items import latest_item_versions
from feedlens.operators.similarity import similar_items as most_similar
from feedlens.plans.items import pool
from feedlens.sources.sinks import overwrite_partition, read_partitioned
from feedlens.sources.storage import run_dir
from feedlens.sources.tables import read_table

RATING_SCHEMA = "imei string, item_id string, event string, rating double, stat_date bigint"
RECOMMENDATION_SCHEMA = "imei string, rank int, content_id string, score double, stat_date bigint"
RATING_TIME_SCHEMA = "imei string, item_id string, event string, rating double, time bigint, stat_date bigint"


def day_user_events(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "raw_events")
    return U.user_events(raw, read_table(spark, tables_dir, "event_rules"), valid_day(day))


def user_events_extract(spark: SparkSession, tables_dir: str, day: str = "20180702") -> DataFrame:
    """Clean scored user-item events of one day from Android and iOS devices."""
    return day_user_events(spark, tables_dir, day)


def _ratings(spark: SparkSession, tables_dir: str, day: str, with_time: bool) -> DataFrame:
    rules = read_table(spark, tables_dir, "event_rules")
    return U.user_item_ratings(day_user_events(spark, tables_dir, day), rules, with_time)


def user_item_rating_build(
    spark: SparkSession, tables_dir: str, day: str = "20180702", location: str | None = None
) -> DataFrame:
    """Daily job: store the day's user-item-event ratings as partition ``day`` and return them."""
    location = location or run_dir(spark, "user_item_rating")
    overwrite_partition(_ratings(spark, tables_dir, day, False), location, day)
    return read_partitioned(spark, location, RATING_SCHEMA, day).drop("stat_date")


def user_item_rating_time(
    spark: SparkSession, tables_dir: str, day: str = "20180702", location: str | None = None
) -> DataFrame:
    """Ratings of the day with the time of the latest contributing event, stored as partition ``day``."""
    location = location or run_dir(spark, "user_item_rating_time")
    overwrite_partition(_ratings(spark, tables_dir, day, True), location, day)
    return read_partitioned(spark, location, RATING_TIME_SCHEMA, day).drop("stat_date")


def item_hot_value(
    spark: SparkSession, tables_dir: str, first: str = "20180702", last: str = "20180708"
) -> DataFrame:
    """Popularity of each item over a range of days, from scored user events."""
    raw = read_table(spark, tables_dir, "raw_events")
    rules = read_table(spark, tables_dir, "event_rules")
    return U.item_hot_value(U.user_events(raw, rules, day_range(first, last)), rules)


def _all_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.user_events(read_table(spark, tables_dir, "raw_events"), read_table(spark, tables_dir, "event_rules"), None)


def similar_items(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Each item's most similar items by the devices that acted on both, over the whole log."""
    return most_similar(_all_user_events(spark, tables_dir), top)


def device_tag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each device favours each content tag compared with all devices, over the whole log."""
    versions = latest_item_versions(read_table(spark, tables_dir, "item_log"), None)
    return T.device_tag_profile(_all_user_events(spark, tables_dir), read_table(spark, tables_dir, "event_rules"), versions)


def interest_recommendations(
    spark: SparkSession, tables_dir: str, day: str = "20180708", location: str | None = None, top: int = 10
) -> DataFrame:
    """Daily job: store each device's best new items of the day's pool as partition ``day`` and return them."""
    location = location or run_dir(spark, "interest_recommendations")
    as_of = valid_day(day) + "235959"
    rules = read_table(spark, tables_dir, "event_rules")
    events = _all_user_events(spark, tables_dir).select("imei", "content_id", "event_name").checkpoint()
    versions = latest_item_versions(read_table(spark, tables_dir, "item_log"), None)
    weights = T.device_tag_weights(events, rules, versions)
    found = R.interest_recommendations(weights, events.select("imei", "content_id"), pool(spark, tables_dir, as_of), top)
    overwrite_partition(found, location, day)
    return read_partitioned(spark, location, RECOMMENDATION_SCHEMA, day).drop("stat_date")
