"""Item pool jobs: author bans, newest versions, tags, the pool and its audits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import lookback_start, valid_day
from feedlens.operators import items as I
from feedlens.sources.sinks import overwrite_partition, read_partitioned
from feedlens.sources.storage import run_dir
from feedlens.sources.tables import read_table

log = logging.getLogger(__name__)

POOL_SCHEMA = (
    "content_id string, type string, author_id string, author_name string, channel string, "
    "publish_time string, update_time string, tag string, status string, stat_date bigint"
)


def _banned(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = I.latest_author_status(read_table(spark, tables_dir, "author_status"))
    return I.banned_authors(latest, read_table(spark, tables_dir, "ban_list"))


def _versions(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    return I.latest_item_versions(read_table(spark, tables_dir, "item_log"), as_of)


def latest_author_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest status of every author from the whole status history."""
    return I.latest_author_status(read_table(spark, tables_dir, "author_status"))


def banned_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors whose items must not be recommended."""
    return _banned(spark, tables_dir)


def item_lookback_window(spark: SparkSession, tables_dir: str, as_of: str = "2018070512",
                         day_offset: int = 0, month_offset: int = -3) -> DataFrame:
    """Item log rows inside the calendar lookback ending at ``as_of``."""
    return I.item_lookback_window(read_table(spark, tables_dir, "item_log"), as_of, day_offset, month_offset)


def latest_item_versions(
    spark: SparkSession, tables_dir: str, as_of: str = "20180705120000", honor_takedowns: bool = False
) -> DataFrame:
    """Newest valid published version of each item changed in the lookback."""
    item_log = read_table(spark, tables_dir, "item_log")
    return I.latest_item_versions(item_log, as_of, honor_takedowns=honor_takedowns)


def item_tags(spark: SparkSession, tables_dir: str, as_of: str = "20180705120000") -> DataFrame:
    """One row per newest item version and well-formed tag entry."""
    return I.item_tags(_versions(spark, tables_dir, as_of))


def banned_tag_items(spark: SparkSession, tables_dir: str, as_of: str = "20180705120000") -> DataFrame:
    """Newest item versions carrying a banned tag id, with the ids found."""
    return I.banned_tag_items(_versions(spark, tables_dir, as_of), read_table(spark, tables_dir, "ban_list"))


def pool(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    """The pool of ``as_of`` as a plan (not stored)."""
    return I.item_pool(
        _versions(spark, tables_dir, as_of), _banned(spark, tables_dir), read_table(spark, tables_dir, "ban_list"), as_of
    )


def item_pool_build(
    spark: SparkSession, tables_dir: str, as_of: str = "20180705120000", day: str = "20180705",
    location: str | None = None,
) -> DataFrame:
    """Daily job: store the pool of ``as_of`` as partition ``day`` and return it.

    Logs the pool size before and after the banned-tag filter.
    """
    valid_day(day)
    lookback_start(as_of)
    location = location or run_dir(spark, "item_pool")
    ban_list = read_table(spark, tables_dir, "ban_list")
    cands = I.pool_candidates(_versions(spark, tables_dir, as_of), _banned(spark, tables_dir), as_of, ban_list)
    # Both reported counts are observed on the write itself: no second pass.
    seen = Observation("item_pool_counts")
    counted = cands.observe(
        seen,
        F.count(F.lit(1)).alias("before_tag_filter"),
        F.count_if(~F.col("banned_tag")).alias("after_tag_filter"),
    )
    overwrite_partition(counted.where(~F.col("banned_tag")).select(*I.ITEM_COLUMNS), location, day)
    counts = seen.get
    log.info(
        "pool of %s: %d before the tag filter, %d after",
        as_of, counts.get("before_tag_filter", 0), counts.get("after_tag_filter", 0),
    )
    return read_partitioned(spark, location, POOL_SCHEMA, day).select(*I.ITEM_COLUMNS)


def item_pool_counts(spark: SparkSession, tables_dir: str, as_of: str = "20180705120000") -> DataFrame:
    """Pool size before and after the banned-tag filter."""
    return I.item_pool_counts(
        _versions(spark, tables_dir, as_of), _banned(spark, tables_dir), read_table(spark, tables_dir, "ban_list"), as_of
    )


def item_pool_rejections(spark: SparkSession, tables_dir: str, as_of: str = "20180705120000") -> DataFrame:
    """First pool rule each item of the lookback fails, or ``in_pool``."""
    window_rows = I.item_lookback_window(read_table(spark, tables_dir, "item_log"), as_of)
    return I.item_pool_rejections(window_rows, _banned(spark, tables_dir), read_table(spark, tables_dir, "ban_list"), as_of)


def item_pool_diff(spark: SparkSession, tables_dir: str, as_of_before: str = "20180704120000",
                   as_of_after: str = "20180705120000") -> DataFrame:
    """Items added, removed or changed between the pools of two as-of times (one log scan)."""
    pools = I.pools_of_two_times(
        read_table(spark, tables_dir, "item_log"), _banned(spark, tables_dir),
        read_table(spark, tables_dir, "ban_list"), as_of_before, as_of_after,
    )
    return I.item_pool_diff_of(pools)
