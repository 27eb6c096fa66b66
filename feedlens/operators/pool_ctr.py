"""Exposures and clicks of pool items broken down by item attributes.

Actions are reduced to one row per item (or per item and device) before
they meet the pool, so the join sees one row per item on the pool side and
a pre-aggregated, bounded row count on the action side: a hot item that is
on a tenth of all events is one row per task there, not a tenth of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import CLICK_EVENT, EXPOSURE_EVENTS, strip_control
from feedlens.operators.items import parse_tags
from feedlens.operators.joins import split_hot_join


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def per_item(actions: DataFrame, with_device: bool = False) -> DataFrame:
    """Exposure and click rows per trimmed item id (and device)."""
    a = F.col("actions")
    keys = [strip_control(F.col("content_id")).alias("item")]
    if with_device:
        keys.append(F.col("imei"))
    return actions.where(a.isin(*EXPOSURE_EVENTS) | (a == CLICK_EVENT)).groupBy(*keys).agg(
        F.count_if(a.isin(*EXPOSURE_EVENTS)).alias("exposures"),
        F.count_if(a == CLICK_EVENT).alias("clicks"),
    )


def _by_attribute(items: DataFrame, attr: str) -> DataFrame:
    """Sum per-item counts by an item attribute; count items with exposures."""
    m = items.groupBy(attr).agg(
        F.sum("exposures").alias("exposures"),
        F.sum("clicks").alias("clicks"),
        F.count_if(F.col("exposures") > 0).alias("items"),
    )
    return m.select(attr, "exposures", "clicks", "items", _ratio(F.col("clicks"), F.col("exposures")).alias("pv_ctr"))


def _pool_items(pool: DataFrame, *cols: str) -> DataFrame:
    return pool.select(F.col("content_id").alias("item"), *cols)


def channel_ctr(actions: DataFrame, pool: DataFrame) -> DataFrame:
    """Exposures, clicks, exposed items and CTR per pool channel."""
    j = per_item(actions).join(_pool_items(pool, "channel"), "item", "inner")
    return _by_attribute(j, "channel")


def author_ctr(actions: DataFrame, pool: DataFrame) -> DataFrame:
    """Exposures, clicks, exposed items, exposed devices and CTR per pool author."""
    j = split_hot_join(per_item(actions, with_device=True), _pool_items(pool, "author_id"), ["item"], "inner")
    # One aggregation over two grouping sets: per (author, item) for items and
    # per (author, device) for devices; the second stage sums them per author.
    g = j.groupingSets([["author_id", "item"], ["author_id", "imei"]], "author_id", "item", "imei").agg(
        (F.grouping("item") == 1).alias("by_device"),
        F.sum("exposures").alias("exposures"),
        F.sum("clicks").alias("clicks"),
    )
    by_item = ~F.col("by_device")
    m = g.groupBy("author_id").agg(
        F.sum(F.when(by_item, F.col("exposures"))).alias("exposures"),
        F.sum(F.when(by_item, F.col("clicks"))).alias("clicks"),
        F.count_if(by_item & (F.col("exposures") > 0)).alias("items"),
        F.count_if(F.col("by_device") & (F.col("exposures") > 0)).alias("devices"),
    )
    return m.select(
        "author_id", "exposures", "clicks", "items", "devices",
        _ratio(F.col("clicks"), F.col("exposures")).alias("pv_ctr"),
    )


def tag_ctr(actions: DataFrame, pool: DataFrame) -> DataFrame:
    """Exposures, clicks, exposed items and CTR per tag id of pool items.

    An item counts once per distinct tag id it carries.
    """
    tags = pool.select(
        F.col("content_id").alias("item"),
        F.explode(F.array_distinct(F.transform(parse_tags(F.col("tag")), lambda t: t["tag_id"]))).alias("tag_id"),
    )
    j = per_item(actions).join(tags, "item", "inner")
    return _by_attribute(j, "tag_id")


def age_band(publish_time: Column, day: str) -> Column:
    """Publication age band of an item on ``day``: 0-1, 2-7, 8-30, 31+ days, or invalid."""
    published = F.try_to_date(F.substring(publish_time, 1, 8), "yyyyMMdd")
    age = F.datediff(F.to_date(F.lit(day), "yyyyMMdd"), published)
    return (
        F.when(age.isNull() | (age < 0), "invalid")
        .when(age <= 1, "0-1")
        .when(age <= 7, "2-7")
        .when(age <= 30, "8-30")
        .otherwise("31+")
    )


def fresh_item_exposure(actions: DataFrame, pool: DataFrame, day: str) -> DataFrame:
    """Exposures, clicks, exposed items and CTR of pool items by publication age band."""
    bands = pool.select(F.col("content_id").alias("item"), age_band(F.col("publish_time"), day).alias("band"))
    j = per_item(actions).join(bands, "item", "inner")
    return _by_attribute(j, "band")


def unpooled_item_exposures(actions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Exposures, items and devices of exposed items by why they are not in the pool.

    ``outcomes`` holds one row per item with its pool outcome; exposed items
    without one are ``unknown``.
    """
    exp = per_item(actions.where(F.col("actions").isin(*EXPOSURE_EVENTS)), with_device=True)
    o = outcomes.select(F.col("content_id").alias("item"), "outcome")
    j = split_hot_join(exp, o, ["item"], "left").withColumn("outcome", F.coalesce("outcome", F.lit("unknown")))
    j = j.where(F.col("outcome") != "in_pool")
    g = j.groupingSets([["outcome", "item"], ["outcome", "imei"]], "outcome", "item", "imei").agg(
        (F.grouping("item") == 1).alias("by_device"),
        F.sum("exposures").alias("exposures"),
    )
    by_item = ~F.col("by_device")
    return g.groupBy("outcome").agg(
        F.sum(F.when(by_item, F.col("exposures"))).alias("exposures"),
        F.count_if(by_item).alias("items"),
        F.count_if(F.col("by_device")).alias("devices"),
    )


def _pool_breakdown_sql(select: str, extra_ctes: str = "") -> str:
    from feedlens.operators.actions import DAY_ACTIONS_CTE
    from feedlens.operators.items import pool_sql

    return (
        "WITH " + DAY_ACTIONS_CTE + ", pool AS (" + pool_sql("2018040300", "20180703000000") + ")"
        + r""", x AS (
  SELECT regexp_replace(content_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item, imei, actions,
    actions IN ('content_exposure', 'channel_item_exposure') AS e, actions = 'content_click' AS k
  FROM actions WHERE actions IN ('content_exposure', 'channel_item_exposure', 'content_click')
), j AS (SELECT p.*, x.* FROM x JOIN pool p ON p.content_id = x.item)"""
        + extra_ctes + select
    )


_COUNTS = """CAST(count(*) FILTER (WHERE e) AS BIGINT) AS exposures, CAST(count(*) FILTER (WHERE k) AS BIGINT) AS clicks,
  CAST(count(DISTINCT item) FILTER (WHERE e) AS BIGINT) AS items"""
_CTR = "(count(*) FILTER (WHERE k))::DOUBLE / NULLIF(count(*) FILTER (WHERE e), 0) AS pv_ctr"

# DuckDB SQL stating the pool breakdowns of 20180702 (pool as of 20180703000000).
CHANNEL_CTR_SQL = _pool_breakdown_sql(f"SELECT channel, {_COUNTS}, {_CTR} FROM j GROUP BY channel")

AUTHOR_CTR_SQL = _pool_breakdown_sql(
    f"SELECT author_id, {_COUNTS}, CAST(count(DISTINCT imei) FILTER (WHERE e) AS BIGINT) AS devices, {_CTR} "
    "FROM j GROUP BY author_id"
)

TAG_CTR_SQL = _pool_breakdown_sql(
    f"SELECT tag_id, {_COUNTS}, {_CTR} FROM jt GROUP BY tag_id",
    """, pt AS (
  SELECT DISTINCT content_id, f[2] AS tag_id
  FROM (SELECT content_id, string_split(regexp_replace(e, ':+$', ''), ':') AS f
        FROM (SELECT content_id, unnest(string_split(tag, ',')) AS e FROM pool))
  WHERE len(f) = 3
), jt AS (SELECT j.*, pt.tag_id FROM j JOIN pt ON pt.content_id = j.item)
""",
)

FRESH_ITEM_EXPOSURE_SQL = _pool_breakdown_sql(
    f"SELECT band, {_COUNTS}, {_CTR} FROM jb GROUP BY band",
    """, jb AS (
  SELECT *, CASE WHEN age IS NULL OR age < 0 THEN 'invalid' WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7'
                 WHEN age <= 30 THEN '8-30' ELSE '31+' END AS band
  FROM (SELECT *, date_diff('day', try_strptime(substr(publish_time, 1, 8), '%Y%m%d')::DATE, DATE '2018-07-02') AS age
        FROM j)
)
""",
)


def _unpooled_sql() -> str:
    from feedlens.operators.actions import DAY_ACTIONS_CTE
    from feedlens.operators.items import rejections_sql

    return (
        "WITH " + DAY_ACTIONS_CTE + ", rej AS (" + rejections_sql("2018040300", "20180703000000") + ")"
        + r""", x AS (
  SELECT regexp_replace(content_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item, imei
  FROM actions WHERE actions IN ('content_exposure', 'channel_item_exposure')
), o AS (SELECT x.*, COALESCE(r.outcome, 'unknown') AS outcome FROM x LEFT JOIN rej r ON r.content_id = x.item)
SELECT outcome, CAST(count(*) AS BIGINT) AS exposures, CAST(count(DISTINCT item) AS BIGINT) AS items,
  CAST(count(DISTINCT imei) AS BIGINT) AS devices
FROM o WHERE outcome <> 'in_pool' GROUP BY outcome
"""
    )


UNPOOLED_ITEM_EXPOSURES_SQL = _unpooled_sql()
