"""What devices are interested in, by the tags of the items they act on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.interactions import scored_events, user_events_cte
from feedlens.operators.items import ALL_TAGS_CTE, parse_tags
from feedlens.operators.joins import split_hot_join


def item_tag_ids(versions: DataFrame) -> DataFrame:
    """``(content_id, tag_ids)``: the distinct tag ids of each item that has any."""
    ids = F.array_distinct(F.transform(parse_tags(F.col("tag")), lambda t: t["tag_id"]))
    return versions.select("content_id", ids.alias("tag_ids")).where(F.size("tag_ids") > 0)


def device_tag_weights(events: DataFrame, rules: DataFrame, versions: DataFrame) -> DataFrame:
    """``(imei, tag_id, events, weight)``: events of each device on items with the tag, and their scores' sum.

    An event counts in full for every tag of its item. Events are summed per device and item before
    they meet the item's tags, which stay together in one row, so an item on half of all events
    neither fills one task nor multiplies there.
    """
    acts = events.join(scored_events(rules), "event_name").groupBy("imei", "content_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("score").alias("weight")
    )
    tagged = split_hot_join(acts, item_tag_ids(versions), ["content_id"])
    return tagged.select("imei", F.explode("tag_ids").alias("tag_id"), "events", "weight").groupBy("imei", "tag_id").agg(
        F.sum("events").alias("events"), F.sum("weight").alias("weight")
    )


def device_tag_profile(events: DataFrame, rules: DataFrame, versions: DataFrame) -> DataFrame:
    """Each device's share of interest per tag, and how far it exceeds the share among all devices (lift).

    Shares of one device sum to 1. A share or lift whose divisor is 0 is NULL.
    """
    weights = device_tag_weights(events, rules, versions).checkpoint()
    tags = weights.groupBy("tag_id").agg(F.sum("weight").alias("tag_weight"))
    total = tags.agg(F.sum("tag_weight")).first()[0]
    share = F.try_divide("weight", F.sum("weight").over(Window.partitionBy("imei")))
    usual = F.try_divide("tag_weight", F.lit(total).cast("double"))
    return split_hot_join(weights.withColumn("share", share), tags, ["tag_id"], stage=False).select(
        "imei", "tag_id", "events", "weight", "share", F.try_divide("share", usual).alias("lift")
    )


# DuckDB SQL of the profile over the whole log.
DEVICE_TAG_PROFILE_SQL = "WITH " + user_events_cte("true") + "," + ALL_TAGS_CTE + """,
weights AS (
  SELECT imei, tag_id, count(*) AS events, sum(r.score) AS weight
  FROM user_events u JOIN event_rules r USING (event_name)
  JOIN (SELECT DISTINCT content_id, tag_id FROM tags) t USING (content_id)
  GROUP BY 1, 2
),
shares AS (SELECT *, weight / nullif(sum(weight) OVER (PARTITION BY imei), 0) AS share FROM weights)
SELECT imei, tag_id, events, weight, share,
  share / nullif(sum(weight) OVER (PARTITION BY tag_id) / nullif(sum(weight) OVER (), 0), 0) AS lift
FROM shares
"""
