"""Exposures over time: which one earned a click, and which came after a takedown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    CLICK_EVENT, EXPOSURE_EVENTS, decimal_number, digits_only, epoch_ms_13, is_nonzero_number, strip_control, version_filter,
)
from feedlens.operators.actions import UNKNOWN_ARM
from feedlens.operators.joins import split_hot_join


def timed_feed_events(raw: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Events of the given names that pass the action rules and carry a time, from all arrival days."""
    values, arm = F.col("event_values"), F.col("event_values")["algoVersion"]
    return raw.where(
        version_filter(F.col("pkg_ver"))
        & F.col("platform")["_umid_"].isNotNull()
        & is_nonzero_number(values["content_id"])
        & F.col("event_infos")["_name_"].isin(*names)
    ).select(
        F.col("platform")["_umid_"].alias("imei"),
        strip_control(values["content_id"]).alias("content_id"),
        F.col("event_infos")["_name_"].alias("event_name"),
        epoch_ms_13(F.col("event_infos")["_time_"]).alias("time"),
        F.when(arm.isNull() | (arm == "") | (arm == "null"), F.lit(UNKNOWN_ARM)).otherwise(arm).alias("algo_v"),
        values["position"].alias("position"),
        F.col("event_infos")["_session_"].alias("session"),
    ).where(F.col("time").isNotNull())


def click_attribution(raw: DataFrame) -> DataFrame:
    """Every distinct click with the device's latest exposure of the item up to then.

    Repeats collapse to one row per device, item and moment before the rows
    are put in order, so client resends cost nothing in the window.
    """
    events = timed_feed_events(raw, (CLICK_EVENT, *EXPOSURE_EVENTS))
    # The smallest arm, then the smallest position with NULL last, stands for a moment.
    source = F.struct("algo_v", F.col("position").isNull().alias("unplaced"), "position")
    moments = events.groupBy("imei", "content_id", "time").agg(
        F.max(F.col("event_name") == CLICK_EVENT).alias("clicked"),
        F.min(F.when(F.col("event_name") != CLICK_EVENT, source)).alias("source"),
    )
    so_far = Window.partitionBy("imei", "content_id").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    shown = F.when(F.col("source").isNotNull(), F.struct("time", "source.algo_v", "source.position"))
    return moments.select(
        "*", F.last(shown, ignorenulls=True).over(so_far).alias("shown"), F.count("source").over(so_far).alias("showings")
    ).where("clicked").select(
        "imei", "content_id", F.col("time").alias("click_time"), F.col("shown.time").alias("exposure_time"),
        "shown.algo_v", "shown.position", "showings",
    )


def down_periods(item_log: DataFrame) -> DataFrame:
    """``(content_id, periods)``: when each item was taken down, as ``[start, end)`` of version times.

    A version holds until the next one; versions of one time that disagree do not take the item down.
    """
    stamp = digits_only(F.col("update_time"))
    versions = item_log.where(F.col("content_id").isNotNull() & F.col("status").isNotNull() & (F.length(stamp) >= 10))
    down = F.coalesce(decimal_number(strip_control(F.col("status"))) == 0.0, F.lit(False))
    states = versions.groupBy(strip_control(F.col("content_id")).alias("content_id"), stamp.alias("start")).agg(F.min(down).alias("down"))
    following = F.lead("start").over(Window.partitionBy("content_id").orderBy("start"))
    periods = states.withColumn("end", following).where("down")
    return periods.groupBy("content_id").agg(F.collect_list(F.struct("start", "end")).alias("periods"))


def calendar_text(ms: Column) -> Column:
    """Epoch milliseconds as ``yyyyMMddHHmmss`` in UTC+8, whatever the session's time zone."""
    seconds = F.floor(ms / 1000).cast("decimal(18,6)")
    local = F.lit("1970-01-01 08:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return digits_only(local.cast("string"))


def takedown_exposures(raw: DataFrame, item_log: DataFrame) -> DataFrame:
    """Exposures, devices and the time span per item that was shown while taken down."""
    shown = timed_feed_events(raw, EXPOSURE_EVENTS).select("content_id", "imei", "time")
    found = split_hot_join(shown, down_periods(item_log), ["content_id"]).withColumn("at", calendar_text(F.col("time")))
    while_down = F.exists("periods", lambda p: (p["start"] <= F.col("at")) & (p["end"].isNull() | (F.col("at") < p["end"])))
    per_device = found.where(while_down).groupBy("content_id", "imei").agg(
        F.count(F.lit(1)).alias("n"), F.min("time").alias("first"), F.max("time").alias("last")
    )
    return per_device.groupBy("content_id").agg(
        F.sum("n").alias("exposures"), F.count(F.lit(1)).alias("devices"),
        F.min("first").alias("first_time"), F.max("last").alias("last_time"),
    )


# DuckDB SQL of the timed events, shared by the statements below.
_EVENTS_CTE = r"""
ev AS (
  SELECT platform['_umid_'] AS imei, regexp_replace(event_values['content_id'], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content_id,
    event_infos['_name_'] AS name, CAST(event_infos['_time_'] AS BIGINT) AS t,
    CASE WHEN coalesce(event_values['algoVersion'], '') IN ('', 'null') THEN 'unk' ELSE event_values['algoVersion'] END AS algo_v,
    event_values['position'] AS position
  FROM raw_events
  WHERE pkg_ver >= '1.0.7' AND platform['_umid_'] IS NOT NULL AND TRY_CAST(event_values['content_id'] AS DOUBLE) <> 0
    AND regexp_full_match(event_infos['_time_'], '[0-9]{13}')
),
shows AS (SELECT * FROM ev WHERE name IN ('content_exposure', 'channel_item_exposure'))
"""

CLICK_ATTRIBUTION_SQL = "WITH " + _EVENTS_CTE + r""",
clicks AS (SELECT DISTINCT imei, content_id, t AS click_time FROM ev WHERE name = 'content_click'),
pairs AS (
  SELECT c.*, s.t, s.algo_v, s.position,
    row_number() OVER (PARTITION BY c.imei, c.content_id, click_time ORDER BY s.t DESC, s.algo_v, s.position NULLS LAST) AS rn,
    count(DISTINCT s.t) OVER (PARTITION BY c.imei, c.content_id, click_time) AS showings
  FROM clicks c LEFT JOIN shows s ON s.imei = c.imei AND s.content_id = c.content_id AND s.t <= c.click_time
)
SELECT imei, content_id, click_time, t AS exposure_time, algo_v, position, showings FROM pairs WHERE rn = 1
"""

TAKEDOWN_EXPOSURES_SQL = "WITH " + _EVENTS_CTE + r""",
versions AS (
  SELECT regexp_replace(content_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content_id, regexp_replace(update_time, '[^0-9]', '', 'g') AS ut,
    coalesce(TRY_CAST(regexp_replace(status, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 0, false) AS down
  FROM item_log WHERE content_id IS NOT NULL AND status IS NOT NULL
),
states AS (SELECT content_id, ut, bool_and(down) AS down FROM versions WHERE length(ut) >= 10 GROUP BY ALL),
numbered AS (
  SELECT row_number() OVER () AS id, content_id, imei, t,
    strftime(TIMESTAMP '1970-01-01 08:00:00' + to_seconds(t // 1000), '%Y%m%d%H%M%S') AS at
  FROM shows
),
inforce AS (
  SELECT n.id, any_value(n.content_id) AS content_id, any_value(n.imei) AS imei, any_value(n.t) AS t, arg_max(s.down, s.ut) AS down
  FROM numbered n JOIN states s ON s.content_id = n.content_id AND s.ut <= n.at GROUP BY n.id
)
SELECT content_id, count(*) AS exposures, count(DISTINCT imei) AS devices, min(t) AS first_time, max(t) AS last_time
FROM inforce WHERE down GROUP BY content_id
"""
