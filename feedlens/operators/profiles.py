"""Profiles of the raw event log: client versions, repeats, lateness, activity, dwell.

Distinct device counts follow the same two-stage pattern as the report
(aggregate per key and device, then per key), which keeps them exact and
lets a hot device or item be combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    DWELL_EVENT,
    DWELL_PAGES,
    day_of,
    decimal_number,
    epoch_ms_13,
    int_part,
    numeric_version_gate,
    strip_control,
    version_filter,
    version_gate,
)

# Offset of the logs' local time (UTC+8) in milliseconds.
LOCAL_OFFSET_MS = 8 * 3600 * 1000
HOUR_MS = 3600 * 1000
DAY_MS = 24 * HOUR_MS

REJECT_REASONS = ("old_client", "no_device", "no_content", "bad_content", "placeholder_content")
ACCEPTED = "accepted"


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def local_day_of_ms(ms: Column) -> Column:
    """``yyyyMMdd`` of an epoch-ms instant in the logs' local time (UTC+8).

    Integer arithmetic on a DATE keeps the result independent of the session
    time zone.
    """
    days = F.floor((ms + F.lit(LOCAL_OFFSET_MS)) / F.lit(DAY_MS)).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyyMMdd")


def local_hour_index(ms: Column) -> Column:
    """Whole hours since the epoch, in local time, of an epoch-ms instant."""
    return F.floor((ms + F.lit(LOCAL_OFFSET_MS)) / F.lit(HOUR_MS))


def stat_hour_index(stat_date: Column) -> Column:
    """Whole hours since the epoch of an arrival hour ``yyyyMMddHH`` (local time)."""
    d = F.try_to_date(F.substring(stat_date, 1, 8), "yyyyMMdd")
    h = F.substring(stat_date, 9, 2).try_cast("int")
    return F.unix_date(d).cast("bigint") * 24 + h


def client_version_mix(raw: DataFrame, day: str) -> DataFrame:
    """Rows and devices per client version on a day, with both version gates."""
    rows = raw.where(F.col("stat_date").startswith(day)).select(
        "pkg_ver", F.col("platform")["_umid_"].alias("umid")
    )
    per_dev = rows.groupBy("pkg_ver", "umid").agg(F.count(F.lit(1)).alias("n"))
    m = per_dev.groupBy("pkg_ver").agg(F.sum("n").alias("n"), F.count("umid").alias("devices"))
    return m.select(
        "pkg_ver", "n", "devices",
        version_gate(F.col("pkg_ver")).alias("text_gate"),
        numeric_version_gate(F.col("pkg_ver")).alias("numeric_gate"),
    )


def canonical_map(m: Column) -> Column:
    """A map as its entries sorted by key: equal for equal key-value sets, and groupable."""
    return F.array_sort(F.map_entries(m))


def row_fingerprint() -> Column:
    """SHA-256 of a raw event: equal for two rows exactly when all five columns are.

    Maps count as their key-sorted entries, so key order does not matter. Jobs
    that look for repeats shuffle these 32 bytes instead of the row's maps.
    """
    maps = [canonical_map(F.col(c)).alias(c) for c in ("platform", "event_infos", "event_values")]
    return F.unhex(F.sha2(F.to_json(F.struct(*maps, "pkg_ver", "stat_date")), 256))


def duplicate_event_profile(raw: DataFrame) -> DataFrame:
    """Rows and distinct rows per arrival day and event name."""
    rows = raw.select(
        day_of(F.col("stat_date")).alias("day"),
        F.col("event_infos")["_name_"].alias("event_name"),
        row_fingerprint().alias("fingerprint"),
    )
    distinct_rows = rows.groupBy("day", "event_name", "fingerprint").agg(F.count(F.lit(1)).alias("n"))
    return distinct_rows.groupBy("day", "event_name").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )


def late_event_profile(raw: DataFrame) -> DataFrame:
    """Rows per arrival day by lateness band between event time and arrival hour."""
    ms = epoch_ms_13(F.col("event_infos")["_time_"])
    lag = stat_hour_index(F.col("stat_date")) - local_hour_index(ms)
    band = (
        F.when(ms.isNull() | lag.isNull(), "unparsed")
        .when(lag < 0, "early")
        .when(lag == 0, "on_time")
        .when(lag < 24, "late_hours")
        .otherwise("late_days")
    )
    return raw.groupBy(day_of(F.col("stat_date")).alias("day"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("n")
    )


def daily_active_devices(raw: DataFrame) -> DataFrame:
    """Rows and distinct devices per arrival day and operating system."""
    rows = raw.select(
        day_of(F.col("stat_date")).alias("day"),
        F.col("platform")["_os_"].alias("os"),
        F.col("platform")["_umid_"].alias("umid"),
    )
    per_dev = rows.groupBy("day", "os", "umid").agg(F.count(F.lit(1)).alias("n"))
    return per_dev.groupBy("day", "os").agg(F.sum("n").alias("events"), F.count("umid").alias("devices"))


def validation_reason() -> Column:
    """First action rule a raw row fails, or ``accepted``."""
    content = F.col("event_values")["content_id"]
    num = decimal_number(content)
    return (
        F.when(~version_gate(F.col("pkg_ver")), "old_client")
        .when(F.col("platform")["_umid_"].isNull(), "no_device")
        .when(content.isNull(), "no_content")
        .when(num.isNull(), "bad_content")
        .when(num == 0, "placeholder_content")
        .otherwise(ACCEPTED)
    )


def classify_raw_events(raw: DataFrame, day: str | None) -> DataFrame:
    """Raw rows (of ``day``, or all) with their validation reason."""
    rows = raw if day is None else raw.where(F.col("stat_date").startswith(day))
    return rows.withColumn("reason", validation_reason())


def reason_counts(classified: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows per reason (and keys) of classified raw rows."""
    return classified.groupBy(*(keys or []), "reason").agg(F.count(F.lit(1)).alias("n"))


def dwell_by_page(raw: DataFrame, day: str) -> DataFrame:
    """Stays, devices and dwell time per page name (as given) on a day, version-gated."""
    rows = raw.where(
        F.col("stat_date").startswith(day) & version_filter(F.col("pkg_ver"))
        & (F.col("event_infos")["_name_"] == DWELL_EVENT)
    ).select(
        F.col("event_values")["page_name"].alias("page_name"),
        F.col("platform")["_umid_"].alias("umid"),
        int_part(F.col("event_values")["duration"]).alias("dur"),
    )
    per_dev = rows.groupBy("page_name", "umid").agg(F.count(F.lit(1)).alias("n"), F.sum("dur").alias("d"))
    return per_dev.groupBy("page_name").agg(
        F.sum("n").alias("stays"), F.count("umid").alias("devices"), F.sum("d").alias("duration")
    )


def dwell_rows(raw: DataFrame, day: str) -> DataFrame:
    """Version-gated dwell rows of the report's pages on a day, with parsed duration."""
    name = F.col("event_infos")["_name_"]
    return raw.where(
        F.col("stat_date").startswith(day) & version_filter(F.col("pkg_ver"))
        & (name == DWELL_EVENT) & F.col("event_values")["page_name"].isin(*DWELL_PAGES)
    ).select(
        F.col("event_values")["page_name"].alias("page_name"),
        F.col("event_values")["content_id"].alias("content_id"),
        int_part(F.col("event_values")["duration"]).alias("dur"),
    )


def dwell_per_item(raw: DataFrame, day: str) -> DataFrame:
    """Dwell time per trimmed item id on feed, video and article pages."""
    rows = dwell_rows(raw, day).where(F.col("content_id").isNotNull())
    m = rows.groupBy(strip_control(F.col("content_id")).alias("content_id")).agg(
        F.count("dur").alias("stays"), F.sum("dur").alias("duration")
    )
    return m.select("content_id", "stays", "duration", _ratio(F.col("duration"), F.col("stays")).alias("mean_duration"))


def video_play_progress(raw: DataFrame, day: str) -> DataFrame:
    """Plays, rated plays, mean progress and completions per video item (no version gate)."""
    rate = F.col("event_values")["rate"].try_cast("double")
    progress = F.when((rate >= 0) & (rate <= 1) & ~F.isnan(rate), rate)
    rows = raw.where(
        F.col("stat_date").startswith(day) & (F.col("event_infos")["_name_"] == "video_play")
    ).select(strip_control(F.col("event_values")["content_id"]).alias("content_id"), progress.alias("p"))
    rows = rows.where(F.col("content_id").isNotNull() & (F.col("content_id") != ""))
    return rows.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count("p").alias("rated"),
        F.avg("p").alias("mean_progress"),
        F.count_if(F.col("p") >= 0.9).alias("completions"),
    )


_TRIM = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_INT_PART = r"TRY_CAST(regexp_extract({0}, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT)"

# DuckDB SQL stating each profile independently (day 20180702 where a day applies).
CLIENT_VERSION_MIX_SQL = """
SELECT pkg_ver, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT platform['_umid_']) AS BIGINT) AS devices,
  COALESCE(pkg_ver >= '1.0.7', false) AS text_gate,
  CASE WHEN pkg_ver IS NULL OR pkg_ver = '' OR NOT regexp_matches(pkg_ver, '^[0-9]+(\\.[0-9]+)*$') THEN NULL
       ELSE (list_transform(string_split(pkg_ver, '.'), lambda x: CAST(x AS HUGEINT))
             || list_transform(range(greatest(0, 3 - len(string_split(pkg_ver, '.')))), lambda x: CAST(0 AS HUGEINT)))
            >= [1::HUGEINT, 0::HUGEINT, 7::HUGEINT] END AS numeric_gate
FROM raw_events WHERE stat_date LIKE '20180702%' GROUP BY pkg_ver
"""

DAILY_ACTIVE_DEVICES_SQL = """
SELECT substr(stat_date, 1, 8) AS day, platform['_os_'] AS os, CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT platform['_umid_']) AS BIGINT) AS devices
FROM raw_events GROUP BY 1, 2
"""

DUPLICATE_EVENT_PROFILE_SQL = """
WITH c AS (
  SELECT substr(stat_date, 1, 8) AS day, event_infos['_name_'] AS event_name,
    list_sort(map_entries(platform)) AS p, list_sort(map_entries(event_infos)) AS i,
    list_sort(map_entries(event_values)) AS v, pkg_ver, stat_date
  FROM raw_events
)
SELECT day, event_name, CAST(count(*) AS BIGINT) AS n_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT p, i, v, pkg_ver, stat_date FROM c c2
        WHERE c2.day = c.day AND c2.event_name IS NOT DISTINCT FROM c.event_name)) AS BIGINT) AS n_distinct
FROM c GROUP BY day, event_name
"""

LATE_EVENT_PROFILE_SQL = """
WITH t AS (
  SELECT substr(stat_date, 1, 8) AS day,
    CASE WHEN regexp_matches(event_infos['_time_'], '^[0-9]{13}$') THEN CAST(event_infos['_time_'] AS BIGINT) END AS ms,
    (date_diff('day', DATE '1970-01-01', strptime(substr(stat_date, 1, 8), '%Y%m%d')::DATE) * 24
       + CAST(substr(stat_date, 9, 2) AS INTEGER)) AS sh
  FROM raw_events
)
SELECT day,
  CASE WHEN ms IS NULL THEN 'unparsed'
       WHEN sh - floor((ms + 28800000) / 3600000) < 0 THEN 'early'
       WHEN sh - floor((ms + 28800000) / 3600000) = 0 THEN 'on_time'
       WHEN sh - floor((ms + 28800000) / 3600000) < 24 THEN 'late_hours'
       ELSE 'late_days' END AS band,
  CAST(count(*) AS BIGINT) AS n
FROM t GROUP BY 1, 2
"""

RAW_EVENT_VALIDATION_SQL = """
SELECT reason, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT CASE WHEN pkg_ver IS NULL OR pkg_ver < '1.0.7' THEN 'old_client'
              WHEN platform['_umid_'] IS NULL THEN 'no_device'
              WHEN event_values['content_id'] IS NULL THEN 'no_content'
              WHEN TRY_CAST(event_values['content_id'] AS DOUBLE) IS NULL THEN 'bad_content'
              WHEN TRY_CAST(event_values['content_id'] AS DOUBLE) = 0 THEN 'placeholder_content'
              ELSE 'accepted' END AS reason
  FROM raw_events WHERE stat_date LIKE '20180702%'
) GROUP BY reason
"""

DWELL_BY_PAGE_SQL = f"""
SELECT event_values['page_name'] AS page_name, CAST(count(*) AS BIGINT) AS stays,
  CAST(count(DISTINCT platform['_umid_']) AS BIGINT) AS devices,
  CAST(sum({_INT_PART.format("event_values['duration']")}) AS BIGINT) AS duration
FROM raw_events
WHERE stat_date LIKE '20180702%' AND pkg_ver >= '1.0.7' AND event_infos['_name_'] = 'page_stay_time'
GROUP BY 1
"""

DWELL_PER_ITEM_SQL = f"""
WITH d AS (
  SELECT {_TRIM.format("event_values['content_id']")} AS content_id,
    {_INT_PART.format("event_values['duration']")} AS dur
  FROM raw_events
  WHERE stat_date LIKE '20180702%' AND pkg_ver >= '1.0.7' AND event_infos['_name_'] = 'page_stay_time'
    AND event_values['page_name'] IN ('page_main_command', 'Page_video_details', 'Page_graphic_details')
    AND event_values['content_id'] IS NOT NULL
)
SELECT content_id, CAST(count(dur) AS BIGINT) AS stays, CAST(sum(dur) AS BIGINT) AS duration,
  sum(dur)::DOUBLE / NULLIF(count(dur), 0) AS mean_duration
FROM d GROUP BY content_id
"""

VIDEO_PLAY_PROGRESS_SQL = f"""
WITH v AS (
  SELECT {_TRIM.format("event_values['content_id']")} AS content_id,
    TRY_CAST(event_values['rate'] AS DOUBLE) AS r
  FROM raw_events WHERE stat_date LIKE '20180702%' AND event_infos['_name_'] = 'video_play'
), p AS (
  SELECT content_id, CASE WHEN r >= 0 AND r <= 1 AND NOT isnan(r) THEN r END AS p FROM v
  WHERE content_id IS NOT NULL AND content_id <> ''
)
SELECT content_id, CAST(count(*) AS BIGINT) AS plays, CAST(count(p) AS BIGINT) AS rated, avg(p) AS mean_progress,
  CAST(count(*) FILTER (WHERE p >= 0.9) AS BIGINT) AS completions
FROM p GROUP BY content_id
"""
