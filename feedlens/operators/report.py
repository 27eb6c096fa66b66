"""Daily A/B report: exposures, clicks and dwell time per recommendation arm.

One scan of the event log feeds every metric. The plan is two aggregations:

1. per ``(keys, arm, device)`` and, through a grouping set, per
   ``(keys, device)`` for the whole app, counting exposure, click and dwell
   rows (a partial, map-side aggregation, so a device that is on a third of
   all rows still costs one row per task);
2. per ``(keys, arm)``, summing those counts and counting devices with at
   least one exposure or click, which makes the distinct counts exact without
   Spark's ``Expand`` of several ``count(DISTINCT ...)``.

The small result is then joined to the configured arms (plus ``app``) so the
report always has one row per arm, with the configured defaults for arms that
had no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    CLICK_EVENT,
    DWELL_EVENT,
    DWELL_PAGES,
    EXPOSURE_EVENTS,
    day_of,
    int_part,
    client_gate,
)

APP = "app"

REPORT_COLUMNS = [
    "name", "pv", "pv_device", "uv", "uv_device", "duration", "pv_ctr", "uv_ctr", "duration_pp",
]


def report_events(raw: DataFrame, day: str | None = None, gate: bool = True, version_order: str = "text") -> DataFrame:
    """Project the raw log to the fields the report reads.

    Keeps rows whose ``stat_date`` starts with ``day`` (all rows if None) and,
    with ``gate``, whose client version passes the gate (text order by
    default, see :func:`client_gate`). Map values are
    extracted here, before any shuffle, so only these narrow columns move.
    """
    cond = F.lit(True)
    if day is not None:
        cond = F.col("stat_date").startswith(day)
    if gate:
        cond = cond & client_gate(F.col("pkg_ver"), version_order)
    name = F.col("event_infos")["_name_"]
    page = F.col("event_values")["page_name"]
    is_dwell = (name == DWELL_EVENT) & page.isin(*DWELL_PAGES)
    return raw.where(cond).select(
        F.col("stat_date"),
        F.col("platform")["_umid_"].alias("umid"),
        F.col("event_values")["algoVersion"].alias("arm"),
        F.coalesce(name.isin(*EXPOSURE_EVENTS), F.lit(False)).alias("is_exp"),
        F.coalesce(name == CLICK_EVENT, F.lit(False)).alias("is_click"),
        F.coalesce(is_dwell, F.lit(False)).alias("is_dwell"),
        F.when(is_dwell, int_part(F.col("event_values")["duration"])).alias("dur"),
        F.col("event_infos")["_time_"].alias("event_time"),
        F.col("event_values")["content_id"].alias("content_id"),
        F.col("event_values")["position"].try_cast("int").alias("position"),
        F.col("event_infos")["_session_"].alias("session"),
    )


def arm_metrics(events: DataFrame, keys: list[str] | None = None, all_rows: bool = False) -> DataFrame:
    """Exact per-arm and whole-app metrics of :func:`report_events` rows.

    Returns one row per ``keys`` and raw arm value (``total`` false) and one
    per ``keys`` for the whole app (``total`` true, ``arm`` NULL), with:
    ``exp_rows``, ``pv``, ``pv_device``, ``click_rows``, ``uv``, ``uv_device``,
    ``dwell_rows``, ``dwell_parsed`` and ``duration`` (NULL if none parsed).
    """
    return combine_device_counters(device_counters(events, keys, all_rows), keys)


def device_counters(events: DataFrame, keys: list[str] | None = None, all_rows: bool = False) -> DataFrame:
    """Stage one of :func:`arm_metrics`: row counters per keys, arm and device.

    Rows per ``(keys, arm, umid)`` plus, through a grouping set, per
    ``(keys, umid)`` with ``total`` true. Counters of separate batches of
    rows can be unioned and combined later, which is how the streaming
    report keeps exact device counts.
    """
    keys = list(keys or [])
    # Only exposure, click and dwell rows carry metrics; with ``all_rows`` every
    # key value with any row still gets its (zero) metrics.
    relevant = events if all_rows else events.where(F.col("is_exp") | F.col("is_click") | F.col("is_dwell"))
    return relevant.groupingSets(
        [[*keys, "arm", "umid"], [*keys, "umid"]], *keys, "arm", "umid"
    ).agg(
        (F.grouping("arm") == 1).alias("total"),
        F.count_if("is_exp").alias("exp_rows"),
        F.count_if("is_click").alias("click_rows"),
        F.count_if("is_dwell").alias("dwell_rows"),
        F.count("dur").alias("dwell_parsed"),
        F.sum("dur").alias("dur_sum"),
    )


def combine_device_counters(counters: DataFrame, keys: list[str] | None = None, merge_batches: bool = False) -> DataFrame:
    """Stage two of :func:`arm_metrics`: sum counters and count devices per keys and arm.

    With ``merge_batches`` the counters of one device from several batches
    are summed first.
    """
    keys = list(keys or [])
    if merge_batches:
        counters = counters.groupBy(*keys, "total", "arm", "umid").agg(
            *[F.sum(c).alias(c) for c in ("exp_rows", "click_rows", "dwell_rows", "dwell_parsed")],
            F.sum("dur_sum").alias("dur_sum"),
        )
    has_dev = F.col("umid").isNotNull()
    return counters.groupBy(*keys, "total", "arm").agg(
        F.sum("exp_rows").alias("exp_rows"),
        F.coalesce(F.sum(F.when(has_dev, F.col("exp_rows"))), F.lit(0)).alias("pv"),
        F.count_if(has_dev & (F.col("exp_rows") > 0)).alias("pv_device"),
        F.sum("click_rows").alias("click_rows"),
        F.coalesce(F.sum(F.when(has_dev, F.col("click_rows"))), F.lit(0)).alias("uv"),
        F.count_if(has_dev & (F.col("click_rows") > 0)).alias("uv_device"),
        F.sum("dwell_rows").alias("dwell_rows"),
        F.sum("dwell_parsed").alias("dwell_parsed"),
        F.sum("dur_sum").alias("duration"),
    )


def report_names(arms: DataFrame) -> DataFrame:
    """The report's rows: each configured arm in order, then ``app``."""
    spark = arms.sparkSession
    app = spark.range(1).select(F.lit(APP).alias("name"), F.lit(None).cast("int").alias("seq"), F.lit(True).alias("total"))
    listed = arms.select(F.col("arm").alias("name"), F.col("seq"), F.lit(False).alias("total"))
    return listed.unionByName(app)


def _joined(metrics: DataFrame, arms: DataFrame) -> DataFrame:
    """Left-join metrics onto the report rows."""
    m = metrics.withColumn("name", F.when(F.col("total"), F.lit(APP)).otherwise(F.col("arm"))).drop("arm")
    return report_names(arms).join(m, on=["name", "total"], how="left")


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def finish_report(joined: DataFrame, missing: int | None = -1, keys: list[str] | None = None) -> DataFrame:
    """Apply defaults and ratios to report rows joined with their metrics.

    An arm without matching rows for a metric gets ``missing``; ``app`` counts
    are 0 when empty; a duration with nothing summed is ``missing``. Ratios use
    the values after defaults and are NULL when the divisor is 0.
    """
    keys = list(keys or [])
    miss = F.lit(missing).cast("bigint")
    total = F.col("total")

    def metric(value: str, rows: str) -> Column:
        present = F.coalesce(F.col(rows), F.lit(0)) > 0
        return F.when(present, F.col(value)).when(total, F.lit(0)).otherwise(miss)

    out = joined.select(
        *keys,
        "name",
        "seq",
        metric("pv", "exp_rows").alias("pv"),
        metric("pv_device", "exp_rows").alias("pv_device"),
        metric("uv", "click_rows").alias("uv"),
        metric("uv_device", "click_rows").alias("uv_device"),
        F.when(F.coalesce(F.col("dwell_parsed"), F.lit(0)) > 0, F.col("duration")).otherwise(miss).alias("duration"),
    )
    out = out.select(
        *keys,
        *REPORT_COLUMNS[:6],
        _ratio(F.col("uv"), F.col("pv")).alias("pv_ctr"),
        _ratio(F.col("uv_device"), F.col("pv_device")).alias("uv_ctr"),
        _ratio(F.col("duration"), F.col("pv_device")).alias("duration_pp"),
        "seq",
    )
    return out


def daily_ab_report(
    raw: DataFrame, arms: DataFrame, day: str, missing: int | None = -1, version_order: str = "text"
) -> DataFrame:
    """Six-row (per configured arm, plus ``app``) A/B report of one arrival day.

    ``missing`` fills metrics of arms without rows (``None`` leaves NULLs);
    ``version_order="numeric"`` lets ``1.0.10`` and later clients pass the gate.
    """
    metrics = arm_metrics(report_events(raw, day, version_order=version_order))
    report = finish_report(_joined(metrics, arms), missing)
    return report.orderBy(F.col("seq").asc_nulls_last()).select(*REPORT_COLUMNS)


def report_by_day(raw: DataFrame, arms: DataFrame, days: list[str], missing: int | None = -1) -> DataFrame:
    """The daily report of several arrival days in one scan, keyed by ``stat_date``.

    Each day's rows equal a single-day run of :func:`daily_ab_report`.
    """
    cond = F.lit(False)
    for d in days:
        cond = cond | F.col("stat_date").startswith(d)
    ev = report_events(raw.where(cond)).withColumn("day", day_of(F.col("stat_date")))
    metrics = arm_metrics(ev, ["day"])
    names = report_names(arms).withColumn("day", F.explode(F.array(*[F.lit(d) for d in days])))
    m = metrics.withColumn("name", F.when(F.col("total"), F.lit(APP)).otherwise(F.col("arm"))).drop("arm")
    joined = names.join(m, on=["day", "name", "total"], how="left")
    out = finish_report(joined, missing, keys=["day"])
    return out.orderBy("day", F.col("seq").asc_nulls_last()).select(
        F.col("day").cast("bigint").alias("stat_date"), *REPORT_COLUMNS
    )


def _part(raw: DataFrame, arms: DataFrame, day: str, rows_col: str) -> DataFrame:
    """Report rows of ``app`` (always) and of configured arms with ``rows_col`` > 0.

    The metrics are joined onto the report's names in a single branch, so
    the log is scanned once.
    """
    m = arm_metrics(report_events(raw, day))
    m = m.withColumn("name", F.when(F.col("total"), F.lit(APP)).otherwise(F.col("arm"))).drop("arm")
    j = report_names(arms).join(m, ["name", "total"], "left")
    return j.where(F.col("total") | (F.coalesce(F.col(rows_col), F.lit(0)) > 0))


def exposure_stats(raw: DataFrame, arms: DataFrame, day: str) -> DataFrame:
    """Exposures and exposed devices for ``app`` and each configured arm with exposures."""
    m = _part(raw, arms, day, "exp_rows")
    return m.select("name", F.coalesce("pv", F.lit(0)).alias("pv"), F.coalesce("pv_device", F.lit(0)).alias("pv_device"))


def click_stats(raw: DataFrame, arms: DataFrame, day: str) -> DataFrame:
    """Clicks and clicking devices for ``app`` and each configured arm with clicks."""
    m = _part(raw, arms, day, "click_rows")
    return m.select("name", F.coalesce("uv", F.lit(0)).alias("uv"), F.coalesce("uv_device", F.lit(0)).alias("uv_device"))


def dwell_stats(raw: DataFrame, arms: DataFrame, day: str) -> DataFrame:
    """Dwell time on feed, video and article pages for ``app`` and each configured arm.

    An arm appears when it has at least one qualifying row; ``duration`` is
    NULL when no duration parses.
    """
    m = _part(raw, arms, day, "dwell_rows")
    return m.select("name", F.col("duration").alias("duration"))


# DuckDB SQL stating the daily report of 20180702 independently of the plan above.
DAILY_AB_REPORT_SQL = r"""
WITH ev AS (
  SELECT platform['_umid_'] AS u,
         event_infos['_name_'] AS n,
         event_values['algoVersion'] AS arm,
         event_values['page_name'] AS page,
         TRY_CAST(regexp_extract(event_values['duration'], '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT) AS dur
  FROM raw_events
  WHERE stat_date LIKE '20180702%' AND pkg_ver >= '1.0.7'
),
names AS (
  SELECT arm AS name, seq, false AS total FROM report_arms
  UNION ALL SELECT 'app', NULL, true
),
m AS (
  SELECT nm.name, nm.seq, nm.total,
    count(*) FILTER (WHERE ev.n IN ('content_exposure', 'channel_item_exposure')) AS exp_rows,
    count(ev.u) FILTER (WHERE ev.n IN ('content_exposure', 'channel_item_exposure')) AS pv,
    count(DISTINCT ev.u) FILTER (WHERE ev.n IN ('content_exposure', 'channel_item_exposure')) AS pv_device,
    count(*) FILTER (WHERE ev.n = 'content_click') AS click_rows,
    count(ev.u) FILTER (WHERE ev.n = 'content_click') AS uv,
    count(DISTINCT ev.u) FILTER (WHERE ev.n = 'content_click') AS uv_device,
    count(ev.dur) FILTER (WHERE ev.n = 'page_stay_time'
      AND ev.page IN ('page_main_command', 'Page_video_details', 'Page_graphic_details')) AS dur_n,
    sum(ev.dur) FILTER (WHERE ev.n = 'page_stay_time'
      AND ev.page IN ('page_main_command', 'Page_video_details', 'Page_graphic_details')) AS dur_sum
  FROM names nm LEFT JOIN ev ON nm.total OR ev.arm = nm.name
  GROUP BY nm.name, nm.seq, nm.total
),
d AS (
  SELECT name, seq,
    CAST(CASE WHEN exp_rows > 0 THEN pv WHEN total THEN 0 ELSE -1 END AS BIGINT) AS pv,
    CAST(CASE WHEN exp_rows > 0 THEN pv_device WHEN total THEN 0 ELSE -1 END AS BIGINT) AS pv_device,
    CAST(CASE WHEN click_rows > 0 THEN uv WHEN total THEN 0 ELSE -1 END AS BIGINT) AS uv,
    CAST(CASE WHEN click_rows > 0 THEN uv_device WHEN total THEN 0 ELSE -1 END AS BIGINT) AS uv_device,
    CAST(CASE WHEN dur_n > 0 THEN dur_sum ELSE -1 END AS BIGINT) AS duration
  FROM m
)
SELECT name, pv, pv_device, uv, uv_device, duration,
  CAST(uv AS DOUBLE) / NULLIF(pv, 0) AS pv_ctr,
  CAST(uv_device AS DOUBLE) / NULLIF(pv_device, 0) AS uv_ctr,
  CAST(duration AS DOUBLE) / NULLIF(pv_device, 0) AS duration_pp
FROM d
ORDER BY seq NULLS LAST
"""


def report_by_day_sql(days_sql: str, stat_date_first: bool = True) -> str:
    """DuckDB SQL of the daily report for each day listed by ``days_sql`` (one ``day`` column)."""
    cols = "name, pv, pv_device, uv, uv_device, duration, pv_ctr, uv_ctr, duration_pp"
    select = f"CAST(day AS BIGINT) AS stat_date, {cols}" if stat_date_first else f"{cols}, CAST(day AS BIGINT) AS stat_date"
    return rf"""
WITH days AS ({days_sql}),
ev AS (
  SELECT substr(stat_date, 1, 8) AS day, platform['_umid_'] AS u, event_infos['_name_'] AS n,
         event_values['algoVersion'] AS arm, event_values['page_name'] AS page,
         TRY_CAST(regexp_extract(event_values['duration'], '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT) AS dur
  FROM raw_events
  WHERE pkg_ver >= '1.0.7' AND substr(stat_date, 1, 8) IN (SELECT day FROM days)
),
names AS (SELECT arm AS name, seq, false AS total FROM report_arms UNION ALL SELECT 'app', NULL, true),
grid AS (SELECT * FROM days, names),
m AS (
  SELECT g.day, g.name, g.total,
    count(*) FILTER (WHERE ev.n IN ('content_exposure', 'channel_item_exposure')) AS exp_rows,
    count(ev.u) FILTER (WHERE ev.n IN ('content_exposure', 'channel_item_exposure')) AS pv,
    count(DISTINCT ev.u) FILTER (WHERE ev.n IN ('content_exposure', 'channel_item_exposure')) AS pv_device,
    count(*) FILTER (WHERE ev.n = 'content_click') AS click_rows,
    count(ev.u) FILTER (WHERE ev.n = 'content_click') AS uv,
    count(DISTINCT ev.u) FILTER (WHERE ev.n = 'content_click') AS uv_device,
    count(ev.dur) FILTER (WHERE ev.n = 'page_stay_time'
      AND ev.page IN ('page_main_command', 'Page_video_details', 'Page_graphic_details')) AS dur_n,
    sum(ev.dur) FILTER (WHERE ev.n = 'page_stay_time'
      AND ev.page IN ('page_main_command', 'Page_video_details', 'Page_graphic_details')) AS dur_sum
  FROM grid g LEFT JOIN ev ON ev.day = g.day AND (g.total OR ev.arm = g.name)
  GROUP BY g.day, g.name, g.total
),
d AS (
  SELECT day, name,
    CAST(CASE WHEN exp_rows > 0 THEN pv WHEN total THEN 0 ELSE -1 END AS BIGINT) AS pv,
    CAST(CASE WHEN exp_rows > 0 THEN pv_device WHEN total THEN 0 ELSE -1 END AS BIGINT) AS pv_device,
    CAST(CASE WHEN click_rows > 0 THEN uv WHEN total THEN 0 ELSE -1 END AS BIGINT) AS uv,
    CAST(CASE WHEN click_rows > 0 THEN uv_device WHEN total THEN 0 ELSE -1 END AS BIGINT) AS uv_device,
    CAST(CASE WHEN dur_n > 0 THEN dur_sum ELSE -1 END AS BIGINT) AS duration
  FROM m
),
r AS (
  SELECT day, name, pv, pv_device, uv, uv_device, duration,
    CAST(uv AS DOUBLE) / NULLIF(pv, 0) AS pv_ctr,
    CAST(uv_device AS DOUBLE) / NULLIF(pv_device, 0) AS uv_ctr,
    CAST(duration AS DOUBLE) / NULLIF(pv_device, 0) AS duration_pp
  FROM d
)
SELECT {select} FROM r
"""


# DuckDB SQL of the report for 2018-06-25 to 2018-07-08, for two stored days, and for every arrival day.
REPORT_BACKFILL_SQL = report_by_day_sql(
    "SELECT strftime(DATE '2018-06-25' + CAST(i AS INTEGER), '%Y%m%d') AS day FROM range(14) t(i)"
)
REPORT_PARTITION_RERUN_SQL = report_by_day_sql(
    "SELECT * FROM (VALUES ('20180701'), ('20180702')) t(day)", stat_date_first=False
)
STREAM_DAILY_REPORT_SQL = report_by_day_sql("SELECT DISTINCT substr(stat_date, 1, 8) AS day FROM raw_events")


def _part_sql(metric_sql: str) -> str:
    return rf"""
WITH ev AS (
  SELECT platform['_umid_'] AS u, event_infos['_name_'] AS n, event_values['algoVersion'] AS arm,
         event_values['page_name'] AS page,
         TRY_CAST(regexp_extract(event_values['duration'], '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT) AS dur
  FROM raw_events WHERE stat_date LIKE '20180702%' AND pkg_ver >= '1.0.7'
),
names AS (SELECT arm AS name, false AS total FROM report_arms UNION ALL SELECT 'app', true),
m AS (
  SELECT nm.name, nm.total, {metric_sql}
  FROM names nm LEFT JOIN ev ON nm.total OR ev.arm = nm.name
  GROUP BY nm.name, nm.total
)
SELECT * EXCLUDE (total, rows_) FROM m WHERE total OR rows_ > 0
"""


_EXP = "ev.n IN ('content_exposure', 'channel_item_exposure')"
_DWELL = "ev.n = 'page_stay_time' AND ev.page IN ('page_main_command', 'Page_video_details', 'Page_graphic_details')"

# DuckDB SQL of the report's three parts for 20180702.
EXPOSURE_STATS_SQL = _part_sql(
    f"CAST(count(ev.u) FILTER (WHERE {_EXP}) AS BIGINT) AS pv, "
    f"CAST(count(DISTINCT ev.u) FILTER (WHERE {_EXP}) AS BIGINT) AS pv_device, "
    f"count(*) FILTER (WHERE {_EXP}) AS rows_"
)
CLICK_STATS_SQL = _part_sql(
    "CAST(count(ev.u) FILTER (WHERE ev.n = 'content_click') AS BIGINT) AS uv, "
    "CAST(count(DISTINCT ev.u) FILTER (WHERE ev.n = 'content_click') AS BIGINT) AS uv_device, "
    "count(*) FILTER (WHERE ev.n = 'content_click') AS rows_"
)
DWELL_STATS_SQL = _part_sql(
    f"CAST(sum(ev.dur) FILTER (WHERE {_DWELL}) AS BIGINT) AS duration, count(*) FILTER (WHERE {_DWELL}) AS rows_"
)
