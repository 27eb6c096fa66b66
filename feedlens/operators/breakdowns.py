"""Report breakdowns: other time grains, confidence intervals and A/B hygiene checks.

They reuse the report's projection (:func:`report_events`) and its exact
two-stage metrics (:func:`arm_metrics`), so each is one scan of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import epoch_ms_13
from feedlens.operators.profiles import local_day_of_ms
from feedlens.operators.report import APP, arm_metrics, report_events, report_names

# Two-sided 95% normal quantile of the Wilson score interval.
Z_95 = 1.96


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def zero_if_missing(name: str) -> Column:
    """A count column, 0 where the left join found no metrics."""
    return F.coalesce(F.col(name), F.lit(0)).alias(name)


def _named(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("name", F.when(F.col("total"), F.lit(APP)).otherwise(F.col("arm"))).drop("arm")


def _days_filter(days: list[str]) -> Column:
    cond = F.lit(False)
    for d in days:
        cond = cond | F.col("stat_date").startswith(d)
    return cond


def weekly_arm_report(raw: DataFrame, arms: DataFrame, days: list[str]) -> DataFrame:
    """Exposures, clicks and devices per arm and app over several days, devices counted once."""
    m = _named(arm_metrics(report_events(raw.where(_days_filter(days)))))
    j = report_names(arms).join(m, ["name", "total"], "left")
    out = j.select("name", "seq", zero_if_missing("pv"), zero_if_missing("pv_device"), zero_if_missing("uv"), zero_if_missing("uv_device"))
    return out.orderBy(F.col("seq").asc_nulls_last()).select(
        "name", "pv", "pv_device", "uv", "uv_device",
        _ratio(F.col("uv"), F.col("pv")).alias("pv_ctr"),
        _ratio(F.col("uv_device"), F.col("pv_device")).alias("uv_ctr"),
    )


def report_by_event_day(raw: DataFrame, arms: DataFrame, days: list[str]) -> DataFrame:
    """Exposures and clicks per arm by the local day the event happened.

    Rows whose event time is not a 13-digit epoch-ms text are dropped; every
    day of ``days`` gets a row per arm and ``app``, 0 when empty.
    """
    ev = report_events(raw)
    ev = ev.withColumn("event_day", local_day_of_ms(epoch_ms_13(F.col("event_time"))))
    ev = ev.where(F.col("event_day").isin(*days))
    m = _named(arm_metrics(ev, ["event_day"]))
    names = report_names(arms).withColumn("event_day", F.explode(F.array(*[F.lit(d) for d in days])))
    j = names.join(m, ["event_day", "name", "total"], "left")
    return j.select(
        "event_day", "name", zero_if_missing("pv"), zero_if_missing("pv_device"), zero_if_missing("uv"), zero_if_missing("uv_device"),
    ).withColumn("pv_ctr", _ratio(F.col("uv"), F.col("pv")))


def wilson_interval(k: Column, n: Column, z: float = Z_95) -> tuple[Column, Column, Column]:
    """Click-through rate ``k/n`` and its Wilson score interval (NULL if n = 0 or k > n)."""
    ok = (n > 0) & (k <= n)
    nd, kd = n.cast("double"), k.cast("double")
    p = kd / nd
    z2 = z * z
    centre = p + F.lit(z2) / (2 * nd)
    half = F.lit(z) * F.sqrt(p * (1 - p) / nd + F.lit(z2) / (4 * nd * nd))
    den = 1 + F.lit(z2) / nd
    return (
        F.when(ok, p),
        F.when(ok, (centre - half) / den),
        F.when(ok, (centre + half) / den),
    )


def arm_ctr_intervals(raw: DataFrame, arms: DataFrame, day: str) -> DataFrame:
    """Click-through rate per configured arm with a 95% Wilson score interval."""
    m = _named(arm_metrics(report_events(raw, day))).where(~F.col("total"))
    j = arms.select(F.col("arm").alias("name"), "seq").join(m, "name", "left")
    n = F.coalesce(F.col("pv"), F.lit(0))
    k = F.coalesce(F.col("uv"), F.lit(0))
    ctr, lower, upper = wilson_interval(k, n)
    return j.orderBy("seq").select(
        F.col("name").alias("arm"), n.alias("n"), k.alias("k"),
        ctr.alias("ctr"), lower.alias("lower"), upper.alias("upper"),
    )


def arm_hourly_ctr(raw: DataFrame, arm_names: list[str], day: str) -> DataFrame:
    """Exposures, clicks and CTR per arrival hour and name (configured arms and ``app``).

    Every hour of the day with a gated row gets a row per name, 0 when empty.
    """
    ev = report_events(raw, day).withColumn("hour", F.col("stat_date"))
    m = _named(arm_metrics(ev, ["hour"], all_rows=True))

    def entry(name, pv, uv):
        return F.struct(name.alias("name"), pv.cast("bigint").alias("pv"), uv.cast("bigint").alias("uv"))

    # Each hour's app row also emits a zero row per configured arm (one branch,
    # one scan); the max keeps an arm's real counts where it has rows.
    entries = F.when(
        F.col("total"),
        F.array(entry(F.lit(APP), F.col("pv"), F.col("uv")), *[entry(F.lit(a), F.lit(0), F.lit(0)) for a in arm_names]),
    ).otherwise(F.array(entry(F.col("name"), F.col("pv"), F.col("uv"))))
    rows = m.select("hour", F.explode(entries).alias("x")).select("hour", "x.*")
    rows = rows.where(F.col("name").isin(*arm_names, APP))
    g = rows.groupBy("hour", "name").agg(F.max("pv").alias("pv"), F.max("uv").alias("uv"))
    return g.select("hour", "name", "pv", "uv", _ratio(F.col("uv"), F.col("pv")).alias("pv_ctr"))


def unexposed_clicks(raw: DataFrame, arms: DataFrame, day: str) -> DataFrame:
    """Clicks on items the same device was not exposed to that day, per arm and app.

    Rows are first reduced to one per device, item and arm (partial
    aggregation), so a hot device-item pair costs one row per arm, and the
    "was it exposed" test is a window over those few rows per device and item.
    """
    ev = report_events(raw, day).where(F.col("umid").isNotNull() & F.col("content_id").isNotNull())
    per = ev.where(F.col("is_exp") | F.col("is_click")).groupBy("umid", "content_id", "arm").agg(
        F.count_if("is_click").alias("clicks"), F.count_if("is_exp").alias("exposures")
    )
    exposed = F.max("exposures").over(Window.partitionBy("umid", "content_id")) > 0
    flagged = per.select("arm", "clicks", F.when(exposed, 0).otherwise(F.col("clicks")).alias("unexposed"))
    m = flagged.groupingSets([["arm"], []], "arm").agg(
        (F.grouping("arm") == 1).alias("total"),
        F.sum("clicks").alias("clicks"),
        F.sum("unexposed").alias("unexposed"),
    )
    j = report_names(arms).join(_named(m), ["name", "total"], "left")
    clicks, unexp = F.coalesce("clicks", F.lit(0)), F.coalesce("unexposed", F.lit(0))
    return j.orderBy(F.col("seq").asc_nulls_last()).select(
        "name", clicks.alias("clicks"), unexp.alias("unexposed"), _ratio(unexp, clicks).alias("share")
    )


def arm_contamination(raw: DataFrame, arms: DataFrame, day: str) -> DataFrame:
    """Devices exposed under more than one configured arm on the same day, per arm."""
    ev = report_events(raw, day).where(F.col("is_exp") & F.col("umid").isNotNull())
    listed = ev.join(arms.select("arm"), "arm", "left_semi")
    pairs = listed.groupBy("umid", "arm").agg(F.count(F.lit(1)).alias("n"))
    n_arms = F.count(F.lit(1)).over(Window.partitionBy("umid"))
    m = pairs.select("arm", (n_arms > 1).alias("shared")).groupBy("arm").agg(
        F.count(F.lit(1)).alias("devices"), F.count_if("shared").alias("shared")
    )
    return m.select("arm", "devices", "shared", _ratio(F.col("shared"), F.col("devices")).alias("share"))


_GATED = "stat_date LIKE '{day}%' AND pkg_ver >= '1.0.7'"
_EXP = "event_infos['_name_'] IN ('content_exposure', 'channel_item_exposure')"
_CLK = "event_infos['_name_'] = 'content_click'"

# DuckDB SQL stating each breakdown independently.
WEEKLY_ARM_REPORT_SQL = f"""
WITH ev AS (
  SELECT platform['_umid_'] AS u, event_infos['_name_'] AS n, event_values['algoVersion'] AS arm FROM raw_events
  WHERE substr(stat_date, 1, 8) BETWEEN '20180702' AND '20180708' AND pkg_ver >= '1.0.7'
), names AS (SELECT arm AS name, seq, false AS total FROM report_arms UNION ALL SELECT 'app', NULL, true),
m AS (
  SELECT nm.name, nm.seq,
    CAST(count(ev.u) FILTER (WHERE ev.n IN ('content_exposure', 'channel_item_exposure')) AS BIGINT) AS pv,
    CAST(count(DISTINCT ev.u) FILTER (WHERE ev.n IN ('content_exposure', 'channel_item_exposure')) AS BIGINT) AS pv_device,
    CAST(count(ev.u) FILTER (WHERE ev.n = 'content_click') AS BIGINT) AS uv,
    CAST(count(DISTINCT ev.u) FILTER (WHERE ev.n = 'content_click') AS BIGINT) AS uv_device
  FROM names nm LEFT JOIN ev ON nm.total OR ev.arm = nm.name GROUP BY nm.name, nm.seq
)
SELECT name, pv, pv_device, uv, uv_device, uv::DOUBLE / NULLIF(pv, 0) AS pv_ctr,
  uv_device::DOUBLE / NULLIF(pv_device, 0) AS uv_ctr
FROM m
"""

REPORT_BY_EVENT_DAY_SQL = """
WITH ev AS (
  SELECT platform['_umid_'] AS u, event_infos['_name_'] AS n, event_values['algoVersion'] AS arm,
    strftime(DATE '1970-01-01' + CAST(floor((CAST(event_infos['_time_'] AS BIGINT) + 28800000) / 86400000) AS INTEGER),
             '%Y%m%d') AS event_day
  FROM raw_events
  WHERE pkg_ver >= '1.0.7' AND regexp_matches(event_infos['_time_'], '^[0-9]{13}$')
), days AS (
  SELECT strftime(DATE '2018-06-25' + CAST(i AS INTEGER), '%Y%m%d') AS event_day FROM range(14) t(i)
), names AS (SELECT arm AS name, false AS total FROM report_arms UNION ALL SELECT 'app', true),
grid AS (SELECT * FROM days, names)
SELECT g.event_day, g.name,
  CAST(count(ev.u) FILTER (WHERE ev.n IN ('content_exposure', 'channel_item_exposure')) AS BIGINT) AS pv,
  CAST(count(DISTINCT ev.u) FILTER (WHERE ev.n IN ('content_exposure', 'channel_item_exposure')) AS BIGINT) AS pv_device,
  CAST(count(ev.u) FILTER (WHERE ev.n = 'content_click') AS BIGINT) AS uv,
  CAST(count(DISTINCT ev.u) FILTER (WHERE ev.n = 'content_click') AS BIGINT) AS uv_device,
  count(ev.u) FILTER (WHERE ev.n = 'content_click')::DOUBLE
    / NULLIF(count(ev.u) FILTER (WHERE ev.n IN ('content_exposure', 'channel_item_exposure')), 0) AS pv_ctr
FROM grid g LEFT JOIN ev ON ev.event_day = g.event_day AND (g.total OR ev.arm = g.name)
GROUP BY g.event_day, g.name
"""

ARM_CTR_INTERVALS_SQL = f"""
WITH c AS (
  SELECT a.arm,
    CAST(count(r.platform['_umid_']) FILTER (WHERE r.{_EXP}) AS BIGINT) AS n,
    CAST(count(r.platform['_umid_']) FILTER (WHERE r.{_CLK}) AS BIGINT) AS k
  FROM report_arms a LEFT JOIN (SELECT * FROM raw_events WHERE {_GATED.format(day='20180702')}) r
    ON r.event_values['algoVersion'] = a.arm
  GROUP BY a.arm
), p AS (SELECT *, CASE WHEN n > 0 AND k <= n THEN k::DOUBLE / n END AS ctr FROM c)
SELECT arm, n, k, ctr,
  (ctr + 1.96 * 1.96 / (2 * n) - 1.96 * sqrt(ctr * (1 - ctr) / n + 1.96 * 1.96 / (4 * n * n))) / (1 + 1.96 * 1.96 / n) AS lower,
  (ctr + 1.96 * 1.96 / (2 * n) + 1.96 * sqrt(ctr * (1 - ctr) / n + 1.96 * 1.96 / (4 * n * n))) / (1 + 1.96 * 1.96 / n) AS upper
FROM p
"""

ARM_HOURLY_CTR_SQL = f"""
WITH ev AS (SELECT * FROM raw_events WHERE {_GATED.format(day='20180702')}),
hours AS (SELECT DISTINCT stat_date AS hour FROM ev),
names AS (SELECT arm AS name, false AS total FROM report_arms UNION ALL SELECT 'app', true),
grid AS (SELECT * FROM hours, names)
SELECT g.hour, g.name,
  CAST(count(ev.platform['_umid_']) FILTER (WHERE ev.{_EXP}) AS BIGINT) AS pv,
  CAST(count(ev.platform['_umid_']) FILTER (WHERE ev.{_CLK}) AS BIGINT) AS uv,
  count(ev.platform['_umid_']) FILTER (WHERE ev.{_CLK})::DOUBLE
    / NULLIF(count(ev.platform['_umid_']) FILTER (WHERE ev.{_EXP}), 0) AS pv_ctr
FROM grid g LEFT JOIN ev ON ev.stat_date = g.hour AND (g.total OR ev.event_values['algoVersion'] = g.name)
GROUP BY g.hour, g.name
"""

UNEXPOSED_CLICKS_SQL = f"""
WITH ev AS (
  SELECT platform['_umid_'] AS u, event_values['content_id'] AS c, event_values['algoVersion'] AS arm,
    event_infos['_name_'] AS n
  FROM raw_events WHERE {_GATED.format(day='20180702')}
    AND platform['_umid_'] IS NOT NULL AND event_values['content_id'] IS NOT NULL
), clicks AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM ev e WHERE e.u = ev.u AND e.c = ev.c
                        AND e.n IN ('content_exposure', 'channel_item_exposure')) AS unexposed
  FROM ev WHERE n = 'content_click'
), names AS (SELECT arm AS name, false AS total FROM report_arms UNION ALL SELECT 'app', true)
SELECT nm.name, CAST(count(c.u) AS BIGINT) AS clicks, CAST(count(c.u) FILTER (WHERE c.unexposed) AS BIGINT) AS unexposed,
  count(c.u) FILTER (WHERE c.unexposed)::DOUBLE / NULLIF(count(c.u), 0) AS share
FROM names nm LEFT JOIN clicks c ON nm.total OR c.arm = nm.name
GROUP BY nm.name
"""

ARM_CONTAMINATION_SQL = f"""
WITH p AS (
  SELECT DISTINCT platform['_umid_'] AS u, event_values['algoVersion'] AS arm
  FROM raw_events WHERE {_GATED.format(day='20180702')} AND {_EXP}
    AND platform['_umid_'] IS NOT NULL AND event_values['algoVersion'] IN (SELECT arm FROM report_arms)
), s AS (SELECT u, count(*) AS k FROM p GROUP BY u)
SELECT arm, CAST(count(*) AS BIGINT) AS devices, CAST(count(*) FILTER (WHERE s.k > 1) AS BIGINT) AS shared,
  (count(*) FILTER (WHERE s.k > 1))::DOUBLE / count(*) AS share
FROM p JOIN s USING (u) GROUP BY arm
"""


def position_band(position: Column) -> Column:
    """Exposure position band: 1-5, 6-10, 11-20, 21-50, 51+, or unknown."""
    return (
        F.when(position.isNull() | (position < 1), "unknown")
        .when(position <= 5, "1-5")
        .when(position <= 10, "6-10")
        .when(position <= 20, "11-20")
        .when(position <= 50, "21-50")
        .otherwise("51+")
    )


def position_ctr(raw: DataFrame, arms: DataFrame, day: str) -> DataFrame:
    """Share of exposed (device, item) pairs that are clicked, by position band and arm.

    An exposure example is a distinct (arm, device, item) over the day's
    gated exposure rows, at its best (smallest) position; it is clicked when
    a gated click of the same device and item exists that day. The ``app``
    row counts each (device, item) once, at its best position over all arms.
    One scan: rows are reduced per (device, item, arm), then per (device,
    item) with the short list of its arms, and exploded into report rows.
    """
    ev = report_events(raw, day).where(
        F.col("umid").isNotNull() & F.col("content_id").isNotNull() & (F.col("is_exp") | F.col("is_click"))
    )
    per_arm = ev.groupBy("umid", "content_id", "arm").agg(
        F.max("is_exp").alias("exposed"),
        F.max("is_click").alias("clicked"),
        F.min(F.when(F.col("is_exp"), F.col("position"))).alias("position"),
    )
    per_pair = per_arm.groupBy("umid", "content_id").agg(
        F.max("clicked").alias("clicked"),
        F.collect_list(F.when(F.col("exposed"), F.struct("arm", "position"))).alias("arms"),
    ).where(F.size("arms") > 0)
    best = F.array_min(F.transform("arms", lambda a: a["position"]))
    entries = F.concat(
        F.array(F.struct(F.lit(True).alias("total"), F.lit(APP).alias("name"), best.alias("position"))),
        F.transform("arms", lambda a: F.struct(F.lit(False).alias("total"), a["arm"].alias("name"), a["position"].alias("position"))),
    )
    # An arm may itself be called like the total row; the flag keeps the two apart.
    rows = per_pair.select("clicked", F.explode(entries).alias("x")).select("x.total", "x.name", "x.position", "clicked")
    rows = rows.join(report_names(arms), ["total", "name"], "left_semi")
    m = rows.groupBy("total", "name", position_band(F.col("position")).alias("band")).agg(
        F.count(F.lit(1)).alias("examples"), F.count_if("clicked").alias("clicked")
    )
    return m.select("name", "band", "examples", "clicked", _ratio(F.col("clicked"), F.col("examples")).alias("ctr"))


def arm_next_day_return(raw: DataFrame, arms: DataFrame, day: str, next_day: str) -> DataFrame:
    """Devices exposed under each arm on ``day`` and the share seen again on ``next_day``.

    A device returns when any gated row of ``next_day`` (by arrival day)
    carries its ``_umid_``. One scan of both days and one aggregation per
    device: whether it was exposed, the set of arms it was exposed under (at
    most the number of arm values) and whether it came back.
    """
    ev = report_events(raw.where(F.col("stat_date").startswith(day) | F.col("stat_date").startswith(next_day)))
    ev = ev.where(F.col("umid").isNotNull()).withColumn("on_day", F.col("stat_date").startswith(day))
    exposed_today = F.col("on_day") & F.col("is_exp")
    per_dev = ev.groupBy("umid").agg(
        F.max(exposed_today).alias("exposed"),
        F.collect_set(F.when(exposed_today, F.col("arm"))).alias("arms"),
        F.max(~F.col("on_day")).alias("returned"),
    ).where(F.col("exposed"))
    # One row for the app and one per arm of each device, from a single explode.
    keys = F.concat(
        F.array(F.struct(F.lit(True).alias("total"), F.lit(None).cast("string").alias("arm"))),
        F.transform("arms", lambda a: F.struct(F.lit(False).alias("total"), a.alias("arm"))),
    )
    rows = per_dev.select(F.explode(keys).alias("k"), "returned").select("k.total", "k.arm", "returned")
    m = _named(rows.groupBy("total", "arm").agg(
        F.count(F.lit(1)).alias("devices"), F.count_if("returned").alias("returned")
    ))
    j = report_names(arms).join(m, ["name", "total"], "left")
    return j.orderBy(F.col("seq").asc_nulls_last()).select(
        "name", zero_if_missing("devices"), zero_if_missing("returned"), _ratio(F.coalesce("returned", F.lit(0)), F.col("devices")).alias("share")
    )


def arm_dwell_per_session(raw: DataFrame, arms: DataFrame, day: str) -> DataFrame:
    """Dwell time per app session and arm on a day, to compare engagement depth.

    A session is a distinct (``_umid_``, ``_session_``) of the day's gated
    rows, both present. It counts for ``app`` and for every arm it has an
    exposure under; its dwell is the report's dwell sum over its rows (feed,
    video and article pages; NULL when no duration parses). One scan and one
    aggregation per session; a session's arm set is bounded by the arm values.
    """
    ev = report_events(raw, day).where(F.col("umid").isNotNull() & F.col("session").isNotNull())
    per_session = ev.groupBy("umid", "session").agg(
        F.sum("dur").alias("dwell"),
        F.collect_set(F.when(F.col("is_exp"), F.col("arm"))).alias("arms"),
    )
    keys = F.concat(
        F.array(F.struct(F.lit(True).alias("total"), F.lit(None).cast("string").alias("arm"))),
        F.transform("arms", lambda a: F.struct(F.lit(False).alias("total"), a.alias("arm"))),
    )
    rows = per_session.select(F.explode(keys).alias("k"), "dwell").select("k.total", "k.arm", "dwell")
    m = _named(rows.groupBy("total", "arm").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("dwell").alias("dwell"),
        F.count("dwell").alias("sessions_with_dwell"),
    ))
    j = report_names(arms).join(m, ["name", "total"], "left")
    return j.orderBy(F.col("seq").asc_nulls_last()).select(
        "name", zero_if_missing("sessions"), zero_if_missing("sessions_with_dwell"), F.col("dwell"),
        _ratio(F.col("dwell"), F.col("sessions")).alias("dwell_per_session"),
    )


# DuckDB SQL stating the two queries above for 20180702 (next day 20180703).
POSITION_CTR_SQL = f"""
WITH ev AS (
  SELECT event_values['algoVersion'] AS arm, platform['_umid_'] AS u, event_values['content_id'] AS c,
         event_infos['_name_'] AS n, TRY_CAST(event_values['position'] AS INTEGER) AS pos
  FROM raw_events WHERE {_GATED.format(day='20180702')}
    AND platform['_umid_'] IS NOT NULL AND event_values['content_id'] IS NOT NULL
), ex AS (
  SELECT arm, u, c, min(pos) AS pos FROM ev WHERE n IN ('content_exposure', 'channel_item_exposure') GROUP BY 1, 2, 3
), clk AS (SELECT DISTINCT u, c FROM ev WHERE n = 'content_click'),
lab AS (
  SELECT arm AS name, pos, EXISTS (SELECT 1 FROM clk WHERE clk.u = ex.u AND clk.c = ex.c) AS clicked
  FROM ex WHERE arm IN (SELECT arm FROM report_arms)
  UNION ALL
  SELECT 'app', min(pos), bool_or(EXISTS (SELECT 1 FROM clk WHERE clk.u = ex.u AND clk.c = ex.c)) FROM ex GROUP BY u, c
), b AS (
  SELECT name, clicked,
    CASE WHEN pos IS NULL OR pos < 1 THEN 'unknown' WHEN pos <= 5 THEN '1-5' WHEN pos <= 10 THEN '6-10'
         WHEN pos <= 20 THEN '11-20' WHEN pos <= 50 THEN '21-50' ELSE '51+' END AS band
  FROM lab
)
SELECT name, band, CAST(count(*) AS BIGINT) AS examples, CAST(count(*) FILTER (WHERE clicked) AS BIGINT) AS clicked,
  (count(*) FILTER (WHERE clicked))::DOUBLE / count(*) AS ctr
FROM b GROUP BY 1, 2
"""

ARM_NEXT_DAY_RETURN_SQL = f"""
WITH ex AS (
  SELECT DISTINCT event_values['algoVersion'] AS arm, platform['_umid_'] AS u
  FROM raw_events WHERE {_GATED.format(day='20180702')} AND {_EXP} AND platform['_umid_'] IS NOT NULL
), nxt AS (
  SELECT DISTINCT platform['_umid_'] AS u FROM raw_events
  WHERE {_GATED.format(day='20180703')} AND platform['_umid_'] IS NOT NULL
), names AS (SELECT arm AS name, false AS total FROM report_arms UNION ALL SELECT 'app', true),
d AS (
  SELECT nm.name, nm.total, ex.u FROM names nm JOIN ex ON NOT nm.total AND ex.arm = nm.name
  UNION SELECT 'app', true, u FROM ex
)
SELECT nm.name, CAST(count(d.u) AS BIGINT) AS devices,
  CAST(count(d.u) FILTER (WHERE d.u IN (SELECT u FROM nxt)) AS BIGINT) AS returned,
  (count(d.u) FILTER (WHERE d.u IN (SELECT u FROM nxt)))::DOUBLE / NULLIF(count(d.u), 0) AS share
FROM names nm LEFT JOIN d ON d.name = nm.name GROUP BY nm.name
"""

# DuckDB SQL of the dwell per session and arm on 20180702.
ARM_DWELL_PER_SESSION_SQL = rf"""
WITH ev AS (
  SELECT platform['_umid_'] AS u, event_infos['_session_'] AS sess, event_infos['_name_'] AS n,
         event_values['algoVersion'] AS arm,
         CASE WHEN event_infos['_name_'] = 'page_stay_time'
               AND event_values['page_name'] IN ('page_main_command', 'Page_video_details', 'Page_graphic_details')
              THEN TRY_CAST(regexp_extract(event_values['duration'], '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT) END AS dur
  FROM raw_events WHERE {_GATED.format(day='20180702')}
    AND platform['_umid_'] IS NOT NULL AND event_infos['_session_'] IS NOT NULL
), s AS (SELECT u, sess, sum(dur) AS dwell FROM ev GROUP BY 1, 2),
sa AS (SELECT DISTINCT u, sess, arm FROM ev WHERE {_EXP.replace("event_infos['_name_']", "n")} AND arm IS NOT NULL),
rows AS (
  SELECT 'app' AS name, dwell FROM s
  UNION ALL SELECT sa.arm, s.dwell FROM sa JOIN s USING (u, sess)
)
SELECT a.name, CAST(count(r.name) AS BIGINT) AS sessions, CAST(count(r.dwell) AS BIGINT) AS sessions_with_dwell,
  CAST(sum(r.dwell) AS BIGINT) AS dwell, sum(r.dwell)::DOUBLE / NULLIF(count(r.name), 0) AS dwell_per_session
FROM (SELECT arm AS name FROM report_arms UNION ALL SELECT 'app') a LEFT JOIN rows r ON r.name = a.name
GROUP BY a.name
"""
