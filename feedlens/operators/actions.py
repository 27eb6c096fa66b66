"""Action table: raw app events flattened into one narrow row per event.

``normalize_actions`` is a pure projection of the day's rows (no shuffle);
the event rules are joined in as a small table, which the planner broadcasts
after checking its size. Statistics over the action table aggregate per
``(key, device)`` first and then per key, so exact distinct device counts
never need an ``Expand`` and a hot item or device is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    CLICK_EVENT,
    EXPOSURE_EVENTS,
    is_nonzero_number,
    client_gate,
)

ACTION_COLUMNS = ["imei", "algo_v", "content_id", "actions", "actions_value"]

# Arm values that mean "no arm": absent, empty, or the text 'null'.
UNKNOWN_ARM = "unk"
NO_VALUE = "null"


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def encode_action_value(values: Column, value_key: Column, second_key: Column, has_rule: Column) -> Column:
    """Encoded value of an event under its rule ``(value_key, second_key)``.

    The text ``'null'`` when the event has no rule or the first part is
    absent; ``v[value_key] + ':1'`` when ``second_key`` is ``'1'``;
    ``v[value_key] + ':' + v[second_key]`` when that key is present; else
    ``'null'``.
    """
    first = values[value_key]
    second = values[second_key]
    return (
        F.when(~has_rule | first.isNull(), F.lit(NO_VALUE))
        .when(second_key == "1", F.concat(first, F.lit(":1")))
        .when(second.isNotNull(), F.concat(first, F.lit(":"), second))
        .otherwise(F.lit(NO_VALUE))
    )


def normalize_actions(
    raw: DataFrame, rules: DataFrame, day: str | None, keep_day: bool = False, version_order: str = "text"
) -> DataFrame:
    """Action rows of arrival day ``day`` (every day if None).

    Keeps rows whose ``stat_date`` starts with ``day``, whose client passes the
    text version gate, that have a device (``_umid_``) and whose
    ``content_id`` is a non-zero number. No deduplication: repeats stay.
    With ``keep_day`` the arrival day is kept as a bigint ``stat_date``.
    """
    values = F.col("event_values")
    on_day = F.lit(True) if day is None else F.col("stat_date").startswith(day)
    kept = raw.where(
        on_day
        & client_gate(F.col("pkg_ver"), version_order)
        & F.col("platform")["_umid_"].isNotNull()
        & is_nonzero_number(values["content_id"])
    ).select(
        F.col("platform")["_umid_"].alias("imei"),
        values["algoVersion"].alias("arm"),
        values["content_id"].alias("content_id"),
        F.col("event_infos")["_name_"].alias("actions"),
        values.alias("event_values"),
        F.substring("stat_date", 1, 8).cast("bigint").alias("stat_date"),
    )
    r = rules.select(
        F.col("event_name").alias("rule_event"),
        F.col("value_key"),
        F.col("second_key"),
    )
    joined = kept.join(r, kept["actions"] == r["rule_event"], "left")
    arm = F.col("arm")
    return joined.select(
        "imei",
        F.when(arm.isNull() | (arm == "") | (arm == "null"), F.lit(UNKNOWN_ARM)).otherwise(arm).alias("algo_v"),
        "content_id",
        "actions",
        encode_action_value(
            F.col("event_values"), F.col("value_key"), F.col("second_key"), F.col("rule_event").isNotNull()
        ).alias("actions_value"),
        *(["stat_date"] if keep_day else []),
    )


def arm_action_share(actions: DataFrame) -> DataFrame:
    """Rows and share of the day's actions per ``algo_v`` (shares sum to 1)."""
    counts = actions.groupBy("algo_v").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the grouped result: one row per arm value.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("algo_v", "n", _ratio(F.col("n"), total).alias("share"))


def _reported(actions: DataFrame, arms: DataFrame) -> DataFrame:
    """Actions whose ``algo_v`` equals a configured arm exactly."""
    return actions.join(arms.select(F.col("arm").alias("algo_v")), "algo_v", "left_semi")


def action_type_counts(actions: DataFrame, arms: DataFrame) -> DataFrame:
    """Rows per event name among actions of the configured arms, with the total."""
    counts = _reported(actions, arms).groupBy("actions").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("actions", "n", F.sum("n").over(Window.partitionBy()).alias("total"))


def identified_action_count(actions: DataFrame) -> DataFrame:
    """Number of actions that carry a device id."""
    return actions.agg(F.count("imei").alias("n"))


def _exposure_click_per_device(actions: DataFrame, keys: list[str]) -> DataFrame:
    """Exposure and click rows per ``keys`` and device (stage one of exact distincts)."""
    a = F.col("actions")
    return actions.groupBy(*keys, "imei").agg(
        F.count_if(a.isin(*EXPOSURE_EVENTS)).alias("exposures"),
        F.count_if(a == CLICK_EVENT).alias("clicks"),
    )


def _ctr_by(actions: DataFrame, keys: list[str]) -> DataFrame:
    per_dev = _exposure_click_per_device(actions, keys)
    return per_dev.groupBy(*keys).agg(
        F.sum("exposures").alias("exposures"),
        F.sum("clicks").alias("clicks"),
        F.count_if(F.col("exposures") > 0).alias("exposed_devices"),
        F.count_if(F.col("clicks") > 0).alias("clicking_devices"),
    )


def ctr_from_actions(actions: DataFrame, arms: DataFrame) -> DataFrame:
    """Event and device click-through rate per configured arm.

    One row per arm; an arm without exposures gets NULL ratios. A NULL device,
    if present, counts as one device.
    """
    m = _ctr_by(_reported(actions, arms), ["algo_v"])
    out = arms.select(F.col("arm").alias("algo_v"), "seq").join(m, "algo_v", "left")
    return out.orderBy("seq").select(
        "algo_v",
        _ratio(F.col("clicks"), F.col("exposures")).alias("pv_ctr"),
        _ratio(F.col("clicking_devices"), F.col("exposed_devices")).alias("uv_ctr"),
    )


def item_ctr(actions: DataFrame) -> DataFrame:
    """Exposures, clicks, devices and both click-through rates per ``content_id`` as given."""
    m = _ctr_by(actions, ["content_id"]).where((F.col("exposures") > 0) | (F.col("clicks") > 0))
    return m.select(
        "content_id", "exposures", "clicks", "exposed_devices", "clicking_devices",
        _ratio(F.col("clicks"), F.col("exposures")).alias("pv_ctr"),
        _ratio(F.col("clicking_devices"), F.col("exposed_devices")).alias("uv_ctr"),
    )


def arm_item_ctr(actions: DataFrame, arms: DataFrame) -> DataFrame:
    """Exposures, clicks and click-through rate per configured arm and item."""
    a = F.col("actions")
    m = _reported(actions, arms).groupBy("algo_v", "content_id").agg(
        F.count_if(a.isin(*EXPOSURE_EVENTS)).alias("exposures"),
        F.count_if(a == CLICK_EVENT).alias("clicks"),
    ).where((F.col("exposures") > 0) | (F.col("clicks") > 0))
    return m.select("algo_v", "content_id", "exposures", "clicks", _ratio(F.col("clicks"), F.col("exposures")).alias("pv_ctr"))


# DuckDB SQL of the day's action rows (20180702), shared by the statistics below.
DAY_ACTIONS_CTE = r"""
kept AS (
  SELECT platform['_umid_'] AS imei, event_values['algoVersion'] AS arm,
         event_values['content_id'] AS content_id, event_infos['_name_'] AS actions, event_values AS v
  FROM raw_events
  WHERE stat_date LIKE '20180702%' AND pkg_ver >= '1.0.7'
    AND platform['_umid_'] IS NOT NULL
    AND TRY_CAST(event_values['content_id'] AS DOUBLE) <> 0
),
actions AS (
  SELECT imei,
    CASE WHEN arm IS NULL OR arm = '' OR arm = 'null' THEN 'unk' ELSE arm END AS algo_v,
    content_id, actions,
    CASE WHEN r.event_name IS NULL OR v[r.value_key] IS NULL THEN 'null'
         WHEN r.second_key = '1' THEN v[r.value_key] || ':1'
         WHEN v[r.second_key] IS NOT NULL THEN v[r.value_key] || ':' || v[r.second_key]
         ELSE 'null' END AS actions_value
  FROM kept LEFT JOIN event_rules r ON kept.actions = r.event_name
)
"""

NORMALIZE_ACTIONS_SQL = "WITH " + DAY_ACTIONS_CTE + "SELECT imei, algo_v, content_id, actions, actions_value FROM actions"

ACTION_TABLE_BUILD_SQL = (
    "WITH " + DAY_ACTIONS_CTE
    + "SELECT imei, algo_v, content_id, actions, actions_value, CAST(20180702 AS BIGINT) AS stat_date FROM actions"
)

ARM_ACTION_SHARE_SQL = "WITH " + DAY_ACTIONS_CTE + """
SELECT algo_v, CAST(count(*) AS BIGINT) AS n, count(*) / (SELECT count(*) FROM actions)::DOUBLE AS share
FROM actions GROUP BY algo_v
"""

ACTION_TYPE_COUNTS_SQL = "WITH " + DAY_ACTIONS_CTE + """,
rep AS (SELECT * FROM actions WHERE algo_v IN (SELECT arm FROM report_arms))
SELECT actions, CAST(count(*) AS BIGINT) AS n, CAST((SELECT count(*) FROM rep) AS BIGINT) AS total
FROM rep GROUP BY actions
"""

IDENTIFIED_ACTION_COUNT_SQL = "WITH " + DAY_ACTIONS_CTE + "SELECT CAST(count(imei) AS BIGINT) AS n FROM actions"

CTR_FROM_ACTIONS_SQL = "WITH " + DAY_ACTIONS_CTE + """
SELECT a.arm AS algo_v,
  count(*) FILTER (WHERE x.actions = 'content_click')::DOUBLE
    / NULLIF(count(*) FILTER (WHERE x.actions IN ('content_exposure', 'channel_item_exposure')), 0) AS pv_ctr,
  count(DISTINCT x.imei) FILTER (WHERE x.actions = 'content_click')::DOUBLE
    / NULLIF(count(DISTINCT x.imei) FILTER (WHERE x.actions IN ('content_exposure', 'channel_item_exposure')), 0) AS uv_ctr
FROM report_arms a LEFT JOIN actions x ON x.algo_v = a.arm
GROUP BY a.arm
"""

ITEM_CTR_SQL = "WITH " + DAY_ACTIONS_CTE + """,
m AS (
  SELECT content_id,
    count(*) FILTER (WHERE actions IN ('content_exposure', 'channel_item_exposure')) AS exposures,
    count(*) FILTER (WHERE actions = 'content_click') AS clicks,
    count(DISTINCT imei) FILTER (WHERE actions IN ('content_exposure', 'channel_item_exposure')) AS exposed_devices,
    count(DISTINCT imei) FILTER (WHERE actions = 'content_click') AS clicking_devices
  FROM actions GROUP BY content_id
)
SELECT content_id, CAST(exposures AS BIGINT) AS exposures, CAST(clicks AS BIGINT) AS clicks,
  CAST(exposed_devices AS BIGINT) AS exposed_devices, CAST(clicking_devices AS BIGINT) AS clicking_devices,
  clicks::DOUBLE / NULLIF(exposures, 0) AS pv_ctr, clicking_devices::DOUBLE / NULLIF(exposed_devices, 0) AS uv_ctr
FROM m WHERE exposures > 0 OR clicks > 0
"""

ARM_ITEM_CTR_SQL = "WITH " + DAY_ACTIONS_CTE + """,
m AS (
  SELECT algo_v, content_id,
    count(*) FILTER (WHERE actions IN ('content_exposure', 'channel_item_exposure')) AS exposures,
    count(*) FILTER (WHERE actions = 'content_click') AS clicks
  FROM actions WHERE algo_v IN (SELECT arm FROM report_arms) GROUP BY algo_v, content_id
)
SELECT algo_v, content_id, CAST(exposures AS BIGINT) AS exposures, CAST(clicks AS BIGINT) AS clicks,
  clicks::DOUBLE / NULLIF(exposures, 0) AS pv_ctr
FROM m WHERE exposures > 0 OR clicks > 0
"""
