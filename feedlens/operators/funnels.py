"""How far sessions get with an item after it was shown.

For every exposure the earliest time at which each later stage can be complete is
found by running minima over the session's events from last to first. All stages
share one partitioning and one sort, and no events are paired, so a session with
many events of an item costs no more than its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import CLICK_EVENT, EXPOSURE_EVENTS
from feedlens.operators.exposures import timed_feed_events

#: Event names of each stage, in order: shown, clicked, read or played, favourite or share.
FUNNEL_STAGES = (EXPOSURE_EVENTS, (CLICK_EVENT,), ("page_stay_time", "video_play"), ("content_favorite", "content_share"))
FUNNEL_MS = 30 * 60 * 1000


def _stage(name: Column) -> Column:
    """Number of the stage that an event belongs to, from 1."""
    return F.coalesce(*[F.when(name.isin(*names), F.lit(k)) for k, names in enumerate(FUNNEL_STAGES, 1)])


def session_funnel(raw: DataFrame, within_ms: int = FUNNEL_MS) -> DataFrame:
    """``(algo_v, stage, reached, share)``: device, session and item triples per arm of the exposure that reach each stage.

    A stage is reached if events of all stages up to it follow each other, the last at most
    ``within_ms`` after the exposure; events of one time count as in order. Events without a session
    don't count, and repeats change nothing.
    """
    key = ["imei", "session", "content_id"]
    events = timed_feed_events(raw, tuple(name for names in FUNNEL_STAGES for name in names)).where("session is not null")
    stage = _stage(F.col("event_name"))
    moments = events.select(*key, "time", stage.alias("stage"), F.when(stage == 1, F.col("algo_v")).alias("algo_v")).distinct()
    # Equal times are peers of a range, so they see each other whatever their order.
    onwards = Window.partitionBy(*key).orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = len(FUNNEL_STAGES)
    ends = moments
    for at in range(last, 1, -1):
        # Done with stage k, for an event before stage ``at``: the earliest end of a chain that goes on from there.
        for k in range(at, last + 1):
            end = F.col("time") if k == at else F.col(f"end_{k}")
            ends = ends.withColumn(f"end_{k}", F.min(F.when(F.col("stage") == at, end)).over(onwards))
    depth = F.lit(1)
    for k in range(2, last + 1):
        depth += F.coalesce(F.col(f"end_{k}") - F.col("time") <= within_ms, F.lit(False)).cast("int")
    shown = ends.where("stage = 1").groupBy(*key, "algo_v").agg(F.max(depth).alias("depth"))
    counts = shown.groupBy("algo_v").agg(*[F.count_if(F.col("depth") >= k).alias(f"n_{k}") for k in range(1, last + 1)])
    stages = F.array(*[F.struct(F.lit(k).alias("stage"), F.col(f"n_{k}").alias("reached")) for k in range(1, last + 1)])
    return counts.select("algo_v", "n_1", F.inline(stages)).select("algo_v", "stage", "reached", (F.col("reached") / F.col("n_1")).alias("share"))


# DuckDB SQL that pairs the events of all stages.
SESSION_FUNNEL_SQL = r"""
WITH ev AS (
  SELECT DISTINCT platform['_umid_'] AS u, event_infos['_session_'] AS s,
    regexp_replace(event_values['content_id'], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS c,
    CAST(event_infos['_time_'] AS BIGINT) AS t,
    coalesce(nullif(nullif(event_values['algoVersion'], ''), 'null'), 'unk') AS arm,
    CASE WHEN event_infos['_name_'] IN ('content_exposure', 'channel_item_exposure') THEN 1
      WHEN event_infos['_name_'] = 'content_click' THEN 2
      WHEN event_infos['_name_'] IN ('page_stay_time', 'video_play') THEN 3
      WHEN event_infos['_name_'] IN ('content_favorite', 'content_share') THEN 4 END AS stage
  FROM raw_events
  WHERE pkg_ver >= '1.0.7' AND platform['_umid_'] IS NOT NULL AND event_infos['_session_'] IS NOT NULL
    AND regexp_full_match(event_infos['_time_'], '[0-9]{13}') AND TRY_CAST(event_values['content_id'] AS DOUBLE) <> 0
), chains AS (
  SELECT a.arm, a.u, a.s, a.c, 1 + max(CASE WHEN e4.t IS NOT NULL THEN 3 WHEN e3.t IS NOT NULL THEN 2 WHEN e2.t IS NOT NULL THEN 1 ELSE 0 END) AS depth
  FROM ev a
  LEFT JOIN ev e2 ON e2.stage = 2 AND (e2.u, e2.s, e2.c) = (a.u, a.s, a.c) AND e2.t BETWEEN a.t AND a.t + 1800000
  LEFT JOIN ev e3 ON e3.stage = 3 AND (e3.u, e3.s, e3.c) = (a.u, a.s, a.c) AND e3.t BETWEEN e2.t AND a.t + 1800000
  LEFT JOIN ev e4 ON e4.stage = 4 AND (e4.u, e4.s, e4.c) = (a.u, a.s, a.c) AND e4.t BETWEEN e3.t AND a.t + 1800000
  WHERE a.stage = 1 GROUP BY ALL
)
SELECT arm AS algo_v, k.stage, count(*) FILTER (WHERE depth >= k.stage) AS reached, count(*) FILTER (WHERE depth >= k.stage) / count(*) AS share
FROM chains CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS stage) k GROUP BY arm, k.stage
"""
