"""Exact numbers of devices over any range of days, from stored daily device sets.

A device that returns on many days must count once in a range. It does if only its
first day inside the range counts, that is the day whose previous active day lies
before the range. So the sets are reduced to how many devices were active on day
``d`` and before that last on day ``p``, and every range is a sum over this small
table. No range needs the log, or the devices themselves, again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import day_of
from feedlens.operators.report import APP, report_events


def daily_device_sets(raw: DataFrame, arms: DataFrame, days: list[str] | None = None) -> DataFrame:
    """``(name, umid, exposed, clicked, stat_date)``: devices seen per day, by arm and for the app.

    ``days`` limits the result to those arrival days. A row without a name stands for each day that
    the log has, so days without a counted device are there too.
    """
    rows = raw if days is None else raw.where(day_of(F.col("stat_date")).isin(*days))
    day = day_of(F.col("stat_date")).cast("bigint").alias("stat_date")
    seen = report_events(rows).where("umid is not null and (is_exp or is_click)")
    per_arm = seen.groupBy(day, "arm", "umid").agg(F.max("is_exp").alias("exposed"), F.max("is_click").alias("clicked"))
    listed = arms.select("arm", F.col("arm").alias("listed"))
    named = per_arm.join(listed, "arm", "left").select(
        F.explode(F.array_compact(F.array(F.lit(APP), F.col("listed")))).alias("name"), "umid", "exposed", "clicked", "stat_date"
    )
    sets = named.groupBy("name", "umid", "stat_date").agg(F.max("exposed").alias("exposed"), F.max("clicked").alias("clicked"))
    return sets.unionByName(rows.select(day).distinct(), allowMissingColumns=True)


def reach_by_range(sets: DataFrame, arms: DataFrame) -> DataFrame:
    """``(first_day, last_day, name, exposed_devices, clicking_devices)`` for every two days of the stored sets."""
    days = [r.stat_date for r in sets.where("name is null").select("stat_date").distinct().orderBy("stat_date").collect()]
    spark = sets.sparkSession
    calendar = F.lit(days).cast("array<bigint>")
    kinds = F.array_compact(F.array(F.when(F.col("exposed"), F.lit("e")), F.when(F.col("clicked"), F.lit("c"))))
    active = sets.where("name is not null").select("name", "umid", "stat_date", F.explode(kinds).alias("kind"))
    history = active.groupBy("name", "umid", "kind").agg(F.array_sort(F.collect_set("stat_date")).alias("on"))
    steps = F.transform("on", lambda d, k: F.struct(d.alias("day"), F.when(k > 0, F.get("on", k - 1)).alias("before")))
    counts = history.select("name", "kind", F.inline(steps)).groupBy("name", "kind", "day", "before").agg(F.count(F.lit(1)).alias("n"))
    # A device active on ``day`` and last on ``before`` is new there for every range that starts in between.
    starts = F.filter(calendar, lambda d: (d <= F.col("day")) & F.coalesce(d > F.col("before"), F.lit(True)))
    new = counts.select("name", "kind", F.col("day").alias("last"), F.explode(starts).alias("first"), "n")
    new = new.groupBy("name", "first", "last").agg(*[F.sum(F.when(F.col("kind") == k, F.col("n"))).alias(k) for k in ("e", "c")])
    names = arms.select(F.col("arm").alias("name")).unionByName(spark.createDataFrame([(APP,)], "name string")).distinct()
    ranges = names.select("name", F.explode(calendar).alias("first"))
    ranges = ranges.select("name", "first", F.explode(F.filter(calendar, lambda d: d >= F.col("first"))).alias("last"))
    so_far = Window.partitionBy("name", "first").orderBy("last")
    total = lambda kind: F.sum(F.coalesce(kind, F.lit(0))).over(so_far)
    return ranges.join(new, ["name", "first", "last"], "left").select(
        F.col("first").cast("string").alias("first_day"), F.col("last").cast("string").alias("last_day"), "name",
        total("e").alias("exposed_devices"), total("c").alias("clicking_devices"),
    )


# DuckDB SQL that counts every range from the log.
ARM_REACH_BY_RANGE_SQL = """
WITH ev AS (
  SELECT DISTINCT substr(stat_date, 1, 8) AS day, platform['_umid_'] AS u, event_values['algoVersion'] AS arm,
    event_infos['_name_'] = 'content_click' AS click
  FROM raw_events
  WHERE pkg_ver >= '1.0.7' AND event_infos['_name_'] IN ('content_exposure', 'channel_item_exposure', 'content_click')
), days AS (SELECT DISTINCT substr(stat_date, 1, 8) AS day FROM raw_events),
names AS (SELECT arm AS name, false AS total FROM report_arms UNION ALL SELECT 'app', true)
SELECT f.day AS first_day, l.day AS last_day, n.name,
  count(DISTINCT ev.u) FILTER (WHERE NOT ev.click) AS exposed_devices, count(DISTINCT ev.u) FILTER (WHERE ev.click) AS clicking_devices
FROM days f JOIN days l ON f.day <= l.day CROSS JOIN names n
LEFT JOIN ev ON ev.day BETWEEN f.day AND l.day AND (n.total OR ev.arm = n.name)
GROUP BY ALL
"""
