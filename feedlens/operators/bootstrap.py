"""Differences between arms with intervals that allow for devices being unlike each other.

Events of one device are alike, so intervals that treat every exposure as a fresh
observation are too narrow. Here devices are drawn anew with replacement: in each
of many draws, a device counts as often as a Poisson variable with mean 1 says.
All draws are made in one pass. Devices with equal counts are drawn together, and
their random numbers follow from those counts, so a repeated task repeats them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.report import report_events

LEAST_DEVICES = 30


def device_arm_counts(raw: DataFrame, arms: DataFrame) -> DataFrame:
    """``(umid, arm, exposures, clicks)`` of every device under each listed arm."""
    seen = report_events(raw).where("umid is not null and (is_exp or is_click)")
    counts = seen.groupBy("umid", "arm").agg(F.count_if("is_exp").alias("exposures"), F.count_if("is_click").alias("clicks"))
    return counts.join(arms.select("arm").distinct(), "arm")


def draw_totals(counts: DataFrame, draws: int) -> DataFrame:
    """``(draw, arm, exposures, clicks)``: each arm's sums in every draw of the devices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for seed, devices, arms in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                times = np.random.default_rng(seed % (1 << 64)).poisson(devices, draws)
                for a in arms:
                    if a["arm"] not in sums:
                        sums[a["arm"]] = np.zeros((2, draws), np.int64)
                    sums[a["arm"]] += np.outer((a["exposures"], a["clicks"]), times)
        for arm, (exposures, clicks) in sums.items():
            yield pa.record_batch([pa.array(np.arange(draws, dtype=np.int32)), pa.array([arm] * draws), pa.array(exposures), pa.array(clicks)], ["draw", "arm", "exposures", "clicks"])

    alike = counts.groupBy("umid").agg(F.array_sort(F.collect_list(F.struct("arm", "exposures", "clicks"))).alias("arms"))
    alike = alike.groupBy("arms").agg(F.count(F.lit(1)).alias("devices")).select(F.xxhash64("arms").alias("seed"), "devices", "arms")
    each = alike.mapInArrow(run, "draw int, arm string, exposures long, clicks long")
    return each.groupBy("draw", "arm").agg(F.sum("exposures").alias("exposures"), F.sum("clicks").alias("clicks"))


def arm_ctr_differences(counts: DataFrame, arms: DataFrame, draws: int = 2000) -> DataFrame:
    """Difference in click-through rate of every two arms, with the middle 95% of it over the draws.

    ``counts`` is as from :func:`device_arm_counts`. ``arm_a`` comes before ``arm_b``. A rate is NULL
    without exposures, and the bounds are NULL if an arm has under :data:`LEAST_DEVICES` exposed devices.
    With ``draws`` draws, a bound is within about 2% of the interval's width of its limit.
    """
    counts = counts.checkpoint()
    whole = counts.groupBy("arm").agg(
        F.try_divide(F.sum("clicks"), F.sum("exposures")).alias("ctr"), (F.count_if(F.col("exposures") > 0) >= LEAST_DEVICES).alias("enough")
    )
    whole = arms.select("arm").distinct().join(whole, "arm", "left")
    rates = draw_totals(counts, draws).where("exposures > 0").select("draw", "arm", (F.col("clicks") / F.col("exposures")).alias("ctr")).checkpoint()

    def side(df: DataFrame, letter: str) -> DataFrame:
        return df.select(*[F.col(c).alias(c if c == "draw" else f"{c}_{letter}") for c in df.columns])

    drawn = side(rates, "a").join(side(rates, "b"), "draw").where("arm_a < arm_b")
    gap = F.col("ctr_a") - F.col("ctr_b")
    bounds = drawn.groupBy("arm_a", "arm_b").agg(F.percentile(gap, F.array(F.lit(0.025), F.lit(0.975))).alias("bounds"))
    pairs = side(whole, "a").join(side(whole, "b"), F.col("arm_a") < F.col("arm_b")).join(bounds, ["arm_a", "arm_b"], "left")
    bound = lambda k: F.when(F.col("enough_a") & F.col("enough_b"), F.col("bounds")[k])
    return pairs.select("arm_a", "arm_b", "ctr_a", "ctr_b", gap.alias("difference"), bound(0).alias("lower"), bound(1).alias("upper"))
