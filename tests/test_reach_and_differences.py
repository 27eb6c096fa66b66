"""Devices per range of days and differences between arms, on small made-up logs."""

import numpy as np
import pytest

from feedlens.operators import bootstrap
from feedlens.plans.breakdowns import arm_reach_by_range
from tests.conftest import frame, raw_row


def test_reach_by_range_counts_returning_devices_once(spark, arms, workdir):
    see = lambda day, who, arm="v_ctr2", name="content_exposure", **more: raw_row(umid=who, name=name, arm=arm, stat=f"{day}10", **more)
    log = [see("20180701", "a"), see("20180702", "a"), see("20180703", "a", "other"), see("20180703", "b"), see("20180703", "b", name="content_click"), see("20180704", "c", pkg="1.0.6")]
    tables, where = f"{workdir}/t", f"{workdir}/sets"
    arms.write.parquet(f"{tables}/report_arms.parquet")
    frame(spark, "raw_events", log).write.parquet(f"{tables}/raw_events.parquet")
    count = lambda df: {(r.first_day[-1] + r.last_day[-1], r.name): (r.exposed_devices, r.clicking_devices) for r in df.collect()}
    found = count(arm_reach_by_range(spark, tables, where))
    assert len(found) == 10 * 6
    assert [found[days, "app"] for days in ("11", "12", "13", "23", "33", "34", "44")] == [(1, 0), (1, 0), (2, 1), (2, 1), (2, 1), (2, 1), (0, 0)]
    assert [found[days, "v_ctr2"] for days in ("12", "13", "33")] == [(1, 0), (2, 1), (1, 1)] and found["14", "welfare_v1"] == (0, 0)
    # A day's sets can be stored anew; the other days then answer from what is stored, without the log.
    late = f"{workdir}/late"
    arms.write.parquet(f"{late}/report_arms.parquet")
    frame(spark, "raw_events", [see("20180702", "d"), see("20180702", "a")]).write.parquet(f"{late}/raw_events.parquet")
    again = count(arm_reach_by_range(spark, late, where, days=["20180702"]))
    assert (again["22", "app"], again["12", "app"], again["14", "app"], again["33", "app"]) == ((2, 0), (2, 0), (3, 1), (2, 1))


def test_bounds_match_resampled_devices(spark, arms):
    rng = np.random.default_rng(4)
    exposures = rng.integers(1, 30, (300, 2)) * (rng.random((300, 2)) < 0.6)
    clicks = rng.binomial(exposures, rng.beta(1, 4, (300, 1)))
    names = ("v_ctr2", "v_lr_v1")
    rows = [(f"d{k}", names[a], int(exposures[k, a]), int(clicks[k, a])) for k in range(300) for a in (0, 1) if exposures[k, a]]
    rows += [(f"d{k}", "welfare_v1", 5, 1) for k in range(10)]
    counts = spark.createDataFrame(rows, "umid string, arm string, exposures long, clicks long").repartition(3)
    found = {(r.arm_a, r.arm_b): r for r in bootstrap.arm_ctr_differences(counts, arms).collect()}
    assert len(found) == 10
    drawn = rng.integers(0, 300, (20_000, 300))
    rates = clicks[drawn].sum(1) / exposures[drawn].sum(1)
    low, high = np.quantile(rates[:, 0] - rates[:, 1], (0.025, 0.975))
    r = found[names]
    assert r.difference == pytest.approx(clicks[:, 0].sum() / exposures[:, 0].sum() - clicks[:, 1].sum() / exposures[:, 1].sum())
    assert abs(r.lower - low) < 0.1 * (high - low) and abs(r.upper - high) < 0.1 * (high - low)
    few, none = found["v_ctr2", "welfare_v1"], found["animation_v1", "v_ctr2"]
    assert few.ctr_b == 0.2 and few.lower is None
    assert (none.ctr_a, none.difference, none.upper) == (None, None, None)


def test_intervals_cover_the_true_rate(spark, arms):
    """Simulated tests of two equal arms whose devices differ a lot: about 95% of the intervals hold 0."""
    rng, held, runs = np.random.default_rng(8), 0, 40
    tables = []
    for run in range(runs):
        taste = rng.beta(0.5, 2, 400)
        seen = rng.integers(5, 40, 400)
        tables += [(f"{k}", f"r{run:02}{'ab'[k % 2]}", int(seen[k]), int(rng.binomial(seen[k], taste[k]))) for k in range(400)]
    counts = spark.createDataFrame(tables, "umid string, arm string, exposures long, clicks long")
    several = spark.createDataFrame([(f"r{run:02}{x}",) for run in range(runs) for x in "ab"], "arm string")
    for r in bootstrap.arm_ctr_differences(counts, several, draws=1000).where("left(arm_a, 3) = left(arm_b, 3)").collect():
        held += r.lower <= 0 <= r.upper
    assert held >= 35
