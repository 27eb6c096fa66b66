"""Report breakdown and pool breakdown jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.dates import day_range, shift_hour_text, valid_day
from feedlens.operators import bootstrap as D
from feedlens.operators import breakdowns as B
from feedlens.operators import exposures as E
from feedlens.operators import funnels as N
from feedlens.operators import items as I
from feedlens.operators import pool_ctr as C
from feedlens.operators import reach as H
from feedlens.plans.actions import day_actions
from feedlens.plans.items import pool, _banned
from feedlens.sources.sinks import overwrite_present_partitions, read_partitioned
from feedlens.sources.storage import run_dir
from feedlens.sources.tables import read_table, small_values

DEVICE_SET_SCHEMA = "name string, umid string, exposed boolean, clicked boolean, stat_date bigint"


def _raw_arms(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "raw_events"), read_table(spark, tables_dir, "report_arms")


def weekly_arm_report(spark: SparkSession, tables_dir: str, first: str = "20180702", last: str = "20180708") -> DataFrame:
    """Exposures, clicks and devices per arm over a week, devices counted once."""
    raw, arms = _raw_arms(spark, tables_dir)
    return B.weekly_arm_report(raw, arms, day_range(first, last))


def report_by_event_day(spark: SparkSession, tables_dir: str, first: str = "20180625", last: str = "20180708") -> DataFrame:
    """Exposures and clicks per arm by the day the event happened."""
    raw, arms = _raw_arms(spark, tables_dir)
    return B.report_by_event_day(raw, arms, day_range(first, last))


def arm_ctr_intervals(spark: SparkSession, tables_dir: str, day: str = "20180702") -> DataFrame:
    """CTR per arm with a 95% Wilson score interval."""
    raw, arms = _raw_arms(spark, tables_dir)
    return B.arm_ctr_intervals(raw, arms, valid_day(day))


def arm_hourly_ctr(spark: SparkSession, tables_dir: str, day: str = "20180702") -> DataFrame:
    """Exposures, clicks and CTR per arrival hour and arm."""
    raw, arms = _raw_arms(spark, tables_dir)
    return B.arm_hourly_ctr(raw, small_values(arms, "arm"), valid_day(day))


def unexposed_clicks(spark: SparkSession, tables_dir: str, day: str = "20180702") -> DataFrame:
    """Clicks on items the device was not exposed to that day, per arm."""
    raw, arms = _raw_arms(spark, tables_dir)
    return B.unexposed_clicks(raw, arms, valid_day(day))


def arm_contamination(spark: SparkSession, tables_dir: str, day: str = "20180702") -> DataFrame:
    """Devices exposed under more than one configured arm on the day."""
    raw, arms = _raw_arms(spark, tables_dir)
    return B.arm_contamination(raw, arms, valid_day(day))


def _actions_and_pool(spark: SparkSession, tables_dir: str, day: str, as_of: str) -> tuple[DataFrame, DataFrame]:
    return day_actions(spark, tables_dir, day), pool(spark, tables_dir, as_of)


def channel_ctr(spark: SparkSession, tables_dir: str, day: str = "20180702", as_of: str = "20180703000000") -> DataFrame:
    """Exposures, clicks and CTR per channel of pool items."""
    return C.channel_ctr(*_actions_and_pool(spark, tables_dir, day, as_of))


def author_ctr(spark: SparkSession, tables_dir: str, day: str = "20180702", as_of: str = "20180703000000") -> DataFrame:
    """Exposures, clicks and CTR per author of pool items."""
    return C.author_ctr(*_actions_and_pool(spark, tables_dir, day, as_of))


def tag_ctr(spark: SparkSession, tables_dir: str, day: str = "20180702", as_of: str = "20180703000000") -> DataFrame:
    """Exposures, clicks and CTR per tag id of pool items."""
    return C.tag_ctr(*_actions_and_pool(spark, tables_dir, day, as_of))


def fresh_item_exposure(spark: SparkSession, tables_dir: str, day: str = "20180702", as_of: str = "20180703000000") -> DataFrame:
    """Exposures and clicks of pool items by publication age band."""
    actions, p = _actions_and_pool(spark, tables_dir, day, as_of)
    return C.fresh_item_exposure(actions, p, day)


def unpooled_item_exposures(spark: SparkSession, tables_dir: str, day: str = "20180702", as_of: str = "20180703000000") -> DataFrame:
    """Exposures of items outside the pool, by the reason they are excluded."""
    item_log = read_table(spark, tables_dir, "item_log")
    window_rows = I.item_lookback_window(item_log, as_of)
    outcomes = I.item_pool_rejections(window_rows, _banned(spark, tables_dir), read_table(spark, tables_dir, "ban_list"), as_of)
    return C.unpooled_item_exposures(day_actions(spark, tables_dir, day), outcomes)


def position_ctr(spark: SparkSession, tables_dir: str, day: str = "20180702") -> DataFrame:
    """Clicked share of exposed device-item pairs by position band and arm."""
    raw, arms = _raw_arms(spark, tables_dir)
    return B.position_ctr(raw, arms, valid_day(day))


def arm_next_day_return(spark: SparkSession, tables_dir: str, day: str = "20180702") -> DataFrame:
    """Devices exposed under each arm on the day and the share that return the next day."""
    raw, arms = _raw_arms(spark, tables_dir)
    nxt = shift_hour_text(valid_day(day), day_offset=1)
    return B.arm_next_day_return(raw, arms, day, nxt)


def arm_dwell_per_session(spark: SparkSession, tables_dir: str, day: str = "20180702") -> DataFrame:
    """Dwell time per app session, for the app and each configured arm."""
    raw, arms = _raw_arms(spark, tables_dir)
    return B.arm_dwell_per_session(raw, arms, valid_day(day))


def click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click with the exposure that earned it, over the whole log."""
    return E.click_attribution(read_table(spark, tables_dir, "raw_events"))


def takedown_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that were shown while taken down, over the whole log."""
    return E.takedown_exposures(read_table(spark, tables_dir, "raw_events"), read_table(spark, tables_dir, "item_log"))


def arm_reach_by_range(
    spark: SparkSession, tables_dir: str, location: str | None = None, days: list[str] | None = None
) -> DataFrame:
    """Exact exposed and clicking devices of each arm over every range of days.

    Stores the device sets of ``days`` (all days of the log by default) as partitions of the table at
    ``location``, leaves its other days as they are, and answers from the stored sets.
    """
    raw, arms = _raw_arms(spark, tables_dir)
    location = location or run_dir(spark, "device_sets")
    overwrite_present_partitions(H.daily_device_sets(raw, arms, days), location, sized_files=True)
    return H.reach_by_range(read_partitioned(spark, location, DEVICE_SET_SCHEMA), arms)


def arm_ctr_differences(spark: SparkSession, tables_dir: str, draws: int = 2000) -> DataFrame:
    """Differences in click-through rate between arms over the whole log, with 95% intervals over devices."""
    raw, arms = _raw_arms(spark, tables_dir)
    return D.arm_ctr_differences(D.device_arm_counts(raw, arms), arms, draws)


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions get from seeing an item to each later stage, per arm, over the whole log."""
    return N.session_funnel(read_table(spark, tables_dir, "raw_events"))
