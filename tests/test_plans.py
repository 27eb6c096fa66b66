"""Physical plans: no Python in the hot path, one scan of the log, filters in the scan."""

import contextlib
import io
import re

import pytest
from feedlens.operators import items as I
from feedlens.operators import report as R
from feedlens.sources.tables import read_table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans_of(plan: str, table: str) -> int:
    return len(re.findall(r"Scan parquet[^\n]*\n(?:[^\n]*\n){0,6}?Location: [^\n]*" + table + r"\.parquet", plan))


def raw_scans(plan: str) -> int:
    return scans_of(plan, "raw_events")


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return {n: read_table(spark, sf001, n) for n in ("raw_events", "report_arms", "event_rules", "item_log", "author_status", "ban_list")}


def test_day_filter_reaches_the_scan(tables):
    plan = plan_of(R.daily_ab_report(tables["raw_events"], tables["report_arms"], "20180702"))
    assert "StringStartsWith(stat_date,20180702)" in plan
    assert "GreaterThanOrEqual(pkg_ver,1.0.7)" in plan
    pool_plan = plan_of(I.latest_item_versions(tables["item_log"], "20180705120000"))
    assert "GreaterThanOrEqual(stat_date,2018040512)" in pool_plan


def test_top_one_is_an_aggregation(tables):
    plan = plan_of(I.latest_item_versions(tables["item_log"], "20180705120000"))
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
    assert "Window" not in plan
