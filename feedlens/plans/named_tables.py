"""The daily jobs on catalog tables that are chosen by name."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.dates import valid_day
from feedlens.operators import actions as A
from feedlens.operators import items as I
from feedlens.operators import report as R
from feedlens.sources.sinks import overwrite_table_partition, quoted
from feedlens.sources.tables import SCHEMAS, table_path

TARGETS = ("actions", "report", "item_pool")

# Share of a day's item pool that each arm, and the whole app, showed.
POOL_COVERAGE_SQL = r"""
WITH exposed AS (
  SELECT DISTINCT stat_date, algo_v, regexp_replace(content_id, '^[\\x00-\\x20]+|[\\x00-\\x20]+\\z', '') AS content_id
  FROM {actions} WHERE actions IN ('content_exposure', 'channel_item_exposure')
),
pooled AS (SELECT e.* FROM exposed e JOIN {item_pool} p ON p.stat_date = e.stat_date AND p.content_id = e.content_id),
shown AS (
  SELECT stat_date, algo_v AS name, count(DISTINCT content_id) AS shown FROM pooled WHERE algo_v <> 'app' GROUP BY ALL
  UNION ALL SELECT stat_date, 'app', count(DISTINCT content_id) FROM pooled GROUP BY ALL
),
sizes AS (SELECT stat_date, count(*) AS items FROM {item_pool} GROUP BY ALL)
SELECT r.stat_date, r.name, r.pv_ctr, coalesce(s.shown, 0) AS shown,
       coalesce(s.shown, 0) / CAST(z.items AS DOUBLE) AS coverage
FROM {report} r LEFT JOIN shown s ON s.stat_date = r.stat_date AND s.name = r.name
LEFT JOIN sizes z ON z.stat_date = r.stat_date
"""


def register_inputs(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Input tables of a folder as catalog tables; returns each one's name there. Creates those that are absent."""
    prefix = "feedlens_in_" + hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    names = {name: f"{prefix}_{name}" for name in SCHEMAS}
    for name, table in names.items():
        if not spark.catalog.tableExists(table):
            path = table_path(tables_dir, name).replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted(table)} ({SCHEMAS[name]}) USING parquet LOCATION '{path}'")
    return names


def run_day(spark: SparkSession, inputs: dict[str, str], targets: dict[str, str], day: str) -> None:
    """Run the action, report and item pool jobs of ``day`` from named tables into named tables.

    ``inputs`` and ``targets`` map the jobs' own table names to catalog names.
    Targets that are absent are created; only their partition ``day`` is replaced.
    """
    valid_day(day)
    table = {name: spark.table(quoted(chosen)) for name, chosen in inputs.items()}
    actions = A.normalize_actions(table["raw_events"], table["event_rules"], day)
    overwrite_table_partition(actions, targets["actions"], day)
    report = R.daily_ab_report(table["raw_events"], table["report_arms"], day).select(*R.REPORT_COLUMNS)
    overwrite_table_partition(report, targets["report"], day, files=1)
    as_of = day + "235959"
    banned = I.banned_authors(I.latest_author_status(table["author_status"]), table["ban_list"])
    pool = I.item_pool(I.latest_item_versions(table["item_log"], as_of), banned, table["ban_list"], as_of)
    overwrite_table_partition(pool, targets["item_pool"], day)


def pool_coverage(spark: SparkSession, targets: dict[str, str]) -> DataFrame:
    """Click-through rate of every stored report row, and how much of that day's pool its arm showed."""
    return spark.sql(POOL_COVERAGE_SQL.format(**{name: quoted(table) for name, table in targets.items()}))


def named_table_run(
    spark: SparkSession, tables_dir: str, days: tuple[str, ...] = ("20180701", "20180702", "20180702"),
    targets: dict[str, str] | None = None,
) -> DataFrame:
    """Run the jobs of each day in turn (a day may repeat) on named tables and query the stored ones by name."""
    inputs = register_inputs(spark, tables_dir)
    run = uuid.uuid4().hex
    targets = targets or {name: f"feedlens_{name}_{run}" for name in TARGETS}
    for day in days:
        run_day(spark, inputs, targets, day)
    return pool_coverage(spark, targets)
