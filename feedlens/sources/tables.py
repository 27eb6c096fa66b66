"""Input tables of the feed and their declared schemas.

Schemas are declared, never inferred: map keys in the event log are dynamic
and every raw field is text, so a reader must not guess types. ``stat_date``
is text too; when a table is laid out in ``stat_date=...`` folders the
declared type overrides partition discovery (which would infer ``int``), and
filters on it still prune folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # One row per app event as logged.
    "raw_events": (
        "platform map<string,string>, event_infos map<string,string>, "
        "event_values map<string,string>, pkg_ver string, stat_date string"
    ),
    # One row per item version as logged.
    "item_log": (
        "content_id string, type string, author_id string, author string, channel string, "
        "publish_time string, update_time string, tag string, status string, stat_date string"
    ),
    # One row per author status change.
    "author_status": "author_id string, author_status string, update_time string",
    # How each event is encoded in the action table and scored in ratings.
    "event_rules": "event_name string, value_key string, second_key string, score double",
    # Configured bans: kind 'author' or 'tag', and the banned id.
    "ban_list": "kind string, value string",
    # Recommendation arms in the daily report, with their report order.
    "report_arms": "arm string, seq int",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (one Parquet dataset each)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _is_dir(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path) and fs.getFileStatus(path).isDirectory())


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read input table ``name`` as a file stream with its declared schema.

    A table stored as a folder of files is streamed as that folder (new files
    are new input); a table stored as one file is streamed from its parent
    folder, restricted to that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(tables_dir)


def small_values(df: DataFrame, column: str, limit: int = 10_000) -> list:
    """Distinct values of a configuration column, read on the driver with a size check.

    For configuration tables only (the report's arm list): raises if there
    are more than ``limit`` values rather than pulling a data-sized list.
    """
    rows = df.select(column).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{column}: more than {limit} configured values")
    return sorted(r[0] for r in rows if r[0] is not None)
