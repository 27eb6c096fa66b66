"""Partitioned table sink: create the table if absent and replace one day.

Every daily job stores its output as partition ``stat_date = D`` (a bigint
``yyyyMMdd``) of a table. Writing goes through Spark SQL's static-partition
``INSERT OVERWRITE``, which replaces exactly that partition: other days stay,
a rerun of D gives the same partition, and a rerun with no rows leaves D
empty (a dynamic overwrite would keep the old rows in that case).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlens.sources.snapshots import path_exists


def _quote_path(location: str) -> str:
    return location.replace("\\", "\\\\").replace("'", "\\'")


def table_name_for(location: str) -> str:
    """A catalog name bound to a storage location, stable across sessions."""
    return "feedlens_" + hashlib.sha1(location.encode("utf-8")).hexdigest()[:20]


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def quoted(table: str) -> str:
    """A catalog table name, with or without its database, quoted for SQL."""
    return ".".join(f"`{part}`" for part in table.replace("`", "").split("."))


def create_table(
    spark: SparkSession, table: str, schema: T.StructType, partition_cols: list[str],
    fmt: str = "parquet", location: str | None = None,
) -> None:
    """Create catalog table ``table`` if it is absent, with the partitions that ``location`` already holds.

    ``schema`` holds the data columns and, optionally, the partition columns;
    a partition column missing from it is a ``BIGINT``. Without a location the
    table lives in the warehouse.
    """
    if spark.catalog.tableExists(table):
        return
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    data = T.StructType([f for f in schema.fields if f.name not in partition_cols])
    part_ddl = ", ".join(f"`{p}` {types.get(p, 'bigint').upper()}" for p in partition_cols)
    place = f" LOCATION '{_quote_path(location)}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(table)} ({_ddl(data)}, {part_ddl}) "
        f"USING {fmt} PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_cols)}){place}"
    )
    if location and path_exists(spark, location):
        spark.catalog.recoverPartitions(quoted(table))


def overwrite_table_partition(
    df: DataFrame, table: str, value: str | int, partition_col: str = "stat_date", files: int | None = None,
    fmt: str = "parquet", location: str | None = None,
) -> None:
    """Replace partition ``partition_col = value`` of catalog table ``table`` with ``df``; create the table if absent.

    Columns bind by name, in the order of ``df``; a ``partition_col`` column in
    ``df`` is ignored in favour of ``value``. ``files`` sets the number of
    output files (``1`` for small reports); by default the plan's own
    partitioning decides.
    """
    spark = df.sparkSession
    data = df.drop(partition_col) if partition_col in df.columns else df
    if files:
        data = data.repartition(files)
    create_table(spark, table, data.schema, [partition_col], fmt, location)
    view = "feedlens_src_" + uuid.uuid4().hex
    data.createOrReplaceTempView(view)
    try:
        cols = ", ".join(f"`{c}`" for c in data.columns)
        spark.sql(
            f"INSERT OVERWRITE TABLE {quoted(table)} PARTITION (`{partition_col}` = {int(value)}) ({cols}) "
            f"SELECT {cols} FROM `{view}`"
        )
    finally:
        spark.catalog.dropTempView(view)


def overwrite_partition(
    df: DataFrame,
    location: str,
    value: str | int,
    partition_col: str = "stat_date",
    fmt: str = "parquet",
    files: int | None = None,
) -> str:
    """As :func:`overwrite_table_partition`, for the table at ``location``. Returns its catalog name."""
    name = table_name_for(location)
    overwrite_table_partition(df, name, value, partition_col, files, fmt, location)
    return name


def overwrite_present_partitions(
    df: DataFrame, location: str, partition_col: str | list[str] = "stat_date", fmt: str = "parquet",
    one_file_per_partition: bool = False, sized_files: bool = False, in_catalog: bool = True,
) -> str:
    """Replace every partition that ``df`` has rows for, in one write; others stay.

    Use it when each partition written is known to be non-empty (a report has
    rows for every day it covers, a micro-batch owns its batch partition); to
    empty a partition use :func:`overwrite_partition`. Returns the table's
    catalog name, under which the written partitions show. That takes a listing
    of the table's folders; streams, which write often, leave it out (``in_catalog``).

    ``one_file_per_partition`` sends each partition's rows to one task (for
    small outputs). ``sized_files`` gathers a partition's rows too, but lets
    Spark give a large partition as many writers as its size asks for.
    """
    spark = df.sparkSession
    parts = [partition_col] if isinstance(partition_col, str) else list(partition_col)
    ordered = df.select(*[c for c in df.columns if c not in parts], *parts)
    name, schema = table_name_for(location), ordered.schema
    if one_file_per_partition:
        ordered = ordered.repartition(*parts)
    elif sized_files:
        ordered = ordered.hint("rebalance", *parts)
    # A write to the table's path honours the per-write dynamic overwrite mode,
    # which an insert would take from the session and share with other threads.
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).format(fmt).save(location)
    if in_catalog:
        create_table(spark, name, schema, parts, fmt, location)
        spark.catalog.recoverPartitions(name)
    return name


def read_partitioned(
    spark: SparkSession, location: str, schema: T.StructType | str, day: str | int | None = None,
    partition_col: str = "stat_date",
) -> DataFrame:
    """Read a table written by :func:`overwrite_partition`, optionally one partition."""
    df = spark.read.schema(schema).parquet(location)
    if day is not None:
        df = df.where(df[partition_col] == int(day))
    return df
