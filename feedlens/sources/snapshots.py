"""Current-state tables kept as snapshots of the key buckets that changed.

A keyed "current" table (newest status per author, newest version per item) is
cut into buckets by the hash of its key, the first column. A merge reads and
rewrites only the buckets that its batch touches, as a new snapshot folder;
readers take the newest complete copy of every bucket. So a merge that dies half
way leaves the previous state readable, and the next run simply merges again.
Files are never rewritten: each write goes to a fresh name
``seq=<n>_batch=<id>_<uuid>``, and a snapshot counts once Spark's commit has
written its ``_SUCCESS`` marker. A run removes the buckets that it wrote itself
once two newer copies exist, and leaves the markers, which tell merged batches.

Merges are idempotent when the reduction is a maximum under a total order,
which is how both current tables are defined: replaying a batch, or merging
batches out of order, gives the same state.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 16
# Bucket folders written by this run, which alone may remove them.
_written: set[str] = set()
_NAME = re.compile(r"^seq=(\d+)_batch=([^_]+)_([0-9a-f]{32})$")


@dataclass(frozen=True)
class Snapshot:
    seq: int
    batch: str
    path: str


def filesystem(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` exists (driver-side metadata call)."""
    fs, path = filesystem(spark, location)
    return bool(fs.exists(path))


def list_snapshots(spark: SparkSession, location: str) -> list[Snapshot]:
    """Complete snapshots under ``location``, oldest first (driver-side listing only)."""
    fs, root = filesystem(spark, location)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        m = _NAME.match(name)
        if not m or not status.isDirectory():
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(Snapshot(int(m.group(1)), m.group(2), status.getPath().toString()))
    return sorted(out, key=lambda s: s.seq)


def _bucket_copies(spark: SparkSession, location: str, enough: int = 1) -> dict[int, list[str]]:
    """Folders of each bucket, newest first; the search ends once all buckets have ``enough``."""
    copies: dict[int, list[str]] = {}
    for snapshot in reversed(list_snapshots(spark, location)):
        fs, path = filesystem(spark, snapshot.path)
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("bucket="):
                copies.setdefault(int(name.removeprefix("bucket=")), []).append(status.getPath().toString())
        if len(copies) == BUCKETS and min(map(len, copies.values())) >= enough:
            break
    return copies


def _read(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*paths)
    return rows.where(F.col(rows.columns[0]).isNotNull())


def read_current(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """The newest complete copy of every bucket, or an empty table of ``schema``."""
    return _read(spark, [paths[0] for _, paths in sorted(_bucket_copies(spark, location).items())], schema)


def merged_batches(spark: SparkSession, location: str) -> set[str]:
    """Ids of the batches that have a complete snapshot."""
    return {s.batch for s in list_snapshots(spark, location)}


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("bucket")


def _rewrite(
    spark: SparkSession, location: str, batch_id: str, keys: DataFrame, schema: str, update: Callable[[DataFrame], DataFrame]
) -> Snapshot:
    """Store ``update`` of the current rows in the buckets of ``keys`` as a new snapshot."""
    if not re.fullmatch(r"[0-9A-Za-z-]+", batch_id):
        raise ValueError(f"batch id must be alphanumeric, got {batch_id!r}")
    key = keys.columns[0]
    touched = sorted(r.bucket for r in keys.select(_bucket(key)).distinct().collect())
    copies = _bucket_copies(spark, location, enough=3)
    state = update(_read(spark, [copies[b][0] for b in touched if b in copies], schema))
    # A row without a key keeps the place of a bucket that has no rows left.
    places = spark.createDataFrame([(b,) for b in touched], "bucket int")
    snaps = list_snapshots(spark, location)
    seq = (snaps[-1].seq + 1) if snaps else 1
    path = f"{location.rstrip('/')}/seq={seq:09d}_batch={batch_id}_{uuid.uuid4().hex}"
    rows = state.withColumn("bucket", _bucket(key)).unionByName(places, allowMissingColumns=True)
    rows.repartition(max(1, len(touched)), "bucket").write.partitionBy("bucket").parquet(path)
    fs, root = filesystem(spark, path)
    _written.update(status.getPath().toString() for status in fs.listStatus(root))
    for b in touched:
        for old in copies.get(b, [])[2:]:
            if old in _written:
                fs.delete(filesystem(spark, old)[1], True)
                _written.discard(old)
    return Snapshot(seq, batch_id, path)


def merge_batch(
    spark: SparkSession,
    location: str,
    batch_id: str,
    batch: DataFrame,
    schema: str,
    reduce: Callable[[DataFrame], DataFrame],
) -> Snapshot:
    """Merge ``batch`` into the current state; only the buckets of its keys are read and rewritten.

    ``reduce`` maps the union of the current rows and the batch rows (same
    columns) to the rows to keep, each key by itself.
    """

    def update(current: DataFrame) -> DataFrame:
        return reduce(current.unionByName(batch.select(*current.columns))).select(*current.columns)

    key = spark.createDataFrame([], schema).columns[0]
    return _rewrite(spark, location, batch_id, batch.select(key), schema, update)


def replace_keys(
    spark: SparkSession, location: str, batch_id: str, keys: DataFrame, rows: DataFrame, schema: str
) -> Snapshot:
    """Put ``rows`` in the place of all current rows with one of ``keys`` (one column, each key once)."""

    def update(current: DataFrame) -> DataFrame:
        return current.join(keys, keys.columns, "left_anti").select(*current.columns).unionByName(rows.select(*current.columns))

    return _rewrite(spark, location, batch_id, keys, schema, update)
