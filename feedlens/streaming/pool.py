"""The pool of eligible items, kept current from the item and the author status stream.

Both logs are read as one stream. Three tables are kept, each in key buckets:
the item versions that can still matter, every author's newest status, and the
pool itself. A micro-batch changes the pool only for the items it may concern:
those that arrived, those of authors whose status arrived, and, when the as-of
time has moved, those that were published or fell out of the lookback meanwhile.
For these the pool rules of the daily build are applied to the tables as they
stand, so neither the order of arrival nor a replayed batch makes a difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import lookback_start
from feedlens.operators import items as I
from feedlens.plans.merges import AUTHOR_STATE_SCHEMA, ITEM_STATE_SCHEMA, merge_author_batch
from feedlens.sources.snapshots import list_snapshots, merge_batch, read_current, replace_keys
from feedlens.sources.storage import run_dir
from feedlens.sources.tables import read_table, stream_table

VERSION_STATE_SCHEMA = f"{ITEM_STATE_SCHEMA}, stat_date string"


def lasting_versions(rows: DataFrame) -> DataFrame:
    """Versions that are their item's newest for some start of the lookback.

    A version is needed as long as no version that arrived with it or later
    outranks it: once older arrivals stop counting, it may become the newest.
    """
    best = rows.groupBy("content_id", "stat_date").agg(F.max(I.version_rank()).alias("v"))
    later = Window.partitionBy("content_id").orderBy(F.desc("stat_date")).rowsBetween(Window.unboundedPreceding, -1)
    kept = best.withColumn("above", F.max("v").over(later)).where("above is null or v > above")
    return kept.select("content_id", *[F.col(f"v.{c}").alias(c) for c in I.ITEM_COLUMNS[1:]], "stat_date")


def _concerned(versions: DataFrame, arrived: DataFrame | None, authors: DataFrame | None, before: str | None, as_of: str) -> DataFrame:
    """Ids of the items whose place in the pool may have changed."""
    ids = [] if arrived is None else [arrived.select("content_id")]
    if authors is not None:
        ids.append(versions.join(authors.select("author_id").distinct(), "author_id", "left_semi").select("content_id"))
    if before and before != as_of:
        low, high = sorted((before, as_of))
        due = (F.col("publish_time") > low) & (F.col("publish_time") <= high)
        aged = (F.col("stat_date") >= lookback_start(low)) & (F.col("stat_date") < lookback_start(high))
        ids.append(versions.where(due | aged).select("content_id"))
    found = ids[0]
    for more in ids[1:]:
        found = found.unionByName(more)
    return found.distinct()


def _pool_as_of(spark: SparkSession, location: str) -> str | None:
    """The as-of time that the stored pool was last brought to."""
    snaps = list_snapshots(spark, location)
    return snaps[-1].batch.rsplit("-", 1)[1] if snaps else None


def stream_item_pool(
    spark: SparkSession, tables_dir: str, as_of: str = "20180705120000", location: str | None = None,
    checkpoint: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the item pool current as item changes and author status changes arrive; returns the pool.

    The pool equals the daily build for ``as_of`` over all rows received. Called again with a later
    ``as_of`` and the same ``location`` and ``checkpoint``, it reads only what is new and lets scheduled
    items in and old ones out, also when nothing new has arrived.
    """
    lookback_start(as_of)
    root = run_dir(spark, "stream_item_pool")
    location, checkpoint = (location or f"{root}/table").rstrip("/"), checkpoint or f"{root}/checkpoint"
    versions_at, authors_at, pool_at = f"{location}/versions", f"{location}/authors", f"{location}/pool"
    ban_list = read_table(spark, tables_dir, "ban_list")

    def refresh(label: str, arrived: DataFrame | None = None, authors: DataFrame | None = None) -> None:
        versions = read_current(spark, versions_at, VERSION_STATE_SCHEMA)
        ids = _concerned(versions, arrived, authors, _pool_as_of(spark, pool_at), as_of).checkpoint()
        banned = I.banned_authors(read_current(spark, authors_at, AUTHOR_STATE_SCHEMA), ban_list)
        counted = versions.join(ids, "content_id", "left_semi").where(F.col("stat_date") >= lookback_start(as_of))
        rows = I.item_pool(I.reduce_versions(counted), banned, ban_list, as_of)
        replace_keys(spark, pool_at, f"{label}-{as_of}", ids, rows, ITEM_STATE_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        items = I.versions_with_day(batch.where("item is not null").select("item.*")).checkpoint()
        authors = I.valid_author_rows(batch.where("author is not null").select("author.*")).checkpoint()
        merge_batch(spark, versions_at, f"b{batch_id}", items, VERSION_STATE_SCHEMA, lasting_versions)
        merge_author_batch(spark, authors_at, f"b{batch_id}", authors)
        refresh(f"b{batch_id}", items, authors)

    items = stream_table(spark, tables_dir, "item_log", max_files_per_trigger)
    authors = stream_table(spark, tables_dir, "author_status", max_files_per_trigger)
    both = items.select(F.struct("*").alias("item")).unionByName(authors.select(F.struct("*").alias("author")), allowMissingColumns=True)
    query = both.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if _pool_as_of(spark, pool_at) not in (None, as_of):
        refresh("moved")
    return read_current(spark, pool_at, ITEM_STATE_SCHEMA)
