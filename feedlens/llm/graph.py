"""Connected components of a distributed link table, and the storage step between jobs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.sources.storage import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared folder and read again.

    Cuts the lineage: a lost executor costs no recomputation of earlier jobs.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def forest(links: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Each linked node, but the smallest of its group, with that smallest node."""
    up: dict[int, int] = {}

    def top(x: int) -> int:
        root = x
        while (above := up.get(root, root)) != root:
            root = above
        while (above := up.get(x, x)) != root:
            up[x], x = root, above
        return root

    for a, b in links:
        a, b = top(a), top(b)
        if a != b:
            up[max(a, b)] = min(a, b)
    return {x: top(x) for x in up}


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's links, batch by batch, as links to the smallest node reached."""
    for batch in batches:
        links = forest(zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True))
        yield pa.record_batch([pa.array(links.keys(), pa.int64()), pa.array(links.values(), pa.int64())], ["node", "root"])


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (two long columns) but the roots.

    ``root`` is the smallest node reachable. Each round first merges the parents
    that a node has in different tasks, then lets every node skip to its parent's
    parent; the number of rounds grows with the logarithm of the longest chain.
    Links of a node with itself or with null count for nothing.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b))
    # Links often come from Python themselves. Two Python steps in one stage take twice as many workers,
    # which later jobs use in turn, so that all of them fill with what those jobs keep in memory.
    stars = stored(stored(links, "components").mapInArrow(_stars, "node long, root long"), "components")
    while True:
        merged = stored(stars.repartition("node").mapInArrow(_stars, "node long, root long").distinct(), "components")
        parents = stored(merged.groupBy("node").agg(F.min("root").alias("above"), F.count("*").alias("n")), "components")
        jumped = merged.join(parents.select(F.col("node").alias("root"), "above"), "root", "left")
        open_nodes = parents.where("n > 1").limit(1).count() or jumped.where("above is not null").limit(1).count()
        if not open_nodes:
            return merged
        stars = stored(jumped.select("node", F.coalesce("above", "root").alias("root")), "components")
