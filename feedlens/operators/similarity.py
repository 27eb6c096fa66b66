"""Items that are alike because the same devices acted on them.

Counting, for every two items, the devices they share costs the square of a
device's items, so rows for pairs never leave a task. Instead the items are dealt
into parts twice, and a task gets what each device did in one part of either deal.
It counts for one item after the other which items of the second part share devices
with it, and only the most similar ones go on. What is sent between tasks therefore
grows with the devices' acts, not with their pairs. All neighbours are exact;
nothing is sampled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.interactions import user_events_cte
from feedlens.operators.joins import split_hot_join

# Parts whose items get their neighbours in a task of their own: at least this many.
PARTS = 32
# Items, and sixteenths of their acts, that the neighbours in one task are looked for among.
BLOCK_ITEMS = 1 << 18
# An item that meets more others than this is counted in a table of all items of the block.
ACTIVE_MEETINGS = 10_000


def _places(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that start at ``first``, one range after the other."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _cuts(sizes: np.ndarray, most: int) -> np.ndarray:
    """Where to cut a row of things so that each piece has a size of about ``most``; both ends are included."""
    piece = np.cumsum(sizes) // most
    return np.concatenate(([0], np.flatnonzero(piece[1:] != piece[:-1]) + 1, [len(sizes)]))


def _neighbours(acts: pa.Table, top: int, least: int, active: int) -> pa.Table:
    """The ``top`` most similar among ``items_2`` for each of ``items_1``; ``acts`` has a row for each device."""
    flat = lambda name: pc.list_flatten(acts[name]).to_numpy()
    lengths = pc.list_value_length(acts["items_2"]).to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    others, other = np.unique(flat("items_2"), return_inverse=True)
    other_n = np.empty(len(others), np.int64)
    other_n[other] = flat("sizes_2")
    # The devices of each item lie together.
    items = flat("items_1")
    order = np.argsort(items, kind="stable")
    items, n = items[order], flat("sizes_1")[order]
    device = np.repeat(np.arange(len(acts)), pc.list_value_length(acts["items_1"]).to_numpy())[order]
    heads = np.flatnonzero(np.append(True, items[1:] != items[:-1]))
    ends = np.append(heads[1:], len(items))
    meetings = np.add.reduceat(lengths[device], heads)
    items, n = items[heads], n[heads].astype(np.int64)
    found = []

    def keep(item: np.ndarray, near: np.ndarray, shared: np.ndarray) -> None:
        real = (shared >= least) & (others[near] != items[item])
        item, near, shared = item[real], near[real], shared[real]
        similarity = shared / (n[item] + other_n[near] - shared)
        if len(item) > top and item[0] == item[-1]:
            real = similarity >= np.partition(similarity, -top)[-top]
            item, near, shared, similarity = item[real], near[real], shared[real], similarity[real]
        order = np.lexsort((near, -similarity, item))
        order = order[np.arange(len(order)) - np.searchsorted(item[order], item[order]) < top]
        found.append((items[item[order]], others[near[order]], shared[order], similarity[order]))

    for k in np.flatnonzero(meetings > active):
        of_item, counts = device[heads[k] : ends[k]], np.zeros(len(others), np.int64)
        cuts = _cuts(lengths[of_item], 100 * active)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            counts += np.bincount(other[_places(starts[of_item[a:b]], lengths[of_item[a:b]])], minlength=len(others))
        near = np.flatnonzero(counts >= least)
        keep(np.full(len(near), k), near, counts[near])
    rest = np.flatnonzero(meetings <= active)
    cuts = _cuts(meetings[rest], 100 * active)
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        some = rest[a:b]
        of_items = device[_places(heads[some], ends[some] - heads[some])]
        pairs = np.repeat(some, meetings[some]) * len(others) + other[_places(starts[of_items], lengths[of_items])]
        pairs.sort()
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
        keep(pairs[first] // len(others), pairs[first] % len(others), np.diff(np.append(first, len(pairs))))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    return pa.table(dict(zip(("item", "similar", "shared", "similarity"), columns, strict=True)))


def similar_items(
    events: DataFrame, top: int = 10, least: int = 2, active: int = ACTIVE_MEETINGS, block: int = BLOCK_ITEMS
) -> DataFrame:
    """``(content_id, rank, similar_id, shared, similarity)``: each item's ``top`` most similar items.

    ``events`` holds ``imei`` and ``content_id``; repeats change nothing. Similarity is the number of
    devices that acted on both items over the number that acted on either. Items count as neighbours
    from ``least`` shared devices on (at least 2). Equal similarities go by ``similar_id``.
    """
    if least < 2:
        raise ValueError("items that share one device only are not searched for")
    acts = events.select("imei", "content_id").distinct().checkpoint()
    sizes = acts.groupBy("content_id").agg(F.count(F.lit(1)).cast("int").alias("n")).where(F.col("n") >= least)
    # Numbers in the order of the ids, so that ties can go by number.
    items = sizes.orderBy("content_id").withColumn("item", F.monotonically_increasing_id()).checkpoint()
    total = items.agg(F.count(F.lit(1)).alias("items"), F.coalesce(F.sum("n"), F.lit(0)).alias("acts")).first()
    by_acts = math.ceil(total.acts / (16 * block))
    parts = {1: max(PARTS, by_acts), 2: max(1, by_acts, math.ceil(total.items / block))}

    rows = split_hot_join(acts, items, ["content_id"], stage=False).select("imei", "item", "n").repartition("imei")

    def dealt(k: int) -> DataFrame:
        """What each device did in each part of the items."""
        part = F.pmod(F.xxhash64("item"), F.lit(parts[k])).cast("int").alias(f"part_{k}")
        each = rows.groupBy("imei", part).agg(F.collect_list(F.struct("item", "n")).alias("acts"))
        return each.select("imei", f"part_{k}", F.col("acts.item").alias(f"items_{k}"), F.col("acts.n").alias(f"sizes_{k}"))

    # A single item that meets only itself adds nothing.
    both = dealt(1).join(dealt(2), "imei").drop("imei").where((F.size("items_1") > 1) | (F.col("items_1") != F.col("items_2")))
    tasks = both.repartition(parts[1] * parts[2], "part_1", "part_2").groupBy("part_1", "part_2")
    found = tasks.applyInArrow(lambda acts: _neighbours(acts, top, least, active), "item long, similar long, shared long, similarity double")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("similarity"), "similar"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= top).join(items.select("item", "content_id"), "item")
    names = items.select(F.col("item").alias("similar"), F.col("content_id").alias("similar_id"))
    return best.join(names, "similar").select("content_id", "rank", "similar_id", "shared", "similarity")


# DuckDB SQL of the ten most similar items over the whole log.
SIMILAR_ITEMS_SQL = "WITH " + user_events_cte("true") + """,
acts AS (SELECT DISTINCT imei, content_id FROM user_events),
sizes AS (SELECT content_id, count(*) AS n FROM acts GROUP BY 1),
pairs AS (
  SELECT a.content_id, b.content_id AS similar_id, count(*) AS shared
  FROM acts a JOIN acts b ON a.imei = b.imei AND a.content_id <> b.content_id
  GROUP BY 1, 2 HAVING count(*) >= 2
),
ranked AS (
  SELECT p.*, p.shared / (a.n + b.n - p.shared)::DOUBLE AS similarity
  FROM pairs p JOIN sizes a ON a.content_id = p.content_id JOIN sizes b ON b.content_id = p.similar_id
)
SELECT content_id, CAST(row_number() OVER (PARTITION BY content_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank,
  similar_id, shared, similarity
FROM ranked QUALIFY rank <= 10
"""
