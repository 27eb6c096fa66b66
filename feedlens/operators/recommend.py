"""The items that match a device's interests best, searched among all eligible items.

Devices and items are vectors over content tags, in which rare tags weigh more, and
match by their cosine. The search is exact: blocks of devices meet blocks of items,
one task for each pair of blocks, and items with the same tags are scored once. So
an item needs no clicks to be found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.interests import item_tag_ids

# Numbers that a task holds at once while it scores devices: 8 MB.
SCORE_CELLS = 1 << 20


def tag_rarity(tagged: DataFrame) -> DataFrame:
    """``(tag_id, rarity)``: log of all tagged items over those with the tag."""
    total = tagged.count()
    per_tag = tagged.select(F.explode("tag_ids").alias("tag_id")).groupBy("tag_id").agg(F.count(F.lit(1)).alias("n"))
    return per_tag.select("tag_id", F.log(F.lit(total) / F.col("n")).alias("rarity"))


def _unit_vectors(weights: DataFrame, key: str) -> DataFrame:
    """Rows ``(key, tag_id, weight)`` as one vector of length 1 per key; zero vectors drop."""
    entry = F.struct(F.col("tag_id").alias("tag"), F.col("weight"))
    whole = weights.where("weight != 0").groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias("v"), F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return whole.select(key, F.col("v.tag").alias("tags"), F.transform("v", lambda e: e["weight"] / F.col("length")).alias("shares"))


def _matrix(tags: pd.Series, shares: pd.Series, places: dict[str, int]) -> np.ndarray:
    out = np.zeros((len(tags), len(places)))
    for row, (names, values) in enumerate(zip(tags, shares, strict=True)):
        for name, value in zip(names, values, strict=True):
            if (at := places.get(name)) is not None:
                out[row, at] = value
    return out


def _best_items(top: int):
    """A function of a block of devices and a block of items: each device's ``top`` new items in the block.

    Items keep only the tags they have, and as many devices are scored at once as fill
    :data:`SCORE_CELLS` numbers, so memory depends neither on the number of tags nor on that of devices.
    """

    def run(devices: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("content_id").sort_values("publish_time", ascending=False, kind="stable").reset_index(drop=True)
        place_of = dict(zip(items["content_id"], items.index, strict=True))
        alike = items.groupby(items["tags"].map(tuple)).indices  # items with equal tags, in their order
        members, first = list(alike.values()), [rows[0] for rows in alike.values()]
        words = {tag: k for k, tag in enumerate(sorted({tag for tags in alike for tag in tags}))}
        at = np.array([words[tag] for tags in items["tags"].iloc[first] for tag in tags], np.int64)
        shares = np.array([share for row in items["shares"].iloc[first] for share in row])
        starts = np.cumsum([0, *map(len, items["tags"].iloc[first])])[:-1]
        step = max(1, SCORE_CELLS // max(1, len(at)))
        out: list[tuple] = []
        for start in range(0, len(devices) if members else 0, step):
            part = devices.iloc[start : start + step]
            products = _matrix(part["tags"], part["shares"], words)[:, at]
            products *= shares
            scores = np.round(np.add.reduceat(products, starts, axis=1), 9)
            for imei, acted, row in zip(part["imei"], part["acted"], scores, strict=True):
                known = {place_of[c] for c in acted if c in place_of}
                found: list[tuple] = []
                # Groups of items come by falling score; those of equal score are taken together.
                for score in np.unique(row[row > 0])[::-1]:
                    groups = [members[g][: top + len(known)] for g in np.flatnonzero(row == score)]
                    new = [k for k in np.sort(np.concatenate(groups)).tolist() if k not in known]
                    found += [(imei, k, float(score)) for k in new[: top - len(found)]]
                    if len(found) == top:
                        break
                out += found
        imeis, places, values = zip(*out, strict=True) if out else ((), (), ())
        chosen = items.iloc[list(places)]
        return pd.DataFrame({"imei": list(imeis), "content_id": chosen["content_id"].tolist(), "publish_time": chosen["publish_time"].tolist(), "score": list(values)}).astype({"score": "float64"})

    return run


def interest_recommendations(
    tag_weights: DataFrame, acts: DataFrame, pool: DataFrame, top: int = 10, device_block: int = 8192, item_block: int = 32_768
) -> DataFrame:
    """``(imei, rank, content_id, score)``: the ``top`` items of ``pool`` that suit each device and are new to it.

    ``tag_weights`` holds each device's weight per tag, ``acts`` the ``(imei, content_id)`` pairs that
    are not to be recommended. Both vectors weigh tags by their rarity in the pool. Equal scores
    (to 9 decimals) go by the later ``publish_time``, then by ``content_id``. Devices that share no
    weighing tag with a new item have no row.
    """
    tagged = pool.select("content_id", "publish_time").join(item_tag_ids(pool), "content_id").checkpoint()
    rarity = tag_rarity(tagged).checkpoint()
    of_items = tagged.select("content_id", F.explode("tag_ids").alias("tag_id")).join(rarity.withColumnRenamed("rarity", "weight"), "tag_id")
    items = tagged.drop("tag_ids").join(_unit_vectors(of_items, "content_id"), "content_id")
    of_devices = tag_weights.join(rarity, "tag_id").select("imei", "tag_id", (F.col("weight") * F.col("rarity")).alias("weight"))
    acted = acts.distinct().join(tagged.select("content_id"), "content_id").groupBy("imei").agg(F.collect_list("content_id").alias("acted"))
    devices = _unit_vectors(of_devices, "imei").join(acted, "imei", "left").withColumn("acted", F.coalesce("acted", F.array().cast("array<string>"))).checkpoint()
    parts = max(1, -(-devices.count() // device_block)), max(1, -(-tagged.count() // item_block))

    def block(key: str, n: int):
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in parts]
    asking = devices.withColumn("d", block("imei", parts[0])).withColumn("i", every[1])
    there = items.withColumn("i", block("content_id", parts[1])).withColumn("d", every[0])
    tasks = 2 * parts[0] * parts[1]
    found = asking.repartition(tasks, "d", "i").groupBy("d", "i").cogroup(there.repartition(tasks, "d", "i").groupBy("d", "i")).applyInPandas(
        _best_items(top), "imei string, content_id string, publish_time string, score double"
    )
    rank = F.row_number().over(Window.partitionBy("imei").orderBy(F.desc("score"), F.desc("publish_time"), "content_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("imei", "rank", "content_id", "score")
