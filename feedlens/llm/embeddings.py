"""Near-duplicate vectors, by comparing all different vectors of a label.

Equal vectors count as one. The vectors of each label are dealt into parts, and
every two parts meet in one task, so that memory stays bounded and a vector
travels once for each part of its label and not once for each region of space it
lies near. A task finds candidates by matrix products in single precision, with a
margin for its error, and decides them by the cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.graph import component_roots, forest, stored

# Numbers in one part: 65,536 vectors of 64 dimensions, 4,096 of 1,024.
PART_VALUES = 1 << 22
_CELLS = 1 << 23


def _merged(tops: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The group's first place for every place, once the places ``a`` are linked with the places ``b``."""
    a, b = tops[a], tops[b]
    apart = np.unique(np.stack((a, b))[:, a != b], axis=1)
    up = forest(zip(*apart.tolist(), strict=True))
    to = np.arange(len(tops))
    to[list(up)] = list(up.values())
    return to[tops]


def _compare(least_cosine: float):
    """A function of two parts of a label, or of one with itself: each vector's links there and its group's least id."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        x = np.stack(rows["embedding"]).astype(np.float64)
        lengths = np.linalg.norm(x, axis=1)
        unit = (x / lengths[:, None]).astype(np.float32)
        copies, own = rows["copies"].to_numpy(), rows["own"].to_numpy()
        left, right = np.flatnonzero(own == rows["i"]), np.flatnonzero(own == rows["j"])
        same = rows["i"].iloc[0] == rows["j"].iloc[0]
        counts, tops = np.zeros(len(x), np.int64), np.arange(len(x))
        others = unit[right].T
        least = np.float32(least_cosine - 1e-6 - 2e-7 * x.shape[1])
        step = max(1, _CELLS // max(1, len(right)))
        for start in range(0, len(left) if len(right) else 0, step):
            a = left[start : start + step]
            maybe = unit[a] @ others >= least
            a, b = a[maybe.any(1)], right[maybe.any(0)]
            links = (x[a] @ x[b].T) / (lengths[a, None] * lengths[None, b]) >= least_cosine
            links &= a[:, None] != b[None, :]
            if not links.any():
                continue
            counts[a] += links @ copies[b]
            if not same:
                counts[b] += copies[a] @ links
            at, to = np.nonzero(links)
            tops = _merged(tops, a[at], b[to])
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "root": ids[tops], "n": counts})[counts > 0]

    return run


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.98, part: int | None = None) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors link if their labels are equal and not null, their lengths are equal
    and their cosine is at least ``least_cosine`` (above 0). Null and zero
    vectors, and those with null or non-finite components, link with nothing.
    ``component_id`` is the smallest vec_id reachable. Rows that repeat a vec_id
    count as vectors of their own. Other columns are ignored. ``part`` is the
    number of vectors in a part, by default as many as hold :data:`PART_VALUES` numbers.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound
    # Equal vectors are told by a digest, so that the vectors themselves travel no more than they must.
    digest = F.when(usable, F.unhex(F.sha2(F.to_json(F.struct("embedding")), 256)))
    rows = rows.withColumn("digest", digest)
    key = ["label", "size"]
    classes = stored(rows.where(usable).groupBy("label", "digest").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    ).withColumn("size", F.size("embedding")), "embeddings")

    room = F.lit(part) if part else F.greatest(F.lit(1), F.floor(F.lit(PART_VALUES) / F.col("size")))
    parts = classes.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(*key, F.ceil(F.col("n") / room).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id", "digest"), F.col("parts")).cast("int")
    seats = classes.join(parts, key).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pairs = seats.select(*key, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "copies", "embedding")
    found = stored(pairs.groupBy(*key, "i", "j").applyInPandas(_compare(least_cosine), "id long, root long, n long"), "embeddings")

    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    roots = component_roots(found.select("id", "root")).withColumnRenamed("node", "id")
    known = classes.select("label", "digest", "id", "copies").join(counts, "id", "left").join(roots, "id", "left").select(
        "label", "digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id")
    )
    return rows.select("vec_id", "label", "digest").join(known, ["label", "digest"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
