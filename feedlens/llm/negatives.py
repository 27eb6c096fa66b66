"""Hard negatives: for anchors and their positives, the most similar vectors of other labels.

Every vector is rotated and stored as one bit for each dimension, with its length
and its alignment: how far it reaches in the direction of its own code. Counting
bits under the anchor's digits estimates a score, and what the code leaves out is
bounded by the Cauchy-Schwarz inequality. So each pair has an interval that holds
its score for certain, and only pairs whose interval can still matter are scored
in integers. Anchors meet all vectors in blocks, one task for each pair of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.graph import stored
from feedlens.llm.whitening import scaled, sound

#: Components are kept within this, so that scores fit a long.
_LIMIT = 1 << 26
_DIGITS = 6
_CHUNK = 4096
_CODED = "vec_id long, label long, size int, x binary, code binary, along double, beside double"


@lru_cache(maxsize=8)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _bits(rows: np.ndarray) -> np.ndarray:
    """Truth values packed into 64-bit words, row by row."""
    packed = np.packbits(rows, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def encode(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes of vectors, their lengths along the direction of the code, and beside it."""
    turned = x @ _rotation(x.shape[1])
    along = np.abs(turned).sum(1) / np.sqrt(x.shape[1])
    return _bits(turned > 0), along, np.sqrt(np.maximum((turned**2).sum(1) - along**2, 0))


def intervals(anchors: np.ndarray, codes: np.ndarray, along: np.ndarray, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds below and above of every anchor's inner product with every coded vector."""
    size, turned = anchors.shape[1], anchors @ _rotation(anchors.shape[1])
    low = turned.min(1, keepdims=True)
    step = np.maximum((turned.max(1, keepdims=True) - low) / ((1 << _DIGITS) - 1), 1e-300)
    digits = np.rint((turned - low) / step).astype(np.int64)
    rounded = low + step * digits
    total = np.zeros((len(anchors), len(codes)))
    for b in range(_DIGITS):
        plane = _bits((digits >> b) & 1 == 1)
        for w in range(codes.shape[1]):
            total += float(1 << b) * np.bitwise_count(plane[:, w, None] & codes[None, :, w])
    ones = np.bitwise_count(codes).sum(1)
    toward = (2 * (low * ones + step * total) - rounded.sum(1, keepdims=True)) / np.sqrt(size)
    lost = np.linalg.norm(turned - rounded, axis=1)[:, None]
    lengths = np.linalg.norm(turned, axis=1)[:, None]
    across = np.sqrt(np.maximum(lengths**2 - np.maximum(np.abs(toward) - lost, 0) ** 2, 0))
    reach = along * lost + across * beside + 1e-9 * lengths * (along + beside) + 1e-6
    return along * toward - reach, along * toward + reach


def _coded(vectors: DataFrame, scale: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, x in scaled(batch[2], scale):
                if size:
                    x, at = np.clip(x, -_LIMIT, _LIMIT), pa.array(rows)
                    codes, along, beside = encode(x)
                    yield pa.record_batch([
                        batch[0].take(at), batch[1].take(at), pa.array([size] * len(x), pa.int32()), pa.array([v.tobytes() for v in x.astype("<i4")], pa.binary()),
                        pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(along), pa.array(beside),
                    ], [c.split()[0] for c in _CODED.split(", ")])

    return vectors.mapInArrow(run, _CODED)


def _search(best: int, same_label: bool):
    """A function of a block of queries and a block of vectors: the ``best`` hits of each query in its range."""

    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        queries = queries.sort_values("anchor_id", kind="stable")
        size = 0 if rows.empty or queries.empty else int(rows["size"].iloc[0])
        read = lambda column, kind: np.frombuffer(b"".join(column), kind).reshape(len(column), -1)
        anchors, of = np.unique(queries["anchor_id"].to_numpy(), return_inverse=True)
        first = np.searchsorted(queries["anchor_id"].to_numpy(), anchors)
        asked = list(zip(of.tolist(), queries["low"].tolist(), queries["high"].tolist(), strict=True))
        heads = np.searchsorted(of, np.arange(len(anchors) + 1)).tolist()
        for start in range(0, len(rows) if size else 0, _CHUNK):
            part = rows.iloc[start : start + _CHUNK]
            x, codes = read(part["x"], "<i4").astype(np.int64), read(part["code"], np.uint64)
            ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
            for a in range(0, len(anchors), 256):
                whose = queries.iloc[first[a : a + 256]]
                q = read(whose["x"], "<i4").astype(np.int64)
                below, above = intervals(q, codes, part["along"].to_numpy(), part["beside"].to_numpy())
                fits = (labels == whose["label"].to_numpy()[:, None]) == same_label
                fits &= ids != whose["anchor_id"].to_numpy()[:, None]
                for k in range(heads[a], heads[min(a + 256, len(anchors))]):
                    at, low, high = asked[k][0] - a, *asked[k][1:]
                    scores, hits = found.get(k, (np.empty(0, np.int64), np.empty(0, np.int64)))
                    least = max(low, scores[-1]) if len(scores) == best else low
                    near = np.flatnonzero(fits[at] & (above[at] >= least) & (below[at] <= high))
                    exact = x[near] @ q[at]
                    inside = (exact >= least) & (exact <= high)
                    if inside.any():
                        scores, hits = np.concatenate((scores, exact[inside])), np.concatenate((hits, ids[near[inside]]))
                        order = np.lexsort((hits, -scores))[:best]
                        found[k] = scores[order], hits[order]
        keys = np.repeat(np.fromiter(found, np.int64, len(found)), [len(s) for s, _ in found.values()])
        columns = [np.concatenate([f[c] for f in found.values()] or [np.empty(0, np.int64)]) for c in (1, 0)]
        return pd.DataFrame({"anchor_id": queries["anchor_id"].to_numpy()[keys], "tag": queries["tag"].to_numpy()[keys], "hit": columns[0], "score": columns[1]})

    return run


def _best(queries: DataFrame, rows: DataFrame, best: int, same_label: bool, blocks: tuple[int, int]) -> DataFrame:
    """The ``best`` hits of every query among all rows: ``(anchor_id, tag, hit, score, rank)``."""
    a, r = blocks
    key = ["size", "a", "r"]
    asked = queries.withColumn("a", F.pmod(F.xxhash64("anchor_id"), F.lit(a)).cast("int")).withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(r - 1))))
    there = rows.withColumn("r", F.pmod(F.xxhash64("vec_id", "x"), F.lit(r)).cast("int")).withColumn("a", F.explode(F.sequence(F.lit(0), F.lit(a - 1))))
    tasks = 2 * a * r
    found = asked.repartition(tasks, *key).groupBy(*key).cogroup(there.repartition(tasks, *key).groupBy(*key)).applyInPandas(
        _search(best, same_label), "anchor_id long, tag long, hit long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "hit"))
    return found.withColumn("rank", rank).where(F.col("rank") <= best)


def hard_negatives(
    vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3,
    least: int = 50, most: int = 95, scale: int = 256, block: int = 16_384,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` holds ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. An entry x counts as ``floor(scale * x)``, kept within 2^26, and a
    score is the inner product of two vectors of one length. Anchors are the rows
    whose vec_id ``every`` divides; their positives are the ``positives`` best
    other rows of their label. Negatives of a positive are the ``negatives`` best
    rows of other labels that score ``least`` to ``most`` per cent of the
    positive's score. Equal scores go by the smaller vec_id. Rows without vec_id,
    label or vector, with null or non-finite entries or with an empty vector take
    no part. Rows that repeat a vec_id are all searched, but are no positives of
    each other; the anchor is the one with the smallest label and vector.
    """
    usable = vectors.where(sound() & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = stored(_coded(usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")), scale), "negatives")
    anchors = rows.where(F.col("vec_id") % every == 0).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "size", "x")).alias("v")).select("anchor_id", "v.*")
    anchors = stored(anchors, "negatives")
    blocks = max(1, -(-anchors.count() // block)), max(1, -(-rows.count() // block))

    whole = anchors.select("*", F.lit(0).cast("long").alias("tag"), F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high"))
    near = _best(whole, rows, positives, True, blocks).groupBy("anchor_id", F.col("hit").alias("tag")).agg(F.max("score").alias("positive_score"))
    near = stored(near.selectExpr("*", f"positive_score * {least} as a", f"positive_score * {most} as b").selectExpr(
        "anchor_id", "tag", "positive_score", "(a + pmod(-a, 100)) div 100 as low", "(b - pmod(b, 100)) div 100 as high"  # rounded up, and down
    ), "negatives")
    far = _best(anchors.join(near.where("low <= high"), "anchor_id"), rows, negatives, False, blocks)
    return far.join(near, ["anchor_id", "tag"]).select(
        "anchor_id", F.col("tag").alias("positive_id"), "rank", F.col("hit").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
