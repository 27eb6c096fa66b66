"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits: each is the majority vote of that bit over the
hashes of all word shingles. Documents whose fingerprints differ in few bits
are near copies. Close pairs are found by the pigeonhole principle: cut into
``blocks`` blocks, two fingerprints that differ in at most ``distance`` bits
agree in at least ``blocks - distance`` of them, so they meet under the key
made of some such choice of blocks. Keys are long enough to keep chance
meetings rare, and every meeting is verified by its bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.graph import component_roots, forest, stored

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: XXH64 over lower-cased (A-Z) word shingles, repeats included.

    A text with fewer words than a shingle is one shingle; without words the
    fingerprint is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[: n - 1])).tolist()
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, stops, strict=True)), np.uint64, n)
    places = hashes.view(np.uint8).reshape(n, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(counts.ravel() * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``(doc_id, fp)`` of every row; ``fp`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle, seed) for t in batch[1]], np.uint64)
            yield pa.record_batch([batch[0], pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fp long")


def _masks(blocks: int, distance: int) -> list[int]:
    """Bit masks, as signed longs, of every choice of ``blocks - distance`` blocks."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [int(np.uint64(sum(c)).view(np.int64)) for c in combinations(parts, blocks - distance)]


def _close(fps: np.ndarray, ids: np.ndarray, distance: int, rows: int = 1 << 20) -> dict[int, int]:
    """Links between the ids whose fingerprints are close, as a forest; compared block by block."""
    step, links = max(1, rows // len(fps)), {}
    for k in range(0, len(fps), step):
        a, b = np.nonzero(np.bitwise_count(fps[k : k + step, None] ^ fps[None, k:]) <= distance)
        a, b = a[b > a], b[b > a]
        links = forest([*links.items(), *zip(ids[k + a].tolist(), ids[k + b].tolist(), strict=True)])
    return links


def close_links(classes: DataFrame, distance: int = 3, blocks: int = 6) -> DataFrame:
    """Links ``(a, b)`` that connect all ``(doc_id, fp)`` rows at most ``distance`` bits apart.

    One row per distinct fingerprint is expected. A bucket gives a spanning
    forest of its links, not every pair.
    """
    masks = _masks(blocks, distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64)] * 4  # the bucket that may go on in the next batch
        for batch in _with_end(batches):
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns] if batch is not None else [np.empty(0, np.int64)] * 4
            choice, key, fp, ids = (np.concatenate(x) for x in zip(kept, new, strict=True))
            if not len(key):
                continue
            edges = np.flatnonzero((np.diff(key) != 0) | (np.diff(choice) != 0)) + 1
            starts, stops = np.concatenate(([0], edges)), np.concatenate((edges, [len(key)]))
            if batch is not None:
                kept = [x[starts[-1] :] for x in (choice, key, fp, ids)]
                starts, stops = starts[:-1], stops[:-1]
            links: list[tuple[int, int]] = []
            for a, b in zip(starts[stops - starts > 1], stops[stops - starts > 1], strict=True):
                links += _close(fp[a:b].view(np.uint64), ids[a:b], distance).items()
            yield pa.record_batch([pa.array([x[0] for x in links], pa.int64()), pa.array([x[1] for x in links], pa.int64())], ["a", "b"])

    keys = classes.select(F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m)) for m in masks))).alias("choice", "key"), "fp", "doc_id")
    return keys.repartition("choice", "key").sortWithinPartitions("choice", "key").mapInArrow(run, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, seed: int = 42, blocks: int = 6) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest
    doc_id reachable over links of at most ``distance`` bits, itself included.
    Null and empty texts have fingerprint 0 and link like others. Rows that
    repeat a doc_id are returned as often. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle, seed), "fingerprints")
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    roots = component_roots(close_links(classes.where("doc_id is not null"), distance, blocks))
    groups = classes.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    groups = stored(groups.select("fp", F.coalesce("root", "doc_id").alias("component_id")), "fingerprints")
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return prints.join(groups, "fp").select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` but near copies of a document with a smaller doc_id. Options are those of `near_duplicates`.

    Rows that repeat a doc_id stay or go together, as do rows without one.
    """
    copies = near_duplicates(docs, **options).where("doc_id != component_id").select(F.col("doc_id").alias("__doc")).distinct()
    return docs.join(copies, F.col("doc_id").cast("long") == F.col("__doc"), "left_anti")
