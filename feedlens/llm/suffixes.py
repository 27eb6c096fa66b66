"""Removal of long strings that occur more than once, by run-length suffix indexes.

Every window of ``length`` bytes is represented by the rarest-looking short string
inside it (its anchor). Equal windows have equal anchors, so the texts around one
anchor can be searched apart from all others. Texts that share an anchor are
indexed together: their suffixes are sorted, and the preceding bytes in that order
(the Burrows-Wheeler transform) fall into runs. Only at the ends of runs is the
length that a suffix shares with its neighbour measured. From one sampled end to
the next these matching lengths fall by one for each byte, so the samples alone
tell every string of ``length`` bytes that occurs again. In repetitive texts the
runs, and with them the samples, are few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.graph import stored
from feedlens.llm.words import sliding_min

_KEY = ["anchor", "digest", "n"]
_RANGES = "array<struct<start:int,stop:int>>"
#: Bits for a place in an indexed text, and how many bytes its suffixes are first sorted by.
_PLACE, _FIRST = 21, 5
#: A byte that UTF-8 never uses.
_END = b"\xff"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


# ---------------------------------------------------------------- hashes of substrings


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def prefix_sums(text: np.ndarray) -> np.ndarray:
    """Sums from which `substring_hashes` takes the hash of any part of the text (bytes as ``uint8``)."""
    sums = np.zeros(len(text) + 1, np.uint64)
    room = 1 << max(12, len(text).bit_length())
    np.cumsum(_byte_values()[text] * _powers(_BASE, room)[: len(text)], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray | slice, sizes: np.ndarray | int) -> np.ndarray:
    """64-bit hashes of parts of the text; equal parts hash alike in any text."""
    at = np.arange(len(sums))[starts]
    room = 1 << max(12, (len(sums) - 1).bit_length())
    return _mix((sums[at + sizes] - sums[at]) * _powers(_INVERSE, room)[at])


def anchored_parts(text: bytes, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cuts a text's windows into runs with one anchor each: anchor hash, hash of the run's bytes, first window, windows.

    An anchor is one place in the text, the last of those with the smallest hash in
    the window. So a run has at most ``length - anchor + 1`` windows, all different.
    """
    if len(text) < length:
        return (np.empty(0, np.int64),) * 4
    sums = prefix_sums(np.frombuffer(text, np.uint8))
    hashes = substring_hashes(sums, slice(0, len(text) - anchor + 1), anchor)
    places = np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64)
    least = sliding_min((hashes & ~np.uint64(0xFFFFFFFF)) | places, length - anchor + 1)
    chosen = (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)
    starts = np.concatenate(([0], np.flatnonzero(np.diff(chosen)) + 1))
    sizes = np.diff(np.concatenate((starts, [len(chosen)])))
    return hashes[chosen[starts]].view(np.int64), substring_hashes(sums, starts, sizes + length - 1).view(np.int64), starts, sizes


# ---------------------------------------------------------------- the index


def sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes of a text under 2^21 bytes in order of their first ``depth`` bytes, by prefix doubling.

    Also returns the ranks by the first 5, 10, 20, ... bytes. Ranks of one level
    are equal just where those bytes are.
    """
    n, low = len(text), np.uint64((1 << _PLACE) - 1)
    if n > low:
        raise ValueError("the text is too long for one index")
    keys = np.arange(n, dtype=np.uint64)
    for k in range(_FIRST):
        keys[: n - k] |= text[k:].astype(np.uint64) << np.uint64(_PLACE + 8 * (_FIRST - 1 - k))
    order, rank, levels = np.empty(n, np.int32), np.empty(n, np.int32), []
    tied, width = np.arange(n, dtype=np.int32), _FIRST
    while True:
        # Keys hold what is sorted by, then the place in the text; only suffixes that still tie are sorted again.
        keys.sort()
        members = (keys & low).astype(np.int32)
        order[tied] = members
        keys >>= np.uint64(_PLACE)
        first = np.concatenate(([True], keys[1:] != keys[:-1]))
        heads = np.flatnonzero(first)
        rank = rank.copy()
        rank[members] = np.repeat(tied[heads], np.diff(np.append(heads, len(tied))))
        levels.append(rank)
        more = ~(first & np.append(first[1:], True))
        tied, members = tied[more], members[more]
        if width >= depth or not len(tied):
            return order, levels
        after = members + np.int32(width)
        following = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        keys = (((rank[members].astype(np.uint64) << np.uint64(_PLACE)) | following.astype(np.uint64)) << np.uint64(_PLACE)) | members.astype(np.uint64)
        width *= 2


def shared_lengths(text: np.ndarray, levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, as far as they were sorted."""
    n, done = len(text), np.zeros(len(a), np.int64)
    steps = [(rank, _FIRST << k) for k, rank in enumerate(levels)][::-1] + [(text, 1)] * (_FIRST - 1)
    for values, step in steps:
        x, y = a + done, b + done
        inside = (x < n) & (y < n)
        done += (inside & (values[np.where(inside, x, 0)] == values[np.where(inside, y, 0)])) * step
    return done


def repeated_strings(parts: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings of at least ``length`` bytes that occur again in the parts: part, start and end, which together cover all.

    Equal parts are indexed once, with their number of copies: at its start, such a part shares all of itself.
    """
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    text = np.frombuffer(b"".join(x for part in parts for x in (part, _END)), np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    order, levels = sort_suffixes(text, int(sizes.max()) + 1)
    before = text[order - 1]
    opens = np.zeros(len(text), bool)
    opens[starts] = True
    # A run of the transform ends where the preceding byte changes; nothing precedes the start of a part.
    ends = np.flatnonzero((before[1:] != before[:-1]) | opens[order[1:]] | opens[order[:-1]])
    a, b = order[ends], order[ends + 1]
    likely = levels[min(len(levels), (length // _FIRST).bit_length()) - 1]
    alike = likely[a] == likely[b]
    a, b = a[alike], b[alike]
    part_a, part_b = (np.searchsorted(starts, x, "right") - 1 for x in (a, b))
    shared = np.minimum(shared_lengths(text, levels, a, b), np.minimum(starts[part_a] + sizes[part_a] - a, starts[part_b] + sizes[part_b] - b))
    long = shared >= length
    same = np.flatnonzero(copies > 1)
    part, at = np.concatenate((part_a[long], part_b[long], same)), np.concatenate((a[long], b[long], starts[same]))
    return part, at - starts[part], at - starts[part] + np.concatenate((shared[long], shared[long], sizes[same]))


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges as separate ranges that don't touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    first = np.concatenate(([True], starts[1:] > reach[:-1])) if len(starts) else np.empty(0, bool)
    return starts[first], reach[np.append(first[1:], True)] if len(starts) else reach


# ---------------------------------------------------------------- the search over all documents


def _parts(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """The anchored parts of every document, by their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchored_parts(text.as_py(), length, anchor) for text in batch[2]]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            anchors, digests, starts, sizes = (np.concatenate([f[k] for f in found]) for k in range(4))
            yield pa.record_batch([
                pa.array(anchors), pa.array(digests), pa.array(sizes.astype(np.int32)), batch[0].take(owner), batch[1].take(owner), pa.array(starts.astype(np.int32)),
            ], [*_KEY, "doc", "row", "start"])

    return docs.mapInArrow(run, "anchor long, digest long, n int, doc long, row long, start int")


def _texts(docs: DataFrame, parts: DataFrame, length: int) -> DataFrame:
    """The bytes of each of the parts, cut from the document named by ``at``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch[0], batch[1], strict=True):
                text, wanted = text.as_py(), pa.RecordBatch.from_struct_array(wanted.values)
                places = zip(wanted["start"].to_pylist(), wanted["n"].to_pylist(), strict=True)
                yield pa.record_batch([*(wanted[k] for k in (*_KEY, "copies")), pa.array([text[a : a + n + length - 1] for a, n in places], pa.binary())], [*_KEY, "copies", "text"])

    each = parts.select("at.doc", "at.row", F.struct(*_KEY, "copies", "at.start").alias("part"))
    wanted = each.groupBy("doc", "row").agg(F.collect_list("part").alias("parts"))
    return docs.join(wanted, ["doc", "row"]).select("text", "parts").mapInArrow(run, "anchor long, digest long, n int, copies long, text binary")


def _indexed(texts: DataFrame, length: int, room: int) -> DataFrame:
    """Repeated ranges of each part: all parts of an anchor go into one index, with others up to ``room`` bytes."""

    def search(waiting: list[tuple]) -> pa.RecordBatch:
        part, starts, stops = repeated_strings([w[4] for w in waiting], np.array([w[3] for w in waiting]), length)
        order = np.argsort(part, kind="stable")
        part, starts, stops = part[order], starts[order], stops[order]
        heads = np.flatnonzero(np.concatenate(([True], np.diff(part) > 0))) if len(part) else []
        rows = []
        for a, b in pairwise([*heads, len(part)]):
            ranges = [{"start": x, "stop": y} for x, y in zip(*(r.tolist() for r in merged(starts[a:b], stops[a:b])), strict=True)]
            rows.append((*waiting[part[a]][:4], ranges))
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))
        columns = zip(*rows, strict=True) if rows else [()] * 5
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], [*_KEY, "copies", "ranges"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held >= room and part[0] != waiting[-1][0]:
                    yield search(waiting)
                    waiting, held = [], 0
                waiting.append(part)
                held += len(part[4]) + 1
        if waiting:
            yield search(waiting)

    return texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, f"anchor long, digest long, n int, copies long, ranges {_RANGES}")


def _by_window(texts: DataFrame, length: int) -> DataFrame:
    """Repeated ranges of the parts of crowded anchors: their windows are counted one by one, by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, text in enumerate(batch[4]):
                hashes = substring_hashes(prefix_sums(np.frombuffer(text.as_py(), np.uint8)), slice(0, batch[2][k].as_py()), length)
                one = pa.array(np.full(len(hashes), k))
                yield pa.record_batch([*(batch[c].take(one) for c in range(4)), pa.array(hashes.view(np.int64)), pa.array(np.arange(len(hashes), dtype=np.int32))], [*_KEY, "copies", "window", "start"])

    windows = texts.mapInArrow(run, "anchor long, digest long, n int, copies long, window long, start int")
    again = windows.groupBy("anchor", "window").agg(F.sum("copies").alias("times")).where("times > 1")
    ranges = F.struct("start", (F.col("start") + length).alias("stop"))
    return windows.join(again, ["anchor", "window"]).groupBy(*_KEY, "copies").agg(F.collect_list(ranges).alias("ranges"))


def _everywhere(parts: DataFrame, found: DataFrame) -> DataFrame:
    """All places of the parts found, with the ranges of each.

    A part that makes up a thousandth of all rows or more meets its ranges by broadcast, as there are at
    most a thousand of those. Its rows then go through the shuffle of the others under keys of their own.
    """
    often = F.col("copies") > parts.count() // 1000
    hot = found.where(often).select(*_KEY, F.col("ranges").alias("known"))
    spread = F.when(F.col("known").isNull(), F.col("anchor")).otherwise(F.xxhash64("doc", "row", "start")).alias("anchor")
    rest = parts.join(F.broadcast(hot), _KEY, "left").select(spread, "digest", "n", "doc", "row", "start", "known")
    both = rest.join(found.where(~often).drop("copies"), _KEY, "left").withColumn("ranges", F.coalesce("known", "ranges"))
    return both.where("ranges is not null")


def repeated_ranges(docs: DataFrame, length: int, room: int, held: int) -> DataFrame:
    """``(doc, row, ranges)``: byte ranges of the documents that are covered by strings which occur again."""
    parts = stored(_parts(docs, length, max(1, length * 2 // 5)), "suffixes")
    different = stored(parts.groupBy(*_KEY).agg(F.min(F.struct("doc", "row", "start")).alias("at"), F.count("*").alias("copies")), "suffixes")
    anchors = different.groupBy("anchor").agg(F.sum("copies").alias("times"), F.sum(F.col("n") + length).alias("bytes")).where("times > 1")
    shared = stored(different.join(anchors.select("anchor", (F.col("bytes") > held).alias("crowded")), "anchor"), "suffixes")
    found = _indexed(_texts(docs, shared.where("not crowded"), length), length, room)
    if not shared.where("crowded").isEmpty():
        found = found.unionByName(_by_window(_texts(docs, shared.where("crowded"), length), length))
    everywhere = _everywhere(parts, stored(found, "suffixes"))
    moved = F.transform("ranges", lambda r: F.struct((r["start"] + F.col("start")).alias("start"), (r["stop"] + F.col("start")).alias("stop")))
    return everywhere.groupBy("doc", "row").agg(F.flatten(F.collect_list(moved)).alias("ranges"))


def drop_repeats(docs: DataFrame, length: int = 400, room: int = 1 << 18, held: int = 3 << 19) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, text)`` of every row, without strings that occur more than once.

    A byte goes if some string of ``length`` bytes (at least 10) that covers it also starts anywhere
    else, in the same document or another; strings never cross documents, and all are judged on the
    input. ``text`` is the remaining bytes, which may start or end inside a character; ``n_spans``
    counts the removed runs. A null text is empty. Repeated rows are documents of their own, so they
    remove each other. Other columns are ignored.

    An index covers about ``room`` bytes. Anchors with over ``held`` bytes of different texts have
    their strings compared by hash instead, spread over all tasks.
    """
    nobody = -(1 << 63)
    whole = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(nobody)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    whole = whole.select("doc", F.xxhash64("text").alias("row"), F.col("text").cast("binary"))
    ranges = repeated_ranges(whole, length, room, held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, cuts in zip(batch[1], batch[2], strict=True):
                text, kept, removed, at = text.as_py(), [], 0, 0
                cuts = cuts.values if cuts.is_valid else pa.array([], pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
                starts, stops = merged(cuts.field("start").to_numpy(), cuts.field("stop").to_numpy())
                for a, b in zip(starts.tolist(), stops.tolist(), strict=True):
                    kept.append(text[at:a])
                    removed, at = removed + b - a, b
                rows.append((len(text), removed, len(starts), b"".join([*kept, text[at:]])))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.record_batch([batch[0], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "text"])

    joined = whole.join(ranges, ["doc", "row"], "left").select(F.nullif("doc", F.lit(nobody)).alias("doc_id"), "text", "ranges")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, text binary")
