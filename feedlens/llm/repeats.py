"""Removal of long passages that repeat across documents, by seed and extend.

Every window of ``length`` words is represented by its anchor: the smallest
hash among the ``seed_words``-word sequences inside it. Equal windows choose
equal anchors, and neighbouring windows mostly share one, so a document becomes
a short list of runs: an anchor with the hashes of the windows that extend it to
the left and right. Runs are joined on their anchors; windows that extend an
anchor alike in two documents are a repeat, and neighbouring repeats merge into
the maximal repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.graph import stored
from feedlens.llm.words import hash_words, sliding_min, window_hashes

#: Bytes kept of a window's hash; windows are compared only under equal 64-bit anchors.
_WIDTH = 6
_RUNS = "anchor long, doc_id long, row long, start int, n int, windows binary"
_FOUND = "doc_id long, row long, start int, stop int, anchor long, window binary"


def _ranges(starts: list[int], length: int) -> Iterator[tuple[int, int]]:
    """Ascending window starts as the word ranges that the windows cover."""
    first = last = None
    for s in starts:
        if last is not None and s > last + length:
            yield first, last + length
            first = None
        first, last = s if first is None else first, s
    if last is not None:
        yield first, last + length


def _runs(docs: DataFrame, length: int, seed_words: int) -> DataFrame:
    """The runs of every document.

    Of equal runs in a batch only that of the smallest doc_id carries its
    windows; the others are repeats already (``windows`` null) and need no search.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, seen = batch[0].to_numpy(), batch[1].to_numpy(), {}
            out: tuple[list, ...] = ([], [], [], [], [], [])
            for k in np.argsort(ids, kind="stable").tolist():
                words = batch[2][k].as_py().split()
                if len(words) < length:
                    continue
                hashes = hash_words(words)
                anchors = sliding_min(window_hashes(hashes, seed_words, 1), length - seed_words + 1)
                packed = window_hashes(hashes, length, 2).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_WIDTH].tobytes()
                starts = np.concatenate(([0], np.flatnonzero(np.diff(anchors)) + 1))
                stops = np.concatenate((starts[1:], [len(anchors)]))
                doc, row = int(ids[k]), int(rows[k])
                for anchor, a, b in zip(anchors[starts].view(np.int64).tolist(), starts.tolist(), stops.tolist(), strict=True):
                    windows = packed[a * _WIDTH : b * _WIDTH]
                    known = seen.setdefault((anchor, windows), doc) < doc
                    for column, value in zip(out, (anchor ^ row if known else anchor, doc, row, a, b - a, None if known else windows), strict=True):
                        column.append(value)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()), strict=True)], ["anchor", "doc_id", "row", "start", "n", "windows"])

    return docs.mapInArrow(run, _RUNS)


def _repeats(runs: DataFrame, length: int, held: int) -> DataFrame:
    """Repeated word ranges of each document, from runs sorted by anchor and doc_id.

    An anchor's windows are held until there are ``held`` of them. Later ones
    are handed on one by one (``window`` set), with those held, for `_rest`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows_of, runs_of, full = None, {}, {}, False
        for batch in batches:
            out: list[tuple] = []
            for anchor, doc, row, start, n, windows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if windows is None:
                    out.append((doc, row, start, start + n - 1 + length, None, None))
                    continue
                if anchor != current:
                    current, windows_of, runs_of, full = anchor, {}, {}, False
                if runs_of.get(windows, doc) < doc:
                    out.append((doc, row, start, start + n - 1 + length, None, None))
                    continue
                each = [windows[k : k + _WIDTH] for k in range(0, len(windows), _WIDTH)]
                if not full and len(windows_of) >= held:
                    full = True
                    out += ((d, None, None, None, anchor, w) for w, d in windows_of.items())
                if full:
                    out += ((doc, row, start + k, start + k + length, anchor, w) for k, w in enumerate(each))
                    continue
                runs_of.setdefault(windows, doc)
                hits = [start + k for k, w in enumerate(each) if windows_of.setdefault(w, doc) < doc]
                out += ((doc, row, a, b, None, None) for a, b in _ranges(hits, length))
            columns = zip(*out, strict=True) if out else [()] * 6
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()), strict=True)], ["doc_id", "row", "start", "stop", "anchor", "window"])

    by_anchor = Window.partitionBy("anchor")
    shared = runs.withColumns({"low": F.min("doc_id").over(by_anchor), "high": F.max("doc_id").over(by_anchor)})
    shared = shared.where("windows is null or low < high").drop("low", "high")
    return shared.sortWithinPartitions("anchor", "doc_id").mapInArrow(run, _FOUND)


def _rest(found: DataFrame) -> DataFrame:
    """Repeats among the windows that an anchor had beyond those held."""
    late = found.where("window is not null")
    first = late.groupBy("anchor", "window").agg(F.min("doc_id").alias("first"))
    return late.where("row is not null").join(first, ["anchor", "window"]).where("first < doc_id").select("doc_id", "row", "start", "stop")


def repeated_ranges(docs: DataFrame, length: int = 50, seed_words: int = 12, held: int = 2_000_000) -> DataFrame:
    """``(doc_id, row, ranges)``: word ranges that a document with a smaller doc_id has too.

    ``docs`` holds ``doc_id``, ``row`` (a hash that tells rows of one doc_id apart) and ``text`` as binary.
    """
    found = stored(_repeats(_runs(docs, length, seed_words), length, held), "repeats")
    plain = found.where("window is null").select("doc_id", "row", "start", "stop").unionByName(_rest(found))
    return plain.groupBy("doc_id", "row").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))


def drop_repeats(docs: DataFrame, length: int = 50, seed_words: int = 12, held: int = 2_000_000) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` of every row, without passages that an earlier document has.

    A word goes if some window of ``length`` words that covers it also starts in
    a document with a smaller doc_id; windows are judged on the input. ``text``
    is the kept words joined by one space. A null text has no words. Rows that
    repeat a doc_id never remove each other's words. Rows without a doc_id stay
    whole and remove nothing. Other columns are ignored.
    """
    whole = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    whole = whole.select("doc_id", F.xxhash64("text").alias("row"), F.col("text").cast("binary"))
    ranges = repeated_ranges(whole.where("doc_id is not null"), length, seed_words, held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, texts = [], [], []
            for text, cuts in zip(batch[1], batch[2], strict=True):
                words = text.as_py().split()
                totals.append(len(words))
                if cuts := cuts.as_py():
                    keep = np.ones(len(words), bool)
                    for cut in cuts:
                        keep[cut["start"] : cut["stop"]] = False
                    words = [w for w, k in zip(words, keep.tolist(), strict=True) if k]
                removed.append(totals[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.record_batch([batch[0], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    joined = whole.join(ranges, ["doc_id", "row"], "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")
