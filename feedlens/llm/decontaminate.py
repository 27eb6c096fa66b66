"""Benchmark decontamination by question templates.

Numbers, units and names are replaced by typed placeholders, so a question and
its re-parameterised copies share one template. Windows of the template are hash
joined with those of the benchmark. Windows that put an item's start at about
the same place are one occurrence; there, the values in the slots
must translate consistently (the same value always into the same other value)
before a window counts. A document leaks an item if one occurrence holds enough of the
item's windows. The benchmark is joined in blocks of bounded size, so any
number of items works without a broadcast that grows.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import hash_words, window_hashes

#: Units that follow a number.
UNITS = "mm cm m km in ft yd mi mg g kg t lb oz ml l s ms min h hr hrs hours days weeks years % $ € £ usd eur gb mb kb hz khz mhz kw w v c f k".split()

_NUMBER = re.compile(rb"[(+-]?(?:\$|\xe2\x82\xac|\xc2\xa3)?\d[\d.,:/]*[%)?!;]*")
_EDGES = b".,;:!?\"'()[]{}"
_UNITS = frozenset(u.encode() for u in UNITS)


def template(text: bytes) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """The words of a text, and its template in two forms.

    In the template ``<n>``, ``<u>`` and ``<name>`` stand for numbers, their
    units and words with a capital (A-Z) inside a sentence; others are in lower case. In the second form ``<name>`` also
    stands for words with a capital that begin a sentence, as they may be names.
    """
    words, out = text.split(), text.lower().split()
    first = []
    for k in [k for k, w in enumerate(words) if w[0] < 97]:
        w = words[k]
        if 65 <= w[0] <= 90:
            if k and words[k - 1][-1] not in b".!?":
                out[k] = b"<name>"
            else:
                first.append(k)
        elif _NUMBER.fullmatch(w):
            out[k] = b"<n>"
            if k + 1 < len(words) and out[k + 1].strip(_EDGES) in _UNITS:
                out[k + 1] = b"<u>"
    named = out.copy()
    for k in first:
        named[k] = b"<name>"
    return words, out, named


class Items:
    """Template windows of a block of benchmark items, ready to be looked up by hash."""

    def __init__(self, rows: list[tuple[int, str]], window: int):
        self.items, places = [], defaultdict(list)
        for item, text in rows:
            words, plain, named = template(text.encode())
            if not words:
                continue
            size = min(window, len(words))
            starts = range(len(words) - size + 1)
            literal = {k for k in starts if any(w[:1] != b"<" for w in plain[k : k + size])}
            forms = (window_hashes(hash_words(form), size).tolist() for form in (plain, named))
            for k, found in enumerate(zip(*forms, strict=True)):
                for h in set(found):
                    places[h].append((len(self.items), k))
            self.items.append((item, words, size, literal or set(starts)))
        self.places, self.known = dict(places), np.array(sorted(places), np.uint64)
        self.sizes = {size for _, _, size, _ in self.items}

    def leaks(self, text: bytes, least: float) -> list[tuple[int, float]]:
        """Items of which the document holds at least the share ``least`` of the windows, and that share."""
        words, *forms = template(text)
        found = defaultdict(set)
        for hashes in map(hash_words, forms):
            for size in self.sizes:
                own = window_hashes(hashes, size)
                at = np.searchsorted(self.known, own)
                at[at == len(self.known)] = 0
                for p in np.flatnonzero(self.known[at] == own).tolist():
                    for key, k in self.places[int(own[p])]:
                        found[key].add((p, k))
        shares = {key: self._share(words, key, hits, least) for key, hits in found.items()}
        return [(self.items[key][0], share) for key, share in shares.items() if share >= least]

    def _share(self, words: list[bytes], key: int, hits: set[tuple[int, int]], least: float) -> float:
        """Greatest share of an item's windows that one occurrence holds; 0 if none can reach ``least``."""
        _, own, _, literal = self.items[key]
        starts, best = defaultdict(set), 0.0
        for p, k in hits:
            if k in literal:
                starts[p - k].add(k)
        order = sorted(starts)
        for start in order:
            near = order[bisect_left(order, start - len(own) + 1) : bisect_left(order, start + len(own))]
            if len(set().union(*(starts[s] for s in near))) >= max(least, best) * len(literal):
                near.sort(key=lambda s: abs(s - start))
                best = max(best, self._held(words, key, {s: starts[s] for s in near}))
            if best == 1:
                break
        return best

    def _held(self, words: list[bytes], key: int, starts: dict[int, set[int]]) -> float:
        """Share of an item's windows met with slot values that translate consistently.

        ``starts`` has the windows by the item's start in the document. The first start
        has the first say on values; the others are parts moved by words put in or left out.
        """
        _, own, size, literal = self.items[key]
        there, back, good = {}, {}, set()
        for start, found in starts.items():
            pairs = {j: (own[j].strip(_EDGES).lower(), words[start + j].strip(_EDGES).lower()) for j in sorted({k + j for k in found for j in range(size)})}
            for (a, b), _ in Counter(pairs.values()).most_common():
                if a not in there and b not in back:
                    there[a], back[b] = b, a
            fits = {j for j, (a, b) in pairs.items() if there.get(a) == b}
            good |= {k for k in found if fits.issuperset(range(k, k + size))}
        return len(good) / len(literal)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 5, least: float = 0.8, block_words: int = 500_000) -> DataFrame:
    """``(doc_id, row, item_id, share)``: documents and the benchmark items that they leak.

    ``share`` is the part of the item's template windows of ``window`` words that
    the document holds; ``row`` is a hash of the text. An item shorter than a
    window is one window. Items without words never match, nor do documents
    without words. ``docs`` is read once for every ``block_words`` words of the benchmark.
    """
    size = F.coalesce(F.size(F.split("text", " ")), F.lit(0)).cast("long")
    total = benchmark.agg(F.sum(size)).first()[0] or 0
    blocks = max(1, -(-total // block_words))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("row"), F.col("text").cast("binary"))
    out = None
    for block in range(blocks):
        part = benchmark.where("text is not null").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = Items([(r[0], r[1]) for r in part.select(F.col("item_id").cast("long"), "text").toLocalIterator()], window)

        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(k, *x) for k, text in enumerate(batch[2]) for x in items.leaks(text.as_py() or b"", least)]
                picked = pa.array([k for k, *_ in found], pa.int64())
                yield pa.record_batch([batch[0].take(picked), batch[1].take(picked), pa.array([i for _, i, _ in found], pa.int64()), pa.array([s for *_, s in found], pa.float64())], ["doc_id", "row", "item_id", "share"])

        leaks = rows.mapInArrow(run, "doc_id long, row long, item_id long, share double")
        out = leaks if out is None else out.unionByName(leaks)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item. Options are those of `benchmark_leaks`."""
    leaks = benchmark_leaks(docs, benchmark, **options).select(F.col("doc_id").alias("__doc"), F.col("row").alias("__row")).distinct()
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("__doc")) & (F.xxhash64("text") == F.col("__row"))
    return docs.join(leaks, same, "left_anti")
