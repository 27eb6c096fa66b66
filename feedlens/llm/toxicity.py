"""Toxicity scores from the nearest labelled examples.

Texts are vectors of all their words, weighted by TF-IDF and by how well a word
tells toxic examples from others, as toxic texts differ from others in few words
only. Beginnings of words that tell them apart are terms too, so that inflected
forms meet. A text's nearest examples by cosine are found exactly with a block-max
inverted index: examples lie in blocks of like texts, and every word keeps its
greatest weight in each block. Only blocks whose bound reaches the nearest
examples so far are scored in full. The neighbours vote with their similarity as
weight, and votes become probabilities by a monotone fit to votes on the examples
themselves, each without its own voice and without its own label in the weights.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from feedlens.llm.graph import stored
from feedlens.llm.workers import give_back as _give_back

#: Texts that are compared with the examples at once.
_BATCH = 64
#: Examples in a block of the index.
_BLOCK = 16
_BINS = 200
#: Letters of a word's beginning, and the least likelihood ratio by which a beginning must tell the labels apart to be a term.
_LETTERS, _LEAST_RATIO = 5, 10.0


def _spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that start at ``first``, one range after the other."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class BlockMaxIndex:
    """Vectors of unit length, searched by cosine.

    Vectors are given as entries ``(row, term, value)`` with values above 0. Terms in over a
    sixteenth of the vectors are kept as a dense matrix and summed for all vectors at once. The
    postings of the others are cut where a new block starts, and each piece has its greatest value.
    """

    def __init__(self, n: int, n_terms: int, rows: np.ndarray, terms: np.ndarray, values: np.ndarray):
        heaviest, greatest = np.full(n, n_terms), np.zeros(n, values.dtype)
        np.maximum.at(greatest, rows, values)
        order = np.flatnonzero(values == greatest[rows])
        heaviest[rows[order]] = terms[order]
        #: The vector at each place; vectors with the same heaviest term lie together.
        self.at = np.argsort(heaviest, kind="stable")
        self.n_blocks = -(-n // _BLOCK)
        place = np.empty(n, np.int32)
        place[self.at] = np.arange(n, dtype=np.int32)
        rows = place[rows]
        common = np.bincount(terms, minlength=n_terms) > n / 16
        self.column = np.where(common, np.cumsum(common) - 1, -1).astype(np.int32)
        inside = common[terms]
        self.dense = np.zeros((np.count_nonzero(common), self.n_blocks * _BLOCK), np.float32)
        self.dense[self.column[terms[inside]], rows[inside]] = values[inside]
        rows, terms, values = rows[~inside], terms[~inside], values[~inside]
        order = np.lexsort((rows, terms))
        self.values = values[order].astype(np.float32)
        del values
        rows, terms = rows[order], terms[order]
        del order
        self.rows = rows.astype(np.min_scalar_type(n))
        piece = terms.astype(np.int64) * self.n_blocks + rows // _BLOCK
        starts = np.flatnonzero(np.append(True, piece[1:] != piece[:-1])[: len(piece)])
        del piece
        self.blocks = (rows[starts] // _BLOCK).astype(self.rows.dtype)
        self.most = np.maximum.reduceat(self.values, starts) if len(starts) else self.values
        #: Where each piece's postings start, and each term's pieces.
        self.postings = np.append(starts, len(rows)).astype(np.int32)
        self.pieces = np.searchsorted(terms[starts], np.arange(n_terms + 1)).astype(np.int32)

    def search(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, without: list[int | None] | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ``k`` nearest vectors of each query that share a term with it, and their cosines; ties go to the earlier vector.

        Queries are terms and weights. ``without`` names a vector for each query that doesn't count.
        """
        if not len(self.at):
            return [(self.at, np.zeros(0))] * len(queries)
        table = np.zeros((len(queries), len(self.dense)), np.float32)
        for i, (terms, weights) in enumerate(queries):
            common = self.column[terms] >= 0
            table[i, self.column[terms[common]]] = weights[common]
        sums = table @ self.dense
        return [self._finish(sums[i], *query, k, without[i] if without else None) for i, query in enumerate(queries)]

    def _finish(self, sums: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int, without: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Add the rarer terms to the sums over common ones, in those blocks that can hold a neighbour."""
        rare = self.column[terms] < 0
        first = self.pieces[terms[rare]]
        sizes = self.pieces[terms[rare] + 1] - first
        pieces, weight = _spread(first, sizes), np.repeat(weights[rare], sizes)
        blocks = self.blocks[pieces]
        bounds = sums.reshape(-1, _BLOCK).max(1) + np.bincount(blocks, self.most[pieces] * weight, self.n_blocks)
        own = None if without is None else int(np.flatnonzero(self.at == without)[0])

        def score(chosen: np.ndarray) -> None:
            inside = chosen[blocks]
            start = self.postings[pieces[inside]]
            count = self.postings[pieces[inside] + 1] - start
            at = _spread(start, count)
            sums[:] += np.bincount(self.rows[at], self.values[at] * np.repeat(weight[inside], count), len(sums))
            if own is not None:
                sums[own] = 0

        least = lambda: np.partition(sums, -k)[-k] if len(sums) > k else 0
        best = np.zeros(self.n_blocks, bool)
        best[np.argsort(-bounds)[: max(2, k // 4)]] = True
        score(best)
        # Sums only grow, so the k-th greatest so far is a lower limit; the margin is for rounding.
        score(~best & (bounds >= least() - 1e-5))
        sums = sums[: len(self.at)].round(6)
        found = np.flatnonzero((sums >= least()) & (sums > 0))
        found = found[np.lexsort((self.at[found], -sums[found]))[:k]]
        return self.at[found], sums[found]


@dataclass
class Examples:
    """Labelled examples: the weight of each term (``idf``), also without one example of either label, and their index."""

    ids: np.ndarray
    toxic: np.ndarray
    weight: np.ndarray
    idf: np.ndarray
    idf_without: tuple[np.ndarray, np.ndarray]
    index: BlockMaxIndex
    words: pa.Array

    @cached_property
    def vocabulary(self) -> dict[str, int]:
        """The number of each word; made where it is first used, as it takes many times the room of ``words``."""
        return {word.as_py(): k for k, word in enumerate(self.words)}

    def vote(self, near: np.ndarray, cosines: np.ndarray, prior: float) -> float:
        """Share of toxic neighbours, weighted by squared cosine; ``prior`` has the voice of a tenth of a neighbour."""
        voices = cosines**2 * self.weight[near]
        return float((voices @ self.toxic[near] + 0.1 * prior) / (voices.sum() + 0.1))


def _counted(examples: DataFrame) -> pa.Table:
    """``(doc_id, toxic, words, counts)``: how often each example has each of its words in lower case, by ``doc_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter((text.as_py() or "").lower().split()) for text in batch[2]]
            yield pa.record_batch([batch[0], batch[1], pa.array([list(c) for c in found], pa.list_(pa.string())), pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))], ["doc_id", "toxic", "words", "counts"])

    ordered = examples.select("doc_id", "toxic", "text").orderBy("doc_id")
    return ordered.mapInArrow(run, "doc_id long, toxic int, words array<string>, counts array<int>").toArrow()


def _telling(clean: np.ndarray, toxic: np.ndarray, n0: int, n1: int) -> np.ndarray:
    """Likelihood ratio of each term: how far its shares of clean and toxic examples are from equal. 0 without examples of both."""
    if n0 <= 0 or n1 <= 0:
        return np.zeros(len(clean))
    rate = (clean + toxic) / (n0 + n1)
    part = lambda seen, expected: seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))
    return np.maximum(0, 2 * sum(part(x, n * rate) + part(n - x, n * (1 - rate)) for x, n in ((clean, n0), (toxic, n1))))


def _beginnings(words: pa.Array, rows: np.ndarray, columns: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All beginnings of words that are longer, and the entries ``(row, beginning, count)``."""
    coded = pc.utf8_slice_codeunits(words, 0, _LETTERS).dictionary_encode()
    longer = pc.greater(pc.utf8_length(words), _LETTERS).to_numpy(zero_copy_only=False)[columns]
    width = max(1, len(coded.dictionary))
    keys = rows[longer].astype(np.int64) * width + coded.indices.to_numpy()[columns[longer]]
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[longer][order]
    del order, longer
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    keys, counts = keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts
    return coded.dictionary, (keys // width).astype(np.int32), (keys % width).astype(np.int32), counts


def _entries(held: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Row, word number and count of each word in each example, and the words."""
    coded = pc.list_flatten(held["words"]).dictionary_encode().combine_chunks()
    rows = np.repeat(np.arange(len(held), dtype=np.int32), pc.list_value_length(held["words"]).to_numpy())
    return rows, coded.indices.to_numpy(), np.array(pc.list_flatten(held["counts"])), coded.dictionary


def _index(held: pa.Table, totals: dict[int, int]) -> tuple[dict[str, int], Examples]:
    """Numbers of the beginnings that tell labels apart, and the examples with their index.

    ``totals``: documents by label that the examples stand for.
    """
    toxic = held["toxic"].to_numpy().astype(np.int64)
    sizes = np.bincount(toxic, minlength=2)
    weight = np.array([totals.get(t, 0) / max(1, sizes[t]) for t in (0, 1)])[toxic]

    def weights(rows: np.ndarray, columns: np.ndarray, n: int, least: float) -> list[np.ndarray]:
        """Weight of each term: from all examples, and without one clean or one toxic example that has it."""
        clean, bad = (np.bincount(columns[toxic[rows] == t], minlength=n) for t in (0, 1))
        plain = np.log((weight.sum() + 1) / (np.bincount(columns, weight[rows], n) + 1)) + 1
        ratios = (
            _telling(clean, bad, *sizes),
            _telling(np.maximum(clean - 1, 0), bad, sizes[0] - 1, sizes[1]),
            _telling(clean, np.maximum(bad - 1, 0), sizes[0], sizes[1] - 1),
        )
        return [np.where(r >= least, plain * (1 + r), 0) for r in ratios]

    # Entries are many, so they are kept small and let go as soon as they are used.
    ids, rows, columns, counts, words = np.array(held["doc_id"]), *_entries(held)
    del held
    n = len(words)
    starts, start_rows, start_columns, start_counts = _beginnings(words, rows, columns, counts)
    by_start = weights(start_rows, start_columns, len(starts), _LEAST_RATIO)
    telling = by_start[0] > 0
    number, used = (np.cumsum(telling) - 1 + n).astype(np.int32), telling[start_columns]
    idf, *without = (np.append(w, b[telling]) for w, b in zip(weights(rows, columns, n, 0), by_start, strict=True))
    rows, counts = np.append(rows, start_rows[used]), np.append(counts, start_counts[used])
    columns = np.append(columns, number[start_columns[used]])
    del start_rows, start_columns, start_counts, used
    values = np.log(counts)
    del counts
    values += 1
    values *= idf[columns]
    values /= np.sqrt(np.bincount(rows, values**2, len(toxic)))[rows]
    index = BlockMaxIndex(len(toxic), len(idf), rows, columns, values)
    del rows, columns, values
    idf, *without = (w.astype(np.float32) for w in (idf, *without))
    examples = Examples(ids, toxic.astype(np.float64), weight / max(weight, default=1), idf, tuple(without), index, words)
    named = dict(zip(starts.filter(pa.array(telling)).to_pylist(), number[telling].tolist(), strict=True))
    return named, examples


def _calibration(votes: list[tuple[int, float, float]]) -> np.ndarray:
    """For each bin of votes the toxic share of the examples in it, made to rise (pool adjacent violators)."""
    pools: list[list[float]] = []
    for k, weight, toxic in sorted(votes):
        pools.append([toxic, weight, k])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            toxic, weight, k = pools.pop()
            pools[-1] = [pools[-1][0] + toxic, pools[-1][1] + weight, k]
    if not pools:
        return np.zeros(_BINS + 1)
    shares = [p[0] / p[1] for p in pools]
    return np.array([shares[min(np.searchsorted([p[2] for p in pools], k), len(pools) - 1)] for k in range(_BINS + 1)])


def _scored(own: DataFrame, labels: DataFrame, along: list[str], max_examples: int, neighbours: int) -> DataFrame:
    """The columns ``along`` of every row of ``own`` (``doc_id``, ``text``, then any others), with its ``score`` and ``evidence``."""
    given = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long")).agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
    given = stored(given.withColumn("h", F.xxhash64("doc_id")), "toxicity")
    totals = {r.toxic: r["count"] for r in given.groupBy("toxic").count().collect()}
    half = [given.where(F.col("toxic") == t).orderBy("h", "doc_id").limit(max_examples // 2) for t in (0, 1)]
    picked = stored(half[0].unionByName(half[1]).drop("h"), "toxicity")
    examples = stored(own.join(picked, "doc_id").dropDuplicates(["doc_id"]).repartition(32, "doc_id"), "toxicity")

    beginnings, index = _index(_counted(examples), totals)
    prior = float(index.weight @ index.toxic / (index.weight.sum() or 1))
    new = float(np.log(sum(totals.values()) + 1) + 1)
    # One copy for both passes, which every worker reads once; its size is bounded by the examples.
    shared = own.sparkSession.sparkContext.broadcast((beginnings, index))
    toxic, weights_of = index.toxic.astype(int).tolist(), index.weight.tolist()
    del beginnings, index

    def vector(text: str, example: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Words that examples have, with their weights in the whole text; words that none has count for the length.

        An ``example`` is weighed as if its label weren't known.
        """
        beginnings, index = shared.value
        vocabulary, found, starts = index.vocabulary, Counter(text.lower().split()), Counter()
        for word, count in found.items():
            if len(word) > _LETTERS and word[:_LETTERS] in beginnings:
                starts[beginnings[word[:_LETTERS]]] += count
        numbers = np.array([vocabulary.get(t, -1) for t in found] + list(starts), np.int64)
        weights = 1 + np.log(np.array([*found.values(), *starts.values()], np.float64))
        known, numbers = numbers >= 0, numbers[numbers >= 0]
        idf = index.idf[numbers] if example is None else index.idf_without[int(index.toxic[example])][numbers]
        length = np.sqrt(((weights[known] * idf) ** 2).sum() + ((weights[~known] * new) ** 2).sum())
        # The index holds the other factor of each product with the full weight.
        return numbers, weights[known] * idf * (idf / index.idf[numbers]) / length

    def voted(rows: DataFrame, along: list[str], apart: bool) -> DataFrame:
        """Votes on texts, null without a neighbour and -1 without words; ``apart``: the texts are examples, which have no voice on themselves."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _give_back()
            index = shared.value[1]
            place = {int(d): k for k, d in enumerate(index.ids)} if apart else {}
            for batch in batches:
                out = []
                for start in range(0, len(batch[0]), _BATCH):
                    part = batch.slice(start, _BATCH)
                    texts, own = [text.as_py() or "" for text in part[1]], [place.get(d) for d in part[0].to_pylist()]
                    found = index.index.search([vector(*pair) for pair in zip(texts, own, strict=True)], neighbours, own)
                    for text, (near, close) in zip(texts, found, strict=True):
                        vote = index.vote(near, close, prior) if len(near) else None if text.strip() else -1.0
                        out.append((vote, index.ids[near[index.toxic[near] > 0]][:3].tolist()))
                yield pa.record_batch([*map(batch.column, along), pa.array([v for v, _ in out], pa.float64()), pa.array([e for _, e in out], pa.list_(pa.int64()))], [*along, "vote", "evidence"])

        return rows.mapInArrow(run, StructType([rows.schema[c] for c in along]).add("vote", "double").add("evidence", ArrayType(LongType())))

    tried = voted(examples.select("doc_id", "text"), ["doc_id"], True).join(picked, "doc_id").where("vote >= 0")
    by_bin = tried.groupBy(F.round(F.col("vote") * _BINS).cast("int").alias("bin"), "toxic").count().collect()
    weigh = dict(zip(toxic, weights_of, strict=True))
    bins = {k: [0.0, 0.0] for k in {r.bin for r in by_bin}}
    for r in by_bin:
        bins[r.bin][r.toxic] += r["count"] * weigh[r.toxic]
    curve = _calibration([(k, clean + toxic, toxic) for k, (clean, toxic) in bins.items()])
    score = F.element_at(F.array(*(F.lit(float(x)) for x in curve)), F.round(F.col("vote") * _BINS).cast("int") + 1)
    score = F.when(F.col("vote").isNull(), prior).when(F.col("vote") < 0, 0.0).otherwise(score)
    return voted(own, along, False).select(*along, score.alias("score"), "evidence")


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, neighbours: int = 15) -> DataFrame:
    """``(doc_id, score, evidence)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) gives the examples: of each label
    at most half of ``max_examples`` documents, picked by a hash of their id. If
    a document has several labels, toxic wins; null labels count for nothing.
    ``score`` is the probability of toxic, from 0 to 1; ``evidence`` lists the
    toxic examples that spoke for it, nearest first. Texts without words score 0,
    others that share no word with an example get the toxic share, as all do
    without examples of both labels.
    """
    return _scored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), labels, ["doc_id"], max_examples, neighbours)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_examples: int = 10_000, neighbours: int = 15) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``. Other arguments are those of `toxicity_scores`.

    Rows go through the scoring whole, so that texts are neither shuffled nor held for a join with their scores.
    """
    others = docs.drop("text").columns
    rest = F.struct(*(docs[f"`{c}`"] for c in others)).alias("rest")
    scored = _scored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", rest), labels, ["text", "rest"], max_examples, neighbours)
    return scored.where(F.col("score") < threshold).select(*(F.col("rest")[c].alias(c) if c in others else F.col("text").alias(c) for c in docs.columns))
