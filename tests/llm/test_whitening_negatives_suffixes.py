"""Whitening, hard negatives and repeated strings against brute force on small made-up tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import negatives, suffixes, whitening


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("x", F.lit(1)).repartition(4)


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_leading_eigenpairs(size):
    rng = np.random.default_rng(size)
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    for spectrum in (np.sort(rng.random(size))[::-1], np.array([5.0] * min(3, size) + [1.0] * (size - min(3, size))), np.zeros(size)):
        matrix = turn @ np.diag(spectrum) @ turn.T * 1e9
        values, found = whitening.leading_eigenpairs((matrix + matrix.T) / 2, 4)
        assert np.allclose(values, spectrum[:4] * 1e9, rtol=1e-12, atol=1e-3)
        assert np.allclose(found.T @ found, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ found, found * values, atol=1e-3)


def test_whitened_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 2).astype(np.float32)
    x[50:90] = x[7]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(x)]
    rows += [(900, None, 0), (901, [None] * 6, 0), (902, [float("inf")] * 6, 0), (903, [], 0), (904, [1.0, 2.0], 0), (904, [1.0, 2.0], 0)]
    found = {r.vec_id: r for r in whitening.whiten(_vectors(spark, rows)).collect()}
    assert set(found) == {*range(300), 904}
    assert found[904].whitened == [] and (found[904].n, found[904].deviation) == (1, 0)
    scaled = np.floor(256 * x.astype(np.float64)).astype(np.int64)
    fit = np.unique(scaled, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (scaled - fit.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[k].whitened for k in range(300)])
    assert np.allclose(np.abs(got), np.abs(white), atol=1e-8)
    assert np.allclose(found[0].explained, values[::-1][:4] / values.sum()) and found[0].identity_error < 1e-8
    assert [found[k].deviation for k in range(300)] == ((len(fit) * scaled - fit.sum(0)) ** 2).sum(1).tolist()
    assert whitening.whiten(_vectors(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize(("size", "block"), [(3, 40), (64, 100), (70, 16_384)])
def test_hard_negatives_equal_brute_force(spark, size, block):
    rng = np.random.default_rng(size)
    centres = rng.standard_normal((4, size))
    x = (centres[rng.integers(0, 4, 400)] + 0.8 * rng.standard_normal((400, size))).astype(np.float32)
    x[100:140] = x[50]  # ties
    labels = rng.integers(0, 3, 400)
    rows = [(k, v.tolist(), int(y)) for k, (v, y) in enumerate(zip(x, labels, strict=True))]
    rows += [(1000, None, 1), (1050, [float("nan")] * size, 1), (1100, x[0].tolist(), None), (None, x[0].tolist(), 1), (1150, [], 1), (1200, [1.0], 1)]
    found = negatives.hard_negatives(_vectors(spark, rows), block=block).collect()
    scaled = np.floor(256 * x.astype(np.float64)).astype(np.int64)
    expected = []
    for a in range(0, 400, 50):
        scores = scaled @ scaled[a]
        order = np.lexsort((np.arange(400), -scores)).tolist()
        for p in [k for k in order if k != a and labels[k] == labels[a]][:5]:
            hits = [k for k in order if labels[k] != labels[a] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]][:3]
            expected += [(a, p, rank + 1, k, int(scores[p]), int(scores[k])) for rank, k in enumerate(hits)]
    assert sorted(tuple(r) for r in found) == sorted(expected) and expected
    assert negatives.hard_negatives(_vectors(spark, rows).limit(0)).count() == 0


def test_intervals_hold_every_score():
    rng = np.random.default_rng(1)
    for size in (1, 5, 64, 130):
        x = rng.integers(-900, 900, (200, size))
        low, high = negatives.intervals(x[:50], *negatives.encode(x))
        assert ((low <= x[:50] @ x.T) & (x[:50] @ x.T <= high)).all()


def _kept(texts, length):
    """Each text less the strings of ``length`` bytes that start anywhere else too, with the number of removed runs."""
    times = {}
    for t in texts:
        for k in range(len(t) - length + 1):
            times[t[k : k + length]] = times.get(t[k : k + length], 0) + 1
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if times[t[k : k + length]] > 1:
                gone[k : k + length] = True
        out.append((len(t), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])))
    return out


@pytest.mark.parametrize(("length", "held"), [(40, 1 << 22), (16, 1 << 22), (40, 300), (400, 1 << 22)])
def test_repeated_strings_equal_brute_force(spark, length, held):
    rng = random.Random(length + held)
    words = ["ab", "c", "é", "dd", " ", "\0", "xyz"]
    passage = lambda n: "".join(rng.choice(words) for _ in range(n))
    common = [passage(length) for _ in range(6)]
    texts = [passage(rng.randrange(60)) + rng.choice(common)[rng.randrange(9) :] + passage(rng.randrange(40)) + rng.choice(common)[: rng.randrange(2, length)] for _ in range(80)]
    near = [common[0][:k] + "!" + common[0][k:] + common[1] for k in range(0, length, 3)]
    texts += [*near, "", None, "a" * 3 * length, "a" * length, "b" * (length + 1), "xy" * length, texts[3], texts[3], passage(5000)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + [(None, texts[4])], "doc_id long, text string").withColumns({"row": F.lit("r"), "n": F.lit(0)})
    found = suffixes.drop_repeats(docs.repartition(5), length, room=2000, held=held).collect()
    expected = _kept([(t or "").encode() for t in [*texts, texts[4]]], length)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in found}
    assert len(found) == len(texts) + 1
    assert [got[k] for k in [*range(len(texts)), None]] == expected
    assert suffixes.drop_repeats(docs.limit(0), length).count() == 0
