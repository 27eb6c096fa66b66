"""Fingerprints, near-copy groups and repeated passages against brute force, on made-up words."""

import random
from itertools import combinations

import pytest
import xxhash

from feedlens.llm import graph, repeats, simhash
from feedlens.llm.graph import component_roots, forest

ODD = [None, "", " \t\n", "one", "one two", "ONE two", "É é x", "a " * 400]


def _texts(seed, n, words=90):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz") + str(rng.randrange(40))
    passages = [[word() for _ in range(rng.choice((12, 49, 50, 51, 70)))] for _ in range(5)]
    texts = []
    for _ in range(n):
        text = [word() for _ in range(rng.randrange(words))]
        for p in rng.sample(passages, rng.randrange(4)):
            cut = rng.randrange(3)
            text[rng.randrange(len(text) + 1) : 0] = p[cut:]
        texts.append(rng.choice((" ", "\n", " \t")).join(text))
    for t in texts[: n // 3]:  # near copies
        w = t.split()
        if w:
            w[rng.randrange(len(w))] = "Changed"
        texts.append(" ".join(w))
    return [*texts, *texts[:3], *ODD, *ODD[:3]]


def _simhash(text, size=3):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = low.encode().split()
    grams = [b" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_equal_brute_force(spark, seed):
    rows = list(enumerate(_texts(seed, 60)))
    prints = {i: _simhash(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if bin(prints[a] ^ prints[b]).count("1") <= 3]
    roots = forest(links)
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, fp int").repartition(5)
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", roots.get(i, i)) for i in prints}
    assert len(found) == len(rows)


def test_near_duplicates_of_an_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_component_roots_of_chains_and_stars(spark):
    rng = random.Random(3)
    chain = list(range(200))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((1000, k) for k in range(1001, 1400)), (5, 5), (3000, 2000)]
    found = component_roots(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    assert {r.node: r.root for r in found} == forest(links)


def _brute(docs, length):
    grams = {}
    for i, text in docs:
        w = (text or "").encode().split()
        for k in range(len(w) - length + 1):
            key = tuple(w[k : k + length])
            grams[key] = min(i, grams.get(key, i))
    out = {}
    for i, text in docs:
        w = (text or "").encode().split()
        gone = {j for k in range(len(w) - length + 1) if grams[tuple(w[k : k + length])] < i for j in range(k, k + length)}
        out[i] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    return out


@pytest.mark.parametrize(("seed", "length", "held"), [(1, 50, 2_000_000), (2, 50, 5), (3, 20, 1)])
def test_repeated_passages_equal_brute_force(spark, seed, length, held):
    rows = list(enumerate(_texts(seed, 50)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string").repartition(4)
    found = repeats.drop_repeats(docs, length=length, held=held).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == _brute(rows, length)


def test_repeated_passages_with_repeated_and_missing_ids(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text + " end")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in repeats.drop_repeats(docs).collect()) == [(0, 0), (1, 0), (1, 0), (2, 60)]
    assert repeats.drop_repeats(docs.limit(0)).count() == 0


def test_no_stage_of_the_near_copy_search_has_two_python_steps(spark, monkeypatch):
    plans, stored = [], graph.stored
    monkeypatch.setattr(graph, "stored", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df, name))
    docs = spark.createDataFrame([(k, f"one two three four {k % 2}") for k in range(6)], "doc_id long, text string")
    assert {r.component_id for r in simhash.near_duplicates(docs).collect()} <= {0, 1}
    assert plans and max(plan.count("MapInArrow") for plan in plans) == 1
