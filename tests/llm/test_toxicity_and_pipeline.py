"""Toxicity scores on held-out made-up texts, exact neighbours, and the corpus pipeline."""

import os
import random
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedlens.llm import jobs, toxicity

# Invented stand-ins for insults.
BAD = ["grobnik", "snarfle", "blortish"]


def _table(spark, n=900, seed=3):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        words = [rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("xyz") * 2 for _ in range(rng.randrange(1, 80))]
        toxic = k % 5 == 0
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words) + 1), rng.choice(BAD) + rng.choice(["", "s", "ed"]))
        rows.append((k, " ".join(words), int(toxic), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, vote string").repartition(4)


def test_scores_tell_held_out_texts_apart(spark):
    table = _table(spark)
    odd = spark.createDataFrame([(5000, None), (5001, ""), (5002, "grobnik " * 20_000)], "doc_id long, text string")
    docs = table.select("doc_id", "text", "vote").unionByName(odd, allowMissingColumns=True)
    labels = table.where("doc_id < 600").select("doc_id", "toxic")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels.unionByName(labels.limit(9))).collect()}
    assert len(found) == 903
    held = [k for k in range(600, 900)]
    assert sum((found[k].score >= 0.3) == (k % 5 == 0) for k in held) >= 295
    assert found[5000].score == found[5001].score < 0.1 < 0.5 < found[5002].score
    assert all(0 <= r.score <= 1 and all(e % 5 == 0 for e in r.evidence) for r in found.values())
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert 700 < kept.count() < 740


def test_texts_are_not_shuffled_to_drop_toxic_ones(spark, workdir):
    table = _table(spark, 60)
    table.write.parquet(f"{workdir}/docs")
    docs = spark.read.parquet(f"{workdir}/docs")
    kept = toxicity.drop_toxic(docs, table.select("doc_id", "toxic"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, table.select("doc_id", "toxic")).collect()}
    assert sorted(kept.collect()) == sorted(r for r in docs.collect() if scores[r.doc_id] < 0.3)


def test_few_examples_of_a_word_are_enough(spark):
    rng = random.Random(4)
    filler = lambda: [rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("xyz") * 2 for _ in range(12)]
    rows = [(k, " ".join(filler() + [BAD[k // 10 % 3]] * (k % 10 == 0)), int(k % 10 == 0)) for k in range(180)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, docs.where("doc_id < 120").select("doc_id", "toxic")).collect()}
    assert min(found[k] for k in range(120, 180, 10)) > max(0.3, *(found[k] for k in range(121, 130)))


def test_scores_without_labels_or_documents(spark):
    table = _table(spark, 20)
    none = table.where("doc_id < 0").select("doc_id", "toxic")
    assert {r.score for r in toxicity.toxicity_scores(table, none).collect()} == {0.0}
    assert toxicity.toxicity_scores(table.limit(0), table).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_nearest_examples_equal_brute_force(seed):
    rng, n, width = np.random.default_rng(seed), 700, 60
    dense = rng.integers(0, 4, (n, width)) * (rng.random((n, width)) < np.where(np.arange(width) < 6, 0.3, 0.04))
    dense[:, 0] += dense.sum(1) == 0
    unit = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    rows, columns = np.nonzero(dense)
    index = toxicity.BlockMaxIndex(n, width, rows, columns, unit[rows, columns])
    queries = [(np.flatnonzero(query), query[query > 0]) for query in unit[:60]]
    for without in (None, list(range(60))):
        for k, (near, cosines) in enumerate(index.search(queries, 15, without)):
            every = (unit @ unit[k]).round(6)
            if without:
                every[k] = 0
            best = np.lexsort((np.arange(n), -every))[:15]
            best = best[every[best] > 0]
            assert np.allclose(cosines, every[best], atol=2e-6)
            assert set(near[cosines > cosines[-1] + 1e-5]) <= set(best)


def test_only_blocks_that_can_hold_a_neighbour_are_scored(monkeypatch):
    # Forty groups of texts, each with words of its own.
    n, width = 1600, 400
    group = np.repeat(np.arange(40), 40)
    rows = np.repeat(np.arange(n), 5)
    columns = np.repeat(group * 10, 5) + np.tile([0, 1, 2, 3, 4], n)
    index = toxicity.BlockMaxIndex(n, width, rows, columns, np.full(len(rows), 5**-0.5))
    reached = []
    monkeypatch.setattr(toxicity, "_spread", lambda first, sizes, spread=toxicity._spread: reached.append(int(sizes.sum())) or spread(first, sizes))
    near, cosines = index.search([(np.array([0, 1, 2, 10]), np.array([0.7, 0.5, 0.5, 0.1]))], 5)[0]
    assert near.tolist() == [0, 1, 2, 3, 4] and len(set(cosines)) == 1
    pieces, *postings = reached
    assert sum(postings) < 40 * 4


def test_registered_scores_never_learn_from_held_out_labels(spark, workdir):
    table = _table(spark, 400)
    turned = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    found = []
    for name, toxic in (("given", F.col("toxic")), ("turned", turned)):
        table.select("doc_id", "text").write.parquet(f"{workdir}/{name}/documents.parquet")
        table.select("doc_id", toxic.alias("toxic")).write.parquet(f"{workdir}/{name}/labels.parquet")
        found.append(sorted(jobs.document_toxicity(spark, f"{workdir}/{name}").collect()))
    assert found[0] == found[1] and len(found[0]) == 400
    assert all(r.predicted == (r.score >= 0.3) for r in found[0]) and {r.held_out for r in found[0]} == {True, False}


def test_pipeline_applies_every_stage(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        assert stage(spark, docs.limit(0), sf0001).count() == 0, name
    result = corpus_pipeline.run(spark, sf0001)
    assert 0 < result.count() and result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_index_of_examples_is_built_in_little_memory():
    examples, each = 400, 1000
    words = [[f"word{(row * 37 + k) % 5000}" for k in range(each)] for row in range(examples)]
    counts = pa.array([[1] * each] * examples, pa.list_(pa.int32()))
    held = pa.table({"doc_id": range(examples), "toxic": [row % 2 for row in range(examples)], "words": words, "counts": counts})
    tracemalloc.start()
    _, index = toxicity._index(held, {0: 200, 1: 200})
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(index.vocabulary) == 5000 and index.vocabulary["word0"] == 0
    assert peak < 72 * examples * each


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_freed_memory_goes_back_to_the_system():
    held = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")
    # Every hundredth piece stays, so that the freed ones lie between others.
    pieces = [bytes(2000) for _ in range(100_000)]
    pieces = pieces[::100]
    before = held()
    toxicity._give_back()
    assert before - held() > 100e6 and len(pieces) == 1000
