"""Source mixing, benchmark leaks and token-id files on small made-up tables."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm import decontaminate, mixing, tokens
from feedlens.llm.jobs import tokenizer_json


def _targets(sizes, weights, most):
    """Shares by weight, capped at ``most`` times the size, the excess shared again."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    total, full = sum(sizes.values()), {s for s in sizes if not sizes[s]}
    while True:
        left = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in sizes if s not in full)
        out = {s: most * sizes[s] if s in full else left * weight[s] / free for s in sizes}
        if not (above := {s for s in sizes if out[s] > most * sizes[s]}):
            return out
        full |= above


def test_mix_comes_near_the_targets(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice(["b", "a", "Z", None, "é", "big", "big", "big"]), "w " * rng.choice((0, 1, 5, 40, 300))) for k in range(3000)]
    rows += [(9000, "tiny", "one two three"), (9001, "empty", ""), (9002, "a", None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, size int").repartition(6)
    found = mixing.mix_counts(docs).collect()
    assert len(found) == len(rows)
    source = {r[0]: r[1] for r in rows}
    sizes, taken = {}, {}
    for r in found:
        sizes[source[r.doc_id]] = sizes.get(source[r.doc_id], 0) + r["size"]
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        assert r.taken <= 3 * r["size"] and (not r["size"] or r.taken % r["size"] == 0)
    wanted = _targets(sizes, (5, 2, 1), 3)
    for r in found:
        assert r.target == pytest.approx(wanted[source[r.doc_id]])
        assert r.source_size == sizes[source[r.doc_id]]
    for s, target in wanted.items():
        assert abs(taken[s] - target) <= max(5, 0.01 * target), s
    assert sorted(map(tuple, mixing.mix_counts(docs.repartition(2)).collect())) == sorted(map(tuple, found))
    kept = mixing.mix_documents(docs)
    assert kept.columns == docs.columns
    assert kept.where("source = 'big'").selectExpr("sum(size(split(trim(text), ' ')))").first()[0] == pytest.approx(taken["big"], rel=0.05)
    assert mixing.mix_counts(docs.limit(0)).count() == 0


def test_equal_rows_that_fit_only_alone(spark):
    rows = [(1, "a", "w " * 10), (1, "a", "w " * 10), (2, "b", "w " * 30)]
    found = mixing.mix_counts(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert sorted((r.doc_id, r.taken) for r in found) == [(1, 10), (1, 10), (2, 0)]


def test_mix_takes_few_jobs_and_does_not_depend_on_how_many_hashes_are_seen_at_once(spark, monkeypatch):
    rng, steps, stored = random.Random(3), [], mixing.stored
    monkeypatch.setattr(mixing, "stored", lambda df, name: steps.append(name) or stored(df, name))
    rows = [(k, "ab"[k % 7 == 0], "w " * rng.choice((3, 11, 40, 300, 900))) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = sorted(map(tuple, mixing.mix_counts(docs, tolerance=0.0).collect()))
    assert len(steps) <= 6
    monkeypatch.setattr(mixing, "_AHEAD", 2)
    assert sorted(map(tuple, mixing.mix_counts(docs, tolerance=0.0).collect())) == found


def test_room_is_filled_by_hash():
    end = 1 << 36
    assert mixing.fill([], 0, 99, 10, 0.0, [(1, 4, 4), (2, 8, 8), (3, 5, 5), (4, 2, 2)], False)[0] == [(0, 2, 99), (2, 4, 6), (4, end, 1)]
    # Two documents of one hash fit alone but not together.
    assert mixing.fill([], 0, 99, 10, 0.0, [(1, 6, 12), (2, 10, 10)], False)[0] == [(0, 1, 99), (1, 1, 10), (2, end, 10)]
    assert mixing.fill([(0, 1, 9)], 5, 7, 7, 0.0, [(6, 3, 3)], True) == ([(0, 1, 9)], 5, 7, 7, 4, True)


ITEM = "A train leaves Paris at 9 with 120 people and travels 300 km to reach Lyon before noon while another waits near Dijon"


@pytest.mark.parametrize(
    ("text", "leaks"),
    [
        (ITEM, True),
        (f"some words first {ITEM} and some after", True),
        (ITEM.replace("120", "75").replace("Paris", "Rome").replace("300 km", "80 mi"), True),
        ("A train leaves Paris and then nothing of the kind happens in this text about trains", False),
        (ITEM[: len(ITEM) // 2], False),
        ("", False),
        (None, False),
    ],
)
def test_leaks_of_copies_and_changed_parameters(spark, text, leaks):
    docs = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(7, ITEM), (8, None), (9, ""), (10, "two words")], "item_id long, text string")
    assert decontaminate.drop_leaks(docs, bench).count() == (not leaks)
    found = decontaminate.benchmark_leaks(docs, bench, block_words=10).collect()
    assert [r.item_id for r in found] == [7] * leaks


def test_inconsistent_slots_do_not_leak():
    items = decontaminate.Items([(1, "add 5 to 7 then take 5 from 9 and give 5 to 7 again")], 5)
    assert items.leaks(b"add 6 to 8 then take 6 from 1 and give 6 to 8 again", 0.8) == [(1, 1.0)]
    assert items.leaks(b"add 6 to 8 then take 3 from 1 and give 4 to 2 again", 0.8) == []


def test_exact_copy_among_variants_leaks():
    text = "a farmer sells {} eggs and {} hens at the market then walks home along the river"
    items = decontaminate.Items([(1, text.format(5, 3))], 5)
    page = " . ".join(text.format(*x) for x in [(5, 3), (6, 1), (6, 2), (7, 9), (8, 9)])
    assert items.leaks(page.encode(), 0.8) == [(1, 1.0)]
    mixed = "a farmer sells 5 eggs and 3 hens at the big market then walks home along the river"
    assert items.leaks(mixed.encode(), 0.6) == [(1, pytest.approx(9 / 13))]


def test_names_that_begin_sentences_may_change():
    text = "Tom has 5 apples. Tom buys 3 more apples at the market. How many apples does Tom have now?"
    items = decontaminate.Items([(1, text)], 5)
    assert items.leaks(text.replace("Tom", "Ann").encode(), 0.8) == [(1, 1.0)]


@pytest.mark.parametrize("high", [1, 2, 200, 50_000, (1 << 32) - 1])
@pytest.mark.parametrize("n", [1, 63, 64, 65, 5000])
def test_packed_blocks_round_trip(high, n):
    ids = np.random.default_rng(n).integers(0, high, n, dtype=np.uint32, endpoint=True)
    ids[n // 2] = 4_000_000_000
    assert (tokens.unpack(tokens.pack(ids)) == ids).all()


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    definition = tokenizer_json()
    whole = Tokenizer.from_str(definition)
    texts = ["", None, " ", "a  b\n\n c ", "Don't stop, it's 12%  ", "<|endoftext|> x", "é　漢字   z", "word " * 30_000, "same", "same", "\x1c a \x85 b"]
    docs = spark.createDataFrame([(20 - k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    manifest = tokens.write_tokens(docs, definition)
    found, at = {r.doc_id: r for r in tokens.read_tokens(manifest).collect()}, 0
    crcs = {r.doc_id: r.ids_crc32 for r in tokens.token_digests(manifest).collect()}
    for doc_id in sorted(found):
        ids = [*whole.encode(texts[20 - doc_id] or "", add_special_tokens=False).ids, 0]
        assert (found[doc_id].start, found[doc_id].n_tokens, found[doc_id].ids) == (at, len(ids), ids)
        assert crcs[doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    assert len(found) == len(texts)
    assert tokens.token_digests(tokens.write_tokens(docs.limit(0), definition)).count() == 0


def test_texts_encoded_together_equal_texts_encoded_alone(monkeypatch):
    from tokenizers import Tokenizer

    definition = tokenizer_json()
    whole = Tokenizer.from_str(definition)
    texts = ["the cat's 12 hats", None, "the\u2003", "the hats of 12 cats", " the", "<|endoftext|> hats", "", "the a\nb the", "x1y2 the"]
    encode = tokens.Encoder(definition, limit=3)
    found = encode(pa.array(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [whole.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert encode(pa.array([], pa.string())) == []
    monkeypatch.setattr(tokens, "_TOGETHER", 20)
    batch = pa.record_batch([list(range(len(texts))), texts], ["doc_id", "text"])
    parts = list(tokens._cut(batch))
    assert len(parts) > 2 and pa.Table.from_batches(parts).to_pylist() == batch.to_pylist()
