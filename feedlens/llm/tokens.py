"""Token-id files: tokenised documents in compressed binary shards, and their reader.

A shard holds the ids of whole documents one after another, cut into blocks of
``BLOCK`` ids. A block subtracts its minimum (frame of reference) and packs the
differences at the width that costs least among those of a few percentiles;
ids that need more bits keep their low bits in place and the rest goes to the
block's exception list. The footer lists the block starts and the documents, so
a reader can begin anywhere.

Layout, little-endian: blocks; ``<u8`` block starts; ``<i8`` doc ids; ``<u4`` ids
per document; trailer ``blocks, documents, ids, footer start, magic`` as ``<u8``.
A block: ``<u4`` ids, minimum, width, exceptions; packed words ``<u8``; exception
places ``<u4`` and values ``<u4``.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.graph import stored
from feedlens.llm.workers import give_back
from feedlens.sources.storage import run_dir

BLOCK = 1 << 16
_MAGIC = int.from_bytes(b"TOKPFOR1", "little")
_PERCENTILES = (80, 90, 95, 98, 100)
#: Bytes of texts whose words are encoded together.
_TOGETHER = 1 << 24
#: How byte-level BPE cuts a text into pieces before it merges bytes.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+").findall
#: Its names of bytes: printable ones stand for themselves, the others follow from U+0100 on.
_BYTES = {b: 256 + k for k, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255))}


class _Known(dict):
    """Ids as bytes of strings seen before; others are encoded when asked for.

    Once ``limit`` strings are known they are set aside, and only those asked for again come back.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int):
        self._encode, self._limit, self._aside = encode, limit, {}

    def __missing__(self, text: str) -> bytes:
        ids = self._aside.get(text) or self._encode(text)
        if len(self) >= self._limit:
            self._aside = dict(self)
            self.clear()
        self[text] = ids
        return ids


class Encoder:
    """Texts to their token ids as ``<u4`` bytes, without special tokens added.

    Byte-level BPE never merges across single spaces between words, nor across the
    pieces of a word. So the different words of many texts are cut into pieces at
    once, and only pieces are encoded; up to ``limit`` of them are remembered.
    Other tokenizers, and texts that spell out a special token or have more white
    space than single spaces between words, encode whole texts.
    """

    def __init__(self, tokenizer_json: str, limit: int = 300_000):
        from tokenizers import Tokenizer

        spec, self._tokenizer = json.loads(tokenizer_json), Tokenizer.from_str(tokenizer_json)
        before = spec.get("pre_tokenizer") or {}
        self._by_word = before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True) and not spec.get("normalizer")
        self._special = [t["content"] for t in spec.get("added_tokens", [])]
        self._pieces = _Known(self._piece, limit)

    def _whole(self, text: str) -> bytes:
        (found,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        found = self._tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(_BYTES))
        return b"".join([t.id.to_bytes(4, "little") for t in found])

    def _words(self, words: pa.Array) -> list[bytes]:
        """The ids of each word with a space before it. Words neither hold spaces nor begin or end with white space."""
        if not len(words):
            return []
        pieces = _PIECES(" " + pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py())
        ids = list(map(self._pieces.__getitem__, pieces))
        # Only the first piece of a word has a space.
        starts = np.flatnonzero([piece[0] == " " for piece in pieces])
        found, sizes = np.array(ids, object)[starts], np.diff(starts, append=len(pieces))
        for k in np.flatnonzero(sizes > 1).tolist():
            found[k] = b"".join(ids[starts[k] : starts[k] + sizes[k]])
        return found

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null text is empty."""
        texts = texts.fill_null("")
        if not self._by_word:
            return [self._whole(text) for text in texts.to_pylist()]
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        sound = pc.and_(pc.not_equal(words, ""), pc.equal(pc.utf8_trim_whitespace(words), words))
        ids = np.full(len(words), None)
        ids[sound.to_numpy(zero_copy_only=False)] = self._words(words.filter(sound))
        ids = ids[coded.indices.to_numpy()].tolist()
        ends = np.cumsum(pc.list_value_length(split).to_numpy()).tolist()
        special = np.zeros(len(texts), bool)
        for token in self._special:
            special |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        out = []
        for k, (a, b) in enumerate(pairwise([0, *ends])):
            if special[k] or None in ids[a:b]:
                out.append(self._whole(texts[k].as_py()))
            else:
                first = words[coded.indices[a].as_py()].as_py()
                out.append(b"".join([*map(self._pieces.__getitem__, _PIECES(first)), *ids[a + 1 : b]]))
        return out


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of documents with texts of about ``_TOGETHER`` bytes."""
    part = np.cumsum(pc.binary_length(batch[1]).fill_null(0).to_numpy(), dtype=np.int64) // _TOGETHER
    for a, b in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]):
        yield batch.slice(a, b - a)


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this process, kept from task to task with the pieces that it knows."""
    return Encoder(tokenizer_json)


def pack(ids: np.ndarray) -> bytes:
    """One block of ids (``uint32``)."""
    low = int(ids.min())
    rest = ids - np.uint32(low)
    widths = {int(v).bit_length() for v in np.percentile(rest, _PERCENTILES, method="higher")}
    width = min(widths, key=lambda w: (len(ids) * w + 64 * np.count_nonzero(rest >> np.uint64(w)), w))
    places = np.flatnonzero(rest >> np.uint64(width)).astype("<u4")
    lanes = np.zeros((64, -(-len(ids) // 64)), np.uint64)
    lanes.ravel()[: len(ids)] = rest & np.uint64((1 << width) - 1)
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for k in range(64 if width else 0):
        at, shift = divmod(k * width, 64)
        words[at] |= lanes[k] << np.uint64(shift)
        if shift + width > 64:
            words[at + 1] |= lanes[k] >> np.uint64(64 - shift)
    head = np.array([len(ids), low, width, len(places)], "<u4")
    return b"".join(x.tobytes() for x in (head, words, places, rest[places].astype("<u4")))


def unpack(block: bytes) -> np.ndarray:
    """The ids of a block made by `pack`."""
    n, low, width, exceptions = np.frombuffer(block, "<u4", 4).tolist()
    columns, mask = -(-n // 64), np.uint64((1 << width) - 1)
    words = np.frombuffer(block, "<u8", width * columns, 16).reshape(width, columns)
    lanes = np.zeros((64, columns), np.uint64)
    for k in range(64 if width else 0):
        at, shift = divmod(k * width, 64)
        lanes[k] = words[at] >> np.uint64(shift)
        if shift + width > 64:
            lanes[k] |= words[at + 1] << np.uint64(64 - shift)
    ids = (lanes & mask).ravel()[:n].astype(np.uint32)
    places, values = np.frombuffer(block, "<u4", 2 * exceptions, 16 + 8 * width * columns).reshape(2, exceptions)
    ids[places] = values
    return ids + np.uint32(low)


def _write(path: str, docs: Iterator[tuple[int | None, bytes]]) -> tuple[int, int]:
    """A shard of the documents; how many documents and ids it holds. Null ids are stored as the smallest long."""
    filesystem, place = fs.FileSystem.from_uri(path)
    starts, doc_ids, sizes, waiting, at = [], [], [], bytearray(), 0
    with filesystem.open_output_stream(place) as file:

        def put(ids: bytes) -> None:
            nonlocal at
            starts.append(at)
            at += file.write(pack(np.frombuffer(ids, "<u4")))

        for doc_id, ids in docs:
            doc_ids.append(-(1 << 63) if doc_id is None else doc_id)
            sizes.append(len(ids) // 4)
            waiting += ids
            full = len(waiting) // (4 * BLOCK) * 4 * BLOCK
            for k in range(0, full, 4 * BLOCK):
                put(bytes(waiting[k : k + 4 * BLOCK]))
            del waiting[:full]
        if waiting:
            put(bytes(waiting))
        trailer = np.array([len(starts), len(doc_ids), sum(sizes), at, _MAGIC], "<u8")
        for x in (np.array(starts, "<u8"), np.array(doc_ids, "<i8"), np.array(sizes, "<u4"), trailer):
            file.write(x.tobytes())
    return len(doc_ids), sum(sizes)


def read_shard(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document of a shard in order: doc_id and token ids."""
    filesystem, place = fs.FileSystem.from_uri(path)
    with filesystem.open_input_file(place) as file:
        blocks, docs, _, footer, magic = np.frombuffer(file.read_at(40, file.size() - 40), "<u8").tolist()
        if magic != _MAGIC:
            raise ValueError(f"not a token shard: {path}")
        index = file.read_at(8 * blocks + 12 * docs, footer)
        edges = [*np.frombuffer(index, "<u8", blocks).tolist(), footer]
        doc_ids, sizes = np.frombuffer(index, "<i8", docs, 8 * blocks), np.frombuffer(index, "<u4", docs, 8 * (blocks + docs))
        ids, following = np.empty(0, np.uint32), zip(edges, edges[1:], strict=False)
        for doc_id, size in zip(doc_ids.tolist(), sizes.tolist(), strict=True):
            if len(ids) < size:
                parts, have = [ids], len(ids)
                while have < size:
                    a, b = next(following)
                    parts.append(unpack(file.read_at(b - a, a)))
                    have += len(parts[-1])
                ids = np.concatenate(parts)
            yield None if doc_id == -(1 << 63) else doc_id, ids[:size]
            ids = ids[size:]


def write_tokens(docs: DataFrame, tokenizer_json: str, end_id: int = 0, folder: str | None = None) -> DataFrame:
    """Tokenises every text and writes shards in ascending doc_id order.

    Returns the manifest, one row per shard in order: ``path``, ``docs``,
    ``ids`` and ``start``, the number of ids in all shards before it. ``end_id``
    closes every document; a null text is empty. Rows that repeat a doc_id are
    written as often, rows without one come first. ``folder`` must be a folder
    that all executors can open, by default a new one in the shared folder. Only
    shards in the manifest count: a repeated task leaves its first shard unused.
    """
    folder = folder or run_dir(docs.sparkSession, "tokens")
    closing = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back()
        encode = encoder(tokenizer_json)
        parts = (part for batch in batches for part in _cut(batch))
        rows = ((i, ids + closing) for part in parts for i, ids in zip(part[0].to_pylist(), encode(part[1]), strict=True))
        if (first := next(rows, None)) is None:
            return
        part, path = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.tok"
        filesystem, place = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(place)
        written = _write(path, chain([first], rows))
        yield pa.record_batch([[part], [path], [written[0]], [written[1]]], ["part", "path", "docs", "ids"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = stored(ordered.mapInArrow(run, "part long, path string, docs long, ids long"), "tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("part", "path", "docs", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


def _read(manifest: DataFrame, make: Callable[[np.ndarray], object], column: str, kind: pa.DataType, ddl: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                rows, held = [], 0
                for doc_id, ids in chain(read_shard(path), [(None, None)]):
                    if rows and (ids is None or held > 1 << 22 or len(rows) == 10_000):
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), kind), strict=True)], ["doc_id", "start", "n_tokens", column])
                        rows, held = [], 0
                    if ids is not None:
                        rows.append((doc_id, at, len(ids), make(ids)))
                        at, held = at + len(ids), held + len(ids)

    files = manifest.select("path", "start")
    return files.repartition(max(1, files.count()), "path").mapInArrow(run, f"doc_id long, start long, n_tokens long, {column} {ddl}")


def read_tokens(manifest: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the shards; ``start`` counts all ids before it."""
    return _read(manifest, lambda ids: ids.astype(np.int32), "ids", pa.list_(pa.int32()), "array<int>")


def token_digests(manifest: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)``: as `read_tokens`, with the CRC-32 of the ids as ``<u4`` bytes."""
    return _read(manifest, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "ids_crc32", pa.int64(), "long")
