"""WARC archives of pages, and one ordered index over all of them.

Each task writes one compressed archive whose records are sorted by URL key and
capture time. Reading the archives back gives one sorted index run for each. To
merge the runs, the key space is cut into ranges; each cut takes its slice
of every run, and a loser tree merges the slices. The cuts in order form the
global capture history.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.graph import stored
from feedlens.sources.storage import run_dir

_START = datetime(2020, 1, 1, tzinfo=UTC)
_ENTRY = "url_key string, captured string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, at long"


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str) -> str:
    """The URL with its host reversed (``org,example)/path``), so that a site's pages sort together."""
    host, slash, rest = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest


def record(page_id: int | None, url: str, captured: str, payload: bytes, refers_to: int | None) -> bytes:
    """A compressed WARC/1.1 record: a response, or a revisit of another page's equal payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~-._')}",
        f"WARC-Date: {captured}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, in order."""
    filesystem, place = fs.FileSystem.from_uri(path)
    with filesystem.open_input_stream(place, compression=None) as raw, gzip.open(io.BufferedReader(raw), "rb") as file:
        while first := file.readline():
            if first != b"WARC/1.1\r\n":
                raise ValueError(f"no record where one should begin: {path}")
            lines = iter(lambda: file.readline().rstrip(b"\r\n").decode(), "")
            headers = dict(line.split(": ", 1) for line in lines)
            block = file.read(int(headers["Content-Length"]))
            file.read(4)
            yield headers, block


def write_archives(pages: DataFrame, min_payload_bytes: int = 0, folder: str | None = None) -> DataFrame:
    """Writes a record for every row of ``pages`` (``page_id``, ``url``, ``html``); returns the archives' paths.

    Of equal payloads of at least ``min_payload_bytes`` bytes the largest
    page_id is stored and the others refer to it. A null html is an empty
    payload, a null url an empty one. Rows that repeat the largest page_id are
    all stored. Pages carry no capture time, so it follows from the page_id.
    ``folder`` must be open to all executors; by default it is new, in the shared folder.
    """
    folder = folder or run_dir(pages.sparkSession, "archives")
    pages = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("payload", F.sha1(F.col("html").cast("binary")))
    largest = stored(pages.groupBy("payload").agg(F.max("page_id").alias("kept")), "archives")
    same = (F.octet_length("html") >= min_payload_bytes) & ~F.col("page_id").eqNullSafe(F.col("kept"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, filesystem, file, n = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, None, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                if file is None:
                    filesystem, place = fs.FileSystem.from_uri(path)
                    filesystem.create_dir(place.rpartition("/")[0])
                    file = filesystem.open_output_stream(place, compression=None)
                page, n = page_id.as_py(), n + 1
                captured = (_START + timedelta(seconds=(page or 0) % 10**9)).strftime("%Y-%m-%dT%H:%M:%SZ")
                file.write(record(page, url.as_py(), captured, html.as_py(), refers_to.as_py()))
        if file:
            file.close()
            yield pa.record_batch([[path], [n]], ["archive", "records"])

    linked = pages.join(largest, "payload").select("page_id", "url", F.col("html").cast("binary"), F.when(same, F.col("kept")).alias("refers_to"))
    host = F.reverse(F.split(F.regexp_extract("url", r"://([^/]*)", 1), r"\."))
    return stored(linked.sortWithinPartitions(host, "url", "page_id").mapInArrow(run, "archive string, records long"), "archives")


def _entries(archives: DataFrame) -> DataFrame:
    """Every archive's sorted index run, read from its records."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch[0].to_pylist():
                rows = []
                for headers, block in read_archive(path):
                    name = lambda key, of=headers: int(of[key][10:-1]) if of.get(key, "<urn:page:>") != "<urn:page:>" else None
                    url, revisit = headers["WARC-Target-URI"], headers["WARC-Type"] == "revisit"
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    sha1 = headers["WARC-Payload-Digest"][5:]
                    if not revisit and (len(payload) != size or digest(payload) != sha1):
                        raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {path}")
                    rows.append((url_key(url), headers["WARC-Date"], name("WARC-Record-ID"), url, size, sha1, headers["WARC-Type"], name("WARC-Refers-To"), path))
                rows = [(*r, k) for k, r in enumerate(sorted(rows, key=_order))]
                yield pa.RecordBatch.from_pylist([dict(zip(_NAMES, r, strict=True)) for r in rows], _SCHEMA)

    return archives.select("archive").repartition(max(1, archives.count()), "archive").mapInArrow(run, _ENTRY)


_NAMES = [c.split()[0] for c in _ENTRY.split(", ")]
_SCHEMA = pa.schema([(c.split()[0], {"long": pa.int64(), "string": pa.string()}[c.split()[1]]) for c in _ENTRY.split(", ")])


def _order(entry: tuple) -> tuple:
    """URL key, capture time, page_id (null first)."""
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Sorted runs merged by a loser tree: each inner node keeps the loser of its match, so a step replays one path."""
    k, at = len(runs), [0] * len(runs)
    head = lambda r: (0, _order(runs[r][at[r]]), r) if at[r] < len(runs[r]) else (1, (), r)
    losers, winners = [None] * k, [None] * k + [head(r) for r in range(k)]
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted((winners[2 * node], winners[2 * node + 1]))
    best = winners[1] if k else (1,)
    while best[0] == 0:
        run = best[2]
        yield runs[run][at[run]]
        at[run] += 1
        best, node = head(run), (run + k) // 2
        while node:
            if losers[node] < best:
                best, losers[node] = losers[node], best
            node //= 2


def capture_index(archives: DataFrame, entries_per_cut: int = 100_000) -> DataFrame:
    """Every record of the archives in order of URL key and capture time.

    ``cut`` and ``place`` number the records: cuts in order, places within a cut.
    ``refers_to`` is null for responses. A cut is a key range of about
    ``entries_per_cut`` records, so their number grows with the archives.
    """
    entries = stored(_entries(archives), "archives")
    cuts = max(1, -(-entries.count() // entries_per_cut))
    names = [n for n in _NAMES if n not in ("url", "at")]
    schema = pa.schema([*map(_SCHEMA.field, names), ("cut", pa.int32()), ("place", pa.int64())])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                runs.setdefault(entry[-1], []).append(entry)
        merged, cut, place = merge_runs(list(runs.values())), TaskContext.get().partitionId(), 0
        while rows := list(islice(merged, 10_000)):
            numbered = [*zip(*rows, strict=True), [cut] * len(rows), range(place, place + len(rows))]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(numbered, schema.types, strict=True)], schema=schema)
            place += len(rows)

    # The archive and the place in it cut even a page that was captured over and over.
    ranges = entries.repartitionByRange(cuts, "url_key", "captured", "page_id", "archive", "at")
    kinds = dict(entries.dtypes)
    ddl = ", ".join(f"{n} {kinds[n]}" for n in names) + ", cut int, place long"
    merged = ranges.sortWithinPartitions("archive", "at").select(*names).mapInArrow(merge, ddl)
    return merged.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "archive", "cut", "place")
