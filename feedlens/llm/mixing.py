"""Mixing sources to target weights with hash thresholds.

Each source gets a share of the words of the corpus. A source below its target
repeats: every document is taken as often as fits, and one more time if its hash
lies under the source's threshold. Thresholds come from histograms: words summed
by source and hash bucket show the bucket in which the budget runs out, and only
that bucket is cut finer. From there on, documents are gone through by hash, and
each that still fits is taken; few are needed, as less than a small bucket is left.
Documents are then picked by comparing their hash with a few numbers.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.graph import stored
from feedlens.llm.words import WORD_PATTERN
from feedlens.operators.models import with_row_index

#: Bits of a document's hash, and how many of them one histogram tells apart. Other
#: than equal rows, few documents of a source then share a hash value, however large it is.
_BITS, _STEP = 36, 12
#: Hashes of a source that are gone through at once, beyond the bulk of what it takes.
_AHEAD = 1000
_RANGES = "array<struct<start:long,stop:long,most:long>>"


def _sized(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return docs.withColumns({"__size": size, "__hash": F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << _BITS))})


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeat: int) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources by code point, null last, take the weights in turn and share the sum
    of all sizes by weight. A target stops at ``max_repeat`` times the source's
    size; the excess is shared again until no target is above.
    """
    ranked = with_row_index(sizes, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_repeat).cast("double").alias("most")), "mixing")
    level, full = 0.0, F.col("most") <= F.lit(0.0)
    while True:
        total, capped, free = ranked.agg(F.sum("source_size"), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        rise = (total - (capped or 0.0)) / free if free else level
        if not free or rise <= level:
            break
        level = rise
        full = F.col("most") <= F.col("weight") * F.lit(level)
    return ranked.select("source", "source_size", F.least("most", F.col("weight") * F.lit(level)).alias("target"))


def _bulk(docs: DataFrame, state: DataFrame) -> DataFrame:
    """Moves ``at`` to the small hash cell in which each source's ``room`` runs out, and takes what lies before it from the room."""
    state = state.withColumn("end", F.lit(1 << _BITS))
    for shift in (_BITS - _STEP, _BITS - 2 * _STEP):
        inside = docs.join(state.select("source_key", "at", "end", "room"), "source_key").where("__hash >= at and __hash < end")
        cells = inside.groupBy("source_key", "room", F.shiftright("__hash", shift).alias("cell")).agg(F.sum("__size").alias("words"))
        so_far = F.sum("words").over(Window.partitionBy("source_key").orderBy("cell"))
        used = F.max(F.when(F.col("so_far") <= F.col("room"), F.col("so_far")))
        cut = cells.withColumn("so_far", so_far).groupBy("source_key").agg(F.coalesce(used, F.lit(0)).alias("used"), F.min(F.when(F.col("so_far") > F.col("room"), F.col("cell"))).alias("cell"))
        first = F.shiftleft("cell", shift)
        moved = state.join(cut, "source_key", "left").withColumns({
            "room": F.col("room") - F.coalesce("used", F.lit(0)),
            "at": F.coalesce(first, "end"),
            "end": F.coalesce(first + (1 << shift), "end"),
        })
        state = stored(moved.drop("used", "cell"), "mixing")
    return state.drop("end")


def fill(ranges: list[tuple], start: int, most: int, room: int, least: float, found: list[tuple], more: bool) -> tuple:
    """Goes through documents by hash and takes each that fits into the ``room``.

    ``found`` holds ``(hash, size, words)``: words in all documents of that hash and size. ``ranges``
    are ``(start, stop, most)``: documents of at most ``most`` words with a hash in ``[start, stop)`` are
    taken. ``start`` and ``most`` are those of the range that is still open. Ends when at most ``least``
    words are left, or with the documents unless there are ``more``. Returns ``(ranges, start, at, most, room, open)``.
    """
    ranges, at = list(ranges), start
    for place, group in groupby(found, lambda x: x[0]):
        group, at = list(group), place + 1
        while (words := sum(x[2] for x in group if x[1] <= most)) > room:
            ranges.append((start, place, most))
            if room <= least:
                return ranges, start, at, most, room, False
            # Documents with one hash that fit alone but not together cannot be split: the next range begins after them.
            stuck = place == start and most <= room
            start, most = place + stuck, min(most, room)
            if stuck:
                words = 0
                break
        room -= words
    if not more:
        ranges.append((start, 1 << _BITS, most))
    return ranges, start, at, most, room, more


def _filled(docs: DataFrame, state: DataFrame) -> DataFrame:
    """The next ``_AHEAD`` hashes of each open source, gone through by `fill`."""
    ahead = docs.join(state.where("open").select("source_key", "at", "most"), "source_key").where("__hash >= at and __size > 0 and __size <= most")
    ahead = ahead.withColumn("place", F.dense_rank().over(Window.partitionBy("source_key").orderBy("__hash"))).where(F.col("place") <= _AHEAD)
    sizes = ahead.groupBy("source_key", "__hash", "__size").agg(F.sum("__size").alias("words"), F.max("place").alias("place"))
    found = sizes.groupBy("source_key").agg(F.sort_array(F.collect_list(F.struct("__hash", "__size", "words"))).alias("found"), F.max("place").alias("places"))

    @F.udf(f"struct<ranges:{_RANGES},start:long,at:long,most:long,room:long,open:boolean>")
    def walked(ranges, start, at, most, room, least, is_open, found, places):
        return fill(ranges, start, most, room, least, found or [], places == _AHEAD) if is_open else (ranges, start, at, most, room, False)

    fields = ["ranges", "start", "at", "most", "room", "open"]
    after = state.join(found, "source_key", "left").withColumn("after", walked("ranges", "start", "at", "most", "room", "least", "open", "found", "places"))
    return after.select(*(c for c in state.columns if c not in fields), *(F.col("after")[c].alias(c) for c in fields))


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeat: int = 3, tolerance: float = 0.01) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``repeats`` of every document and the hash ranges that get one more.

    Ranges are added until what is left of a budget is below ``tolerance`` of the
    target or no smaller document remains.
    """
    sized = stored(_sized(docs).select(F.struct("source").alias("source_key"), "__size", "__hash"), "mixing")
    targets = source_targets(sized.groupBy("source_key.source").agg(F.sum("__size").alias("source_size")), weights, max_repeat)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    repeats = F.least(F.floor(share + F.lit(1e-12)), F.lit(max_repeat)).cast("int")
    room = F.greatest(F.lit(0.0), F.col("target") - F.col("repeats") * F.col("source_size"))
    state = targets.withColumn("repeats", repeats).select(
        F.struct("source").alias("source_key"), "source", "source_size", "target", "repeats",
        (F.col("target") * tolerance).alias("least"), F.array().cast(_RANGES).alias("ranges"), F.lit(0).cast("long").alias("start"),
        F.lit(0).cast("long").alias("at"), F.lit((1 << 63) - 1).alias("most"), F.floor(room).cast("long").alias("room"), F.lit(True).alias("open"),
    )
    state = _bulk(sized, state)
    while True:
        state = stored(_filled(sized, state), "mixing")
        if state.where("open").isEmpty():
            return state.select("source", "source_size", "target", "repeats", "ranges")


def _copies() -> Column:
    more = F.exists("ranges", lambda r: (F.col("__hash") >= r["start"]) & (F.col("__hash") < r["stop"]) & (F.col("__size") <= r["most"]))
    return F.col("repeats") + F.when(more, 1).otherwise(0)


def _planned(docs: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.select(F.struct("source").alias("__source"), "source_size", "target", "repeats", "ranges")
    return docs.withColumn("__source", F.struct("source")).join(plan, "__source")


def mix_counts(docs: DataFrame, **options) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` of every row: the words that the mix takes of it.

    ``size`` counts words (null text: 0). ``taken`` is a multiple of it, at most
    ``max_repeat`` times. Equal rows are picked alike, and reruns pick the same.
    Other columns are ignored. Options are those of `mixing_plan`.
    """
    rows = _sized(docs.select(F.col("doc_id").cast("long"), "source", "text")).drop("text")
    return _planned(rows, mixing_plan(docs, **options)).select(
        "doc_id", F.col("__size").alias("size"), "source_size", "target", (F.col("__size") * _copies()).alias("taken")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeated as often as it takes them, with their own columns.

    Documents without words weigh nothing and stay in as they are.
    """
    inner = docs.select(*(F.col(f"`{c}`") for c in ("doc_id", "source", "text")), F.struct("*").alias("__row"))
    copies = F.when(F.col("__size") == 0, 1).otherwise(_copies())
    rows = _planned(_sized(inner), mixing_plan(docs, **options)).select("__row", F.explode(F.array_repeat(F.lit(0), copies)).alias("__copy"))
    return rows.select("__row.*")
