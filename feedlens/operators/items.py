"""Item pool: the newest valid published version of each item, minus bans.

The change logs are reduced to one row per key with ``max(struct(...))``: a
hash aggregation with map-side combining, so a popular item or author with
many versions is reduced inside each task before the shuffle. Struct order
compares fields left to right and ranks NULL lowest, which is the "greatest
first, NULLs last" tie order the pool needs. Bans are anti-joins against
small tables that the planner broadcasts once it has checked their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import decimal_number, digits_only, strip_control
from feedlens.functions.dates import lookback_start

AUTHOR_COLUMNS = ["author_id", "author_status", "update_time"]
ITEM_COLUMNS = [
    "content_id", "type", "author_id", "author_name", "channel",
    "publish_time", "update_time", "tag", "status",
]
ITEM_LOG_COLUMNS = [
    "content_id", "type", "author_id", "author", "channel",
    "publish_time", "update_time", "tag", "status", "stat_date",
]

_SIGNED_INT = r"^[+-]?[0-9]+\z"


# ---------------------------------------------------------------- authors

def valid_author_rows(author_status: DataFrame) -> DataFrame:
    """Author status rows that can be compared: no NULLs, integer status and time."""
    s, t = F.col("author_status"), F.col("update_time")
    return author_status.where(
        F.col("author_id").isNotNull() & s.isNotNull() & t.isNotNull() & s.rlike(_SIGNED_INT) & t.rlike(_SIGNED_INT)
    ).select(
        strip_control(F.col("author_id")).alias("author_id"),
        s.try_cast("int").alias("author_status"),
        t.try_cast("bigint").alias("update_time"),
    ).where(F.col("author_status").isNotNull() & F.col("update_time").isNotNull())


def author_rank(c_status: Column, c_time: Column) -> Column:
    """Order of author status rows: newer first, then a ban over an allow, then greater status."""
    return F.struct(c_time.alias("t"), (c_status != 1).alias("ban"), c_status.alias("s"))


def latest_author_status(author_status: DataFrame) -> DataFrame:
    """Newest valid status row per trimmed author id."""
    return reduce_author_status(valid_author_rows(author_status))


def reduce_author_status(rows: DataFrame) -> DataFrame:
    """Keep the winning row per author of validated status rows (an idempotent maximum)."""
    best = rows.groupBy("author_id").agg(
        F.max(author_rank(F.col("author_status"), F.col("update_time"))).alias("best")
    )
    return best.select("author_id", F.col("best.s").alias("author_status"), F.col("best.t").alias("update_time"))


def banned_authors(latest_status: DataFrame, ban_list: DataFrame) -> DataFrame:
    """Ids of authors whose newest status is not 1, plus the configured author bans."""
    by_status = latest_status.where(F.col("author_status") != 1).select("author_id")
    listed = ban_list.where(F.col("kind") == "author").select(F.col("value").alias("author_id"))
    return by_status.unionByName(listed).distinct()


# ---------------------------------------------------------------- items

def item_lookback_window(item_log: DataFrame, as_of: str, day_offset: int = 0, month_offset: int = -3) -> DataFrame:
    """Item log rows whose arrival hour is at or after the lookback start (no upper bound)."""
    start = lookback_start(as_of, day_offset, month_offset)
    return item_log.where(F.col("stat_date") >= F.lit(start))


def status_published(status: Column) -> Column:
    """The status text, trimmed, reads as the number 1 (``'1'``, ``' 1'``, ``'1.0'``)."""
    return F.coalesce(decimal_number(strip_control(status)) == 1.0, F.lit(False))


def _normalised_versions(rows: DataFrame, published_only: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Published rows with required fields, trimmed keys and digit-only times, and the columns to ``keep``."""
    required = (
        F.col("content_id").isNotNull() & F.col("publish_time").isNotNull()
        & F.col("channel").isNotNull() & F.col("update_time").isNotNull()
    )
    if published_only:
        required = required & status_published(F.col("status"))
    out = rows.where(required).select(
        strip_control(F.col("content_id")).alias("content_id"),
        "type",
        "author_id",
        F.col("author").alias("author_name"),
        strip_control(F.col("channel")).alias("channel"),
        digits_only(F.col("publish_time")).alias("publish_time"),
        digits_only(F.col("update_time")).alias("update_time"),
        "tag",
        "status",
        *keep,
    )
    return out.where((F.length("publish_time") >= 10) & (F.length("update_time") >= 10))


def version_rank() -> Column:
    """Choice among versions of one item: greatest publish time, then the other fields."""
    order = ["publish_time", "update_time", "type", "author_id", "author_name", "channel", "tag", "status"]
    return F.struct(*[F.col(c) for c in order])


def reduce_versions(normalised: DataFrame) -> DataFrame:
    """Keep the winning row per ``content_id`` of already normalised versions.

    The choice is a maximum, so it is associative, commutative and
    idempotent: merging batches in any order, or replaying one, gives the
    same result.
    """
    best = normalised.groupBy("content_id").agg(F.max(version_rank()).alias("v"))
    return best.select("content_id", *[F.col(f"v.{c}").alias(c) for c in ITEM_COLUMNS[1:]])


def normalised_versions(rows: DataFrame) -> DataFrame:
    """Item log rows that are valid published versions, in the pool's column form."""
    return _normalised_versions(rows)


def versions_with_day(rows: DataFrame) -> DataFrame:
    """As :func:`normalised_versions`, with the arrival hour ``stat_date``."""
    return _normalised_versions(rows, keep=("stat_date",))


def newest_versions(rows: DataFrame) -> DataFrame:
    """One row per trimmed ``content_id``: the winning valid published version."""
    return reduce_versions(_normalised_versions(rows))


def latest_item_versions(
    item_log: DataFrame, as_of: str | None, day_offset: int = 0, month_offset: int = -3,
    honor_takedowns: bool = False,
) -> DataFrame:
    """Newest valid published version per item changed in the lookback before ``as_of``.

    With ``as_of`` None the whole log counts (no lookback). By default the
    status test comes before the choice, so a later takedown does not remove
    an item; with ``honor_takedowns`` the newest valid version is chosen among
    all statuses and the item is kept only if that version is published.
    """
    rows = item_log if as_of is None else item_lookback_window(item_log, as_of, day_offset, month_offset)
    if not honor_takedowns:
        return newest_versions(rows)
    newest = reduce_versions(_normalised_versions(rows, published_only=False))
    return newest.where(status_published(F.col("status")))


def parse_tags(tag: Column) -> Column:
    """Well-formed ``code:id:name`` entries of a packed tag text, as an array of structs.

    Entries are split on ``,`` and then on ``:`` with trailing empty fields
    dropped; only entries with exactly three fields remain. Nothing is
    trimmed. A NULL tag gives an empty array.
    """
    entries = F.split(F.coalesce(tag, F.lit("")), ",", -1)
    fields = F.transform(entries, lambda e: F.split(F.regexp_replace(e, r":+\z", ""), ":", -1))
    good = F.filter(fields, lambda f: F.size(f) == 3)
    return F.transform(
        good,
        lambda f: F.struct(
            F.concat(f[0], F.lit("#"), f[1]).alias("tag_code"),
            f[1].alias("tag_id"),
            f[2].alias("tag_name"),
        ),
    )


def item_tags(versions: DataFrame) -> DataFrame:
    """One row per item and well-formed tag entry (repeats within a tag repeat)."""
    return versions.select("content_id", F.inline(parse_tags(F.col("tag"))))


def banned_tag_ids(ban_list: DataFrame) -> DataFrame:
    """Configured banned tag ids."""
    return ban_list.where(F.col("kind") == "tag").select(F.col("value").alias("tag_id")).distinct()


def banned_tag_items(versions: DataFrame, ban_list: DataFrame) -> DataFrame:
    """Items whose tags include a banned id, with the sorted distinct ids found."""
    hits = item_tags(versions).join(banned_tag_ids(ban_list), "tag_id", "left_semi")
    return hits.groupBy("content_id").agg(F.array_sort(F.collect_set("tag_id")).alias("banned_tag_ids"))


def flag_banned_tags(df: DataFrame, ban_list: DataFrame, tag: Column | None = None) -> DataFrame:
    """``df`` with ``banned_tag``: whether a well-formed entry of ``tag`` has a banned id.

    Each row's tag ids are exploded (an empty or NULL tag keeps the row),
    looked up in the small banned-id list and folded back per row. The fold
    groups by the row's own columns, which include the key the rows are
    already partitioned by (``content_id``), so it needs no new shuffle and
    no second scan of the item log.
    """
    tag = F.col("tag") if tag is None else tag
    ids = banned_tag_ids(ban_list).select(F.col("tag_id").alias("_tag_id"), F.lit(True).alias("_hit"))
    tag_ids = F.transform(parse_tags(tag), lambda t: t["tag_id"])
    exploded = df.select(*df.columns, F.explode_outer(tag_ids).alias("_tag_id"))
    hits = exploded.join(ids, "_tag_id", "left")
    return hits.groupBy(*df.columns).agg(F.coalesce(F.max("_hit"), F.lit(False)).alias("banned_tag"))


def drop_banned_tags(versions: DataFrame, ban_list: DataFrame) -> DataFrame:
    """Versions without any well-formed tag entry whose id is banned."""
    return flag_banned_tags(versions, ban_list).where(~F.col("banned_tag")).select(*ITEM_COLUMNS)


def pool_candidates(versions: DataFrame, banned: DataFrame, as_of: str, ban_list: DataFrame) -> DataFrame:
    """Versions left after the author and future checks, with their ``banned_tag`` flag."""
    flagged = flag_banned_tags(versions, ban_list)
    return flagged.join(banned, "author_id", "left_anti").where(F.col("publish_time") <= F.lit(as_of))


def item_pool(versions: DataFrame, banned: DataFrame, ban_list: DataFrame, as_of: str) -> DataFrame:
    """Items eligible for recommendation as of ``as_of``.

    A version is dropped if its author id (untrimmed, exact) is banned, if it
    is published after ``as_of`` (as text) or if a well-formed tag entry has a
    banned id. There is no fallback to an older version.
    """
    cands = pool_candidates(versions, banned, as_of, ban_list)
    return cands.where(~F.col("banned_tag")).select(*ITEM_COLUMNS)


def item_pool_counts(versions: DataFrame, banned: DataFrame, ban_list: DataFrame, as_of: str) -> DataFrame:
    """Pool size before and after the banned-tag filter, from one pass."""
    cands = pool_candidates(versions, banned, as_of, ban_list)
    return cands.agg(
        F.count(F.lit(1)).alias("before_tag_filter"),
        F.count_if(~F.col("banned_tag")).alias("after_tag_filter"),
    )


def item_pool_rejections(window_rows: DataFrame, banned: DataFrame, ban_list: DataFrame, as_of: str) -> DataFrame:
    """First pool rule each item of the lookback window fails, or ``in_pool``.

    ``window_rows`` are the item log rows of the lookback. One aggregation
    per trimmed item gives both the rule flags over its rows and its newest
    valid version (the same choice as :func:`newest_versions`), so the log
    is read once.
    """
    published = status_published(F.col("status"))
    fields = (
        F.col("publish_time").isNotNull() & F.col("channel").isNotNull() & F.col("update_time").isNotNull()
    )
    pt, ut = digits_only(F.col("publish_time")), digits_only(F.col("update_time"))
    valid = published & fields & (F.length(pt) >= 10) & (F.length(ut) >= 10)
    version = F.struct(
        pt.alias("publish_time"), ut.alias("update_time"), F.col("type"), F.col("author_id"),
        F.col("author").alias("author_name"), strip_control(F.col("channel")).alias("channel"),
        F.col("tag"), F.col("status"),
    )
    per_item = window_rows.where(F.col("content_id").isNotNull()).groupBy(
        strip_control(F.col("content_id")).alias("content_id")
    ).agg(
        F.max(published).alias("any_published"),
        F.max(published & fields).alias("any_fields"),
        F.max(valid).alias("any_times"),
        F.max(F.when(valid, version)).alias("v"),
    )
    # The newest version's tag and author are checked on the same rows, in one branch.
    flagged = flag_banned_tags(per_item, ban_list, F.col("v.tag"))
    j = flagged.join(
        banned.select(F.col("author_id").alias("banned_author_id"), F.lit(True).alias("author_banned")),
        F.col("v.author_id") == F.col("banned_author_id"), "left",
    ).select(
        "content_id", "any_published", "any_fields", "any_times",
        F.coalesce("author_banned", F.lit(False)).alias("author_banned"),
        F.coalesce(F.col("v.publish_time") > F.lit(as_of), F.lit(False)).alias("future"),
        F.col("banned_tag").alias("tag_banned"),
    )
    outcome = (
        F.when(~F.col("any_published"), "not_published")
        .when(~F.col("any_fields"), "missing_fields")
        .when(~F.col("any_times"), "bad_time")
        .when(F.col("author_banned"), "banned_author")
        .when(F.col("future"), "future")
        .when(F.col("tag_banned"), "banned_tag")
        .otherwise("in_pool")
    )
    return j.select("content_id", outcome.alias("outcome"))


def item_pool_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Items added, removed or changed between two pool builds (NULL equals NULL)."""
    a = before.select(*[F.col(c).alias(f"a_{c}") for c in ITEM_COLUMNS])
    b = after.select(*[F.col(c).alias(f"b_{c}") for c in ITEM_COLUMNS])
    j = a.join(b, a["a_content_id"] == b["b_content_id"], "full_outer")
    same = F.lit(True)
    for c in ITEM_COLUMNS[1:]:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    change = (
        F.when(F.col("a_content_id").isNull(), "added")
        .when(F.col("b_content_id").isNull(), "removed")
        .when(~same, "changed")
    )
    return j.select(F.coalesce("a_content_id", "b_content_id").alias("content_id"), change.alias("change")).where(
        F.col("change").isNotNull()
    )


def pools_of_two_times(item_log: DataFrame, banned: DataFrame, ban_list: DataFrame, as_of_a: str, as_of_b: str) -> DataFrame:
    """Per item, its pool row as of ``as_of_a`` (``a``) and as of ``as_of_b`` (``b``), from one scan.

    Each as-of time has its own lookback start; the log is read once from the
    earlier start and both newest versions are chosen in one aggregation
    (each over its own window). ``a`` or ``b`` is NULL where the item is not
    in that pool.
    """
    start_a, start_b = lookback_start(as_of_a), lookback_start(as_of_b)
    rows = item_log.where(F.col("stat_date") >= F.lit(min(start_a, start_b))).select(
        F.col("stat_date"), *[c for c in ITEM_LOG_COLUMNS if c != "stat_date"]
    )
    required = (
        F.col("content_id").isNotNull() & F.col("publish_time").isNotNull()
        & F.col("channel").isNotNull() & F.col("update_time").isNotNull() & status_published(F.col("status"))
    )
    pt, ut = digits_only(F.col("publish_time")), digits_only(F.col("update_time"))
    valid = rows.where(required & (F.length(pt) >= 10) & (F.length(ut) >= 10))
    version = F.struct(
        pt.alias("publish_time"), ut.alias("update_time"), F.col("type"), F.col("author_id"),
        F.col("author").alias("author_name"), strip_control(F.col("channel")).alias("channel"),
        F.col("tag"), F.col("status"),
    )
    per_item = valid.groupBy(strip_control(F.col("content_id")).alias("content_id")).agg(
        F.max(F.when(F.col("stat_date") >= F.lit(start_a), version)).alias("a"),
        F.max(F.when(F.col("stat_date") >= F.lit(start_b), version)).alias("b"),
    )
    flagged = flag_banned_tags(per_item, ban_list, F.col("a.tag")).withColumnRenamed("banned_tag", "tag_a")
    flagged = flag_banned_tags(flagged, ban_list, F.col("b.tag")).withColumnRenamed("banned_tag", "tag_b")
    # Both versions' authors meet the ban list in one join, folded back per item.
    keyed = flagged.select(
        *flagged.columns,
        F.explode(F.array(
            F.struct(F.lit("a").alias("side"), F.col("a.author_id").alias("author_id")),
            F.struct(F.lit("b").alias("side"), F.col("b.author_id").alias("author_id")),
        )).alias("_who"),
    ).select(*flagged.columns, F.col("_who.side").alias("_side"), F.col("_who.author_id").alias("author_id"))
    hits = keyed.join(banned.select("author_id", F.lit(True).alias("_hit")), "author_id", "left")
    j = hits.groupBy(*flagged.columns).agg(
        F.max(F.when(F.col("_side") == "a", F.col("_hit"))).alias("_banned_a"),
        F.max(F.when(F.col("_side") == "b", F.col("_hit"))).alias("_banned_b"),
    )
    in_a = F.col("a").isNotNull() & F.col("_banned_a").isNull() & (F.col("a.publish_time") <= F.lit(as_of_a)) & ~F.col("tag_a")
    in_b = F.col("b").isNotNull() & F.col("_banned_b").isNull() & (F.col("b.publish_time") <= F.lit(as_of_b)) & ~F.col("tag_b")
    return j.select("content_id", F.when(in_a, F.col("a")).alias("a"), F.when(in_b, F.col("b")).alias("b"))


def item_pool_diff_of(pools: DataFrame) -> DataFrame:
    """Items added, removed or changed between the two pools of :func:`pools_of_two_times`."""
    change = (
        F.when(F.col("a").isNull() & F.col("b").isNotNull(), "added")
        .when(F.col("b").isNull() & F.col("a").isNotNull(), "removed")
        .when(~F.col("a").eqNullSafe(F.col("b")), "changed")
    )
    return pools.select("content_id", change.alias("change")).where(F.col("change").isNotNull())


# DuckDB SQL stating the pool rules independently of the plans above, for the
# as-of time 20180705120000 (lookback from 2018040512) unless named otherwise.
_TRIM = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

_AUTHORS_CTE = rf"""
av AS (
  SELECT {_TRIM.format('author_id')} AS author_id,
         TRY_CAST(author_status AS INTEGER) AS s, TRY_CAST(update_time AS BIGINT) AS t
  FROM author_status
  WHERE author_id IS NOT NULL AND author_status IS NOT NULL AND update_time IS NOT NULL
    AND regexp_matches(author_status, '^[+-]?[0-9]+$') AND regexp_matches(update_time, '^[+-]?[0-9]+$')
),
ar AS (
  SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY t DESC, (s <> 1) DESC, s DESC) AS rn
  FROM av WHERE s IS NOT NULL AND t IS NOT NULL
),
latest_status AS (SELECT author_id, s AS author_status, t AS update_time FROM ar WHERE rn = 1),
banned AS (
  SELECT author_id FROM latest_status WHERE author_status <> 1
  UNION SELECT value FROM ban_list WHERE kind = 'author'
)
"""


def _versions_cte(start: str | None, sfx: str = "") -> str:
    window = f"stat_date >= '{start}' AND " if start else ""
    return rf"""
iv{sfx} AS (
  SELECT {_TRIM.format('content_id')} AS cid, type, author_id, author AS author_name,
         {_TRIM.format('channel')} AS channel,
         regexp_replace(publish_time, '[^0-9]', '', 'g') AS pt,
         regexp_replace(update_time, '[^0-9]', '', 'g') AS ut, tag, status
  FROM item_log
  WHERE {window}TRY_CAST({_TRIM.format('status')} AS DOUBLE) = 1
    AND content_id IS NOT NULL AND publish_time IS NOT NULL AND channel IS NOT NULL AND update_time IS NOT NULL
),
ir{sfx} AS (
  SELECT *, row_number() OVER (PARTITION BY cid ORDER BY pt DESC NULLS LAST, ut DESC NULLS LAST,
    type DESC NULLS LAST, author_id DESC NULLS LAST, author_name DESC NULLS LAST, channel DESC NULLS LAST,
    tag DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM iv{sfx} WHERE length(pt) >= 10 AND length(ut) >= 10
),
versions{sfx} AS (
  SELECT cid AS content_id, type, author_id, author_name, channel, pt AS publish_time, ut AS update_time, tag, status
  FROM ir{sfx} WHERE rn = 1
),
tags{sfx} AS (
  SELECT content_id, f[1] || '#' || f[2] AS tag_code, f[2] AS tag_id, f[3] AS tag_name
  FROM (SELECT content_id, string_split(regexp_replace(e, ':+$', ''), ':') AS f
        FROM (SELECT content_id, unnest(string_split(tag, ',')) AS e FROM versions{sfx}))
  WHERE len(f) = 3
),
tag_banned{sfx} AS (
  SELECT DISTINCT content_id FROM tags{sfx} WHERE tag_id IN (SELECT value FROM ban_list WHERE kind = 'tag')
)
"""


def _pool_cte(as_of: str, sfx: str = "") -> str:
    return f"""
cands{sfx} AS (
  SELECT * FROM versions{sfx} v
  WHERE NOT EXISTS (SELECT 1 FROM banned b WHERE b.author_id = v.author_id) AND v.publish_time <= '{as_of}'
),
pool{sfx} AS (SELECT * FROM cands{sfx} WHERE content_id NOT IN (SELECT content_id FROM tag_banned{sfx}))
"""


# Tags of every item's newest version, whatever its age.
ALL_TAGS_CTE = _versions_cte(None)

LATEST_AUTHOR_STATUS_SQL = "WITH " + _AUTHORS_CTE + "SELECT * FROM latest_status"

BANNED_AUTHORS_SQL = "WITH " + _AUTHORS_CTE + "SELECT author_id FROM banned"

ITEM_LOOKBACK_WINDOW_SQL = "SELECT * FROM item_log WHERE stat_date >= '2018040512'"

LATEST_ITEM_VERSIONS_SQL = "WITH " + _versions_cte("2018040512") + "SELECT * FROM versions"

ITEM_VERSION_MERGE_SQL = "WITH " + _versions_cte(None) + "SELECT * FROM versions"

ITEM_TAGS_SQL = "WITH " + _versions_cte("2018040512") + "SELECT * FROM tags"

BANNED_TAG_ITEMS_SQL = "WITH " + _versions_cte("2018040512") + """
SELECT content_id, list_sort(list(DISTINCT tag_id)) AS banned_tag_ids
FROM tags WHERE tag_id IN (SELECT value FROM ban_list WHERE kind = 'tag') GROUP BY content_id
"""

ITEM_POOL_BUILD_SQL = (
    "WITH " + _AUTHORS_CTE + "," + _versions_cte("2018040512") + "," + _pool_cte("20180705120000")
    + "SELECT * FROM pool"
)

ITEM_POOL_COUNTS_SQL = (
    "WITH " + _AUTHORS_CTE + "," + _versions_cte("2018040512") + "," + _pool_cte("20180705120000")
    + "SELECT CAST((SELECT count(*) FROM cands) AS BIGINT) AS before_tag_filter, "
    + "CAST((SELECT count(*) FROM pool) AS BIGINT) AS after_tag_filter"
)

def rejections_sql(start: str, as_of: str) -> str:
    """DuckDB SQL of the pool outcome of every item in the lookback from ``start``."""
    return (
        "WITH " + _AUTHORS_CTE + "," + _versions_cte(start) + "," + _pool_cte(as_of) + rf""",
win AS (SELECT * FROM item_log WHERE stat_date >= '{start}' AND content_id IS NOT NULL),
flags AS (
  SELECT {_TRIM.format('content_id')} AS content_id,
    bool_or(COALESCE(TRY_CAST({_TRIM.format('status')} AS DOUBLE) = 1, false)) AS pub,
    bool_or(COALESCE(TRY_CAST({_TRIM.format('status')} AS DOUBLE) = 1, false)
      AND publish_time IS NOT NULL AND channel IS NOT NULL AND update_time IS NOT NULL) AS fld,
    bool_or(COALESCE(TRY_CAST({_TRIM.format('status')} AS DOUBLE) = 1, false)
      AND publish_time IS NOT NULL AND channel IS NOT NULL AND update_time IS NOT NULL
      AND length(regexp_replace(publish_time, '[^0-9]', '', 'g')) >= 10
      AND length(regexp_replace(update_time, '[^0-9]', '', 'g')) >= 10) AS tim
  FROM win GROUP BY 1
)
SELECT f.content_id,
  CASE WHEN NOT f.pub THEN 'not_published' WHEN NOT f.fld THEN 'missing_fields' WHEN NOT f.tim THEN 'bad_time'
       WHEN EXISTS (SELECT 1 FROM banned b WHERE b.author_id = v.author_id) THEN 'banned_author'
       WHEN v.publish_time > '{as_of}' THEN 'future'
       WHEN v.content_id IN (SELECT content_id FROM tag_banned) THEN 'banned_tag'
       ELSE 'in_pool' END AS outcome
FROM flags f LEFT JOIN versions v ON v.content_id = f.content_id
"""
    )


ITEM_POOL_REJECTIONS_SQL = rejections_sql("2018040512", "20180705120000")


def pool_sql(start: str, as_of: str) -> str:
    """DuckDB SQL of the pool as of ``as_of`` with the lookback from ``start``."""
    return "WITH " + _AUTHORS_CTE + "," + _versions_cte(start) + "," + _pool_cte(as_of) + "SELECT * FROM pool"


ITEM_POOL_DIFF_SQL = (
    "WITH " + _AUTHORS_CTE
    + "," + _versions_cte("2018040412", "1") + "," + _pool_cte("20180704120000", "1")
    + "," + _versions_cte("2018040512", "2") + "," + _pool_cte("20180705120000", "2")
    + """
SELECT COALESCE(a.content_id, b.content_id) AS content_id,
  CASE WHEN a.content_id IS NULL THEN 'added' WHEN b.content_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM pool1 a FULL OUTER JOIN pool2 b ON a.content_id = b.content_id
WHERE a.content_id IS NULL OR b.content_id IS NULL
   OR a.type IS DISTINCT FROM b.type OR a.author_id IS DISTINCT FROM b.author_id
   OR a.author_name IS DISTINCT FROM b.author_name OR a.channel IS DISTINCT FROM b.channel
   OR a.publish_time IS DISTINCT FROM b.publish_time OR a.update_time IS DISTINCT FROM b.update_time
   OR a.tag IS DISTINCT FROM b.tag OR a.status IS DISTINCT FROM b.status
"""
)
