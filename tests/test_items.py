"""Author bans, item versions, tags and the pool on hand-built logs."""

import pytest
from pyspark.sql import functions as F

from feedlens.operators import items as I
from tests.conftest import frame


@pytest.fixture
def author_status(spark):
    return frame(spark, "author_status", [
        ("a1", "2", "9"),        # older, though greater as text
        ("a1", "1", "10"),       # reinstated
        ("a2", "1", "10"),       # older
        (" a2 ", "0", "20"),     # trimmed, banned
        ("a3", "1", "5"),        # tie
        ("a3", "2", "5"),        # the ban wins the tie
        ("a4", None, "7"),       # ignored
        ("a5", "x", "7"),        # dropped
        ("a6", " 1", "7"),       # padded status: dropped
        ("a3", "2", "5"),        # exact repeat
    ])


@pytest.fixture
def ban_list(spark):
    return frame(spark, "ban_list", [("author", "a9"), ("tag", "3"), ("tag", "107")])


def _item(cid, author, publish, tag, status, stat):
    return (cid, "video", author, "name", "ch1", publish, publish, tag, status, stat)


@pytest.fixture
def item_log(spark):
    return frame(spark, "item_log", [
        _item("i1", "a1", "2018-07-01 10:00:00", "g:1:old", "1", "2018070110"),
        _item(" i1", "a1", "2018-07-02 10:00:00", "g:1:new", "1", "2018070210"),
        _item("i2", "a1", "2018-07-01 10:00:00", "g:1:x", "1", "2018070110"),
        _item("i2", "a1", "2018-07-03 10:00:00", "g:1:x", "0", "2018070310"),
        _item("i3", "a1", "2018-07-01 10:00:00", "g:1:x", "1", "2018070110"),
        _item("i3", "a1", "2018-08-01 10:00:00", "g:1:x", "1", "2018070210"),
        _item("i4", "a2", "2018-07-01 10:00:00", "g:1:x", "1", "2018070110"),
        _item("i5", " a2", "2018-07-01 10:00:00", "g:1:x", "1", "2018070110"),
        _item("i6", "a1", "2018-07-01 10:00:00", "g:1:x,t:3:y", "1", "2018070110"),
        _item("i7", "a1", "2018-07-01 10:00:00", "t:3:", "1", "2018070110"),
        _item("i8", "a1", "2018-07-01 10:00:00", "t:3:y::", "1", "2018070110"),
        _item("i9", "a1", "2018", "g:1:x", "1", "2018070110"),
        _item("i10", "a1", "2018-04-14 23:00:00", "g:1:x", "1", "2018041423"),
        _item("i11", "a1", "2018-07-01 10:00:00", None, "1", "2018070110"),
        _item("i12", "a1", "2018/07/01 10:00:00", "", " 1", "2018070110"),
        _item(None, "a1", "2018-07-01 10:00:00", "g:1:x", "1", "2018070110"),
    ])


AS_OF = "20180715000000"


def test_latest_author_status_and_bans(author_status, ban_list):
    latest = {r.author_id: (r.author_status, r.update_time) for r in I.latest_author_status(author_status).collect()}
    assert latest == {"a1": (1, 10), "a2": (0, 20), "a3": (2, 5)}
    banned = sorted(r.author_id for r in I.banned_authors(I.latest_author_status(author_status), ban_list).collect())
    assert banned == ["a2", "a3", "a9"]


def test_pool(author_status, ban_list, item_log):
    versions = I.latest_item_versions(item_log, AS_OF)
    banned = I.banned_authors(I.latest_author_status(author_status), ban_list)
    pool = {r.content_id: r for r in I.item_pool(versions, banned, ban_list, AS_OF).collect()}
    assert sorted(pool) == ["i1", "i11", "i12", "i2", "i5", "i7"]
    assert pool["i1"].tag == "g:1:new" and pool["i1"].publish_time == "20180702100000"
    counts = I.item_pool_counts(versions, banned, ban_list, AS_OF).first()
    assert (counts.before_tag_filter, counts.after_tag_filter) == (8, 6)


def test_tags(item_log):
    versions = I.latest_item_versions(item_log, AS_OF)
    tags = sorted(tuple(r) for r in I.item_tags(versions).where(F.col("content_id").isin("i6", "i7", "i8")).collect())
    assert tags == [("i6", "g#1", "1", "x"), ("i6", "t#3", "3", "y"), ("i8", "t#3", "3", "y")]


def test_rejections_match_pool(author_status, ban_list, item_log):
    window_rows = I.item_lookback_window(item_log, AS_OF)
    versions = I.newest_versions(window_rows)
    banned = I.banned_authors(I.latest_author_status(author_status), ban_list)
    out = {r.content_id: r.outcome for r in I.item_pool_rejections(window_rows, banned, ban_list, AS_OF).collect()}
    assert out["i3"] == "future" and out["i4"] == "banned_author" and out["i6"] == "banned_tag"
    assert out["i8"] == "banned_tag" and out["i9"] == "bad_time" and "i10" not in out
    pool = {r.content_id for r in I.item_pool(versions, banned, ban_list, AS_OF).collect()}
    assert {k for k, v in out.items() if v == "in_pool"} == pool


def test_pool_diff(spark, author_status, ban_list, item_log):
    banned = I.banned_authors(I.latest_author_status(author_status), ban_list)
    a = I.item_pool(I.latest_item_versions(item_log, "20180701120000"), banned, ban_list, "20180701120000")
    b = I.item_pool(I.latest_item_versions(item_log, AS_OF), banned, ban_list, AS_OF)
    diff = {r.content_id: r.change for r in I.item_pool_diff(a, b).collect()}
    assert diff["i1"] == "added"
    assert all(v in ("added", "removed", "changed") for v in diff.values())


def test_one_scan_diff_equals_two_pools(author_status, ban_list, item_log):
    banned = I.banned_authors(I.latest_author_status(author_status), ban_list)
    a, b = "20180701120000", AS_OF
    two = I.item_pool_diff(
        I.item_pool(I.latest_item_versions(item_log, a), banned, ban_list, a),
        I.item_pool(I.latest_item_versions(item_log, b), banned, ban_list, b),
    )
    one = I.item_pool_diff_of(I.pools_of_two_times(item_log, banned, ban_list, a, b))
    assert sorted(tuple(r) for r in one.collect()) == sorted(tuple(r) for r in two.collect())


def test_drop_banned_tags(ban_list, item_log):
    versions = I.latest_item_versions(item_log, AS_OF)
    kept = {r.content_id for r in I.drop_banned_tags(versions, ban_list).collect()}
    flagged = {r.content_id for r in I.banned_tag_items(versions, ban_list).collect()}
    assert kept == {r.content_id for r in versions.collect()} - flagged
    assert "i6" in flagged and "i8" in flagged and "i7" in kept and "i11" in kept
