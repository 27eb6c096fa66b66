"""Opt-in behaviours: numeric client versions, takedowns after the choice, NULL defaults."""

from feedlens.operators import actions as A
from feedlens.operators import items as I
from feedlens.operators import report as R
from tests.conftest import frame, raw_row


def test_numeric_version_order(spark, arms, rules):
    rows = [
        raw_row(umid="d1", name="content_exposure", arm="v_ctr2", content_id="1", pkg="1.0.10"),
        raw_row(umid="d2", name="content_exposure", arm="v_ctr2", content_id="1", pkg="1.0.7"),
        raw_row(umid="d3", name="content_exposure", arm="v_ctr2", content_id="1", pkg="1.0.x"),
    ]
    raw = frame(spark, "raw_events", rows)
    # As text, '1.0.x' passes and '1.0.10' fails; by number it is the other way round.
    text = {r.imei for r in A.normalize_actions(raw, rules, "20180702").collect()}
    numeric = {r.imei for r in A.normalize_actions(raw, rules, "20180702", version_order="numeric").collect()}
    assert text == {"d2", "d3"} and numeric == {"d1", "d2"}
    report = {r.name: r.pv for r in R.daily_ab_report(raw, arms, "20180702", version_order="numeric").collect()}
    assert report["app"] == 2 and report["v_ctr2"] == 2


def test_missing_none_leaves_nulls(spark, arms):
    raw = frame(spark, "raw_events", [raw_row(umid="d1", name="content_exposure", arm="v_ctr2", content_id="1")])
    got = {r.name: r for r in R.daily_ab_report(raw, arms, "20180702", missing=None).collect()}
    assert got["v_lr_v1"].pv is None and got["v_lr_v1"].pv_ctr is None
    assert got["v_ctr2"].pv == 1 and got["app"].uv == 0


def test_honor_takedowns(spark):
    log = frame(spark, "item_log", [
        ("i2", "video", "a1", "n", "ch1", "2018-07-01 10:00:00", "2018-07-01 10:00:00", "g:1:x", "1", "2018070110"),
        ("i2", "video", "a1", "n", "ch1", "2018-07-03 10:00:00", "2018-07-03 10:00:00", "g:1:x", "0", "2018070310"),
        ("i3", "video", "a1", "n", "ch1", "2018-07-01 10:00:00", "2018-07-01 10:00:00", "g:1:x", "1", "2018070110"),
    ])
    assert sorted(r.content_id for r in I.latest_item_versions(log, "20180715000000").collect()) == ["i2", "i3"]
    kept = I.latest_item_versions(log, "20180715000000", honor_takedowns=True).collect()
    assert [r.content_id for r in kept] == ["i3"]
