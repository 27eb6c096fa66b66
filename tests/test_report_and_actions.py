"""Report and action table on a small hand-built day, including odd rows."""

import pytest

from feedlens.operators import actions as A
from feedlens.operators import report as R
from tests.conftest import frame, raw_row


@pytest.fixture
def day_events(spark):
    rows = [
        raw_row(umid="d1", name="content_exposure", arm="v_ctr2", content_id="1"),
        raw_row(umid="d1", name="channel_item_exposure", arm="v_ctr2", content_id="2"),
        raw_row(umid="d2", name="content_exposure", arm="v_ctr2", content_id="0", pkg="1.1.0"),
        raw_row(umid="d1", name="content_click", arm="v_ctr2", content_id="1"),
        raw_row(umid="d2", name="content_click", arm="v_ctr2", content_id="1", pkg="1.0.10"),
        raw_row(umid="d1", name="page_stay_time", arm="v_ctr2", content_id="1", page="Page_video_details", duration="12.7"),
        raw_row(umid=None, name="page_stay_time", arm="v_ctr2", content_id="1", page="page_main_command", duration="8"),
        raw_row(umid="d1", name="page_stay_time", arm="v_ctr2", content_id="1", page="page_settings", duration="99"),
        raw_row(umid="d1", name="content_exposure", arm="v_lr_v1", content_id="abc"),
        raw_row(umid="d3", name="content_exposure", arm="", content_id="3"),
        raw_row(umid=None, name="content_exposure", arm="welfare_v1", content_id="3"),
        raw_row(umid="d3", name="app_error", arm="null", content_id="3"),
        # Odd rows: another day, an old client, a case variant of the click event.
        raw_row(umid="d9", name="content_click", arm="v_ctr2", content_id="1", stat="2018070310"),
        raw_row(umid="d9", name="content_exposure", arm="v_ctr2", content_id="1", pkg="1.0.6"),
        raw_row(umid="d9", name="Content_Click", arm="v_ctr2", content_id="1"),
    ]
    return frame(spark, "raw_events", rows)


def test_daily_report(day_events, arms):
    got = {r.name: r for r in R.daily_ab_report(day_events, arms, "20180702").collect()}
    assert list(got) == ["v_ctr2", "v_lr_v1", "welfare_v1", "cartoon_v1", "animation_v1", "app"]
    v = got["v_ctr2"]
    assert (v.pv, v.pv_device, v.uv, v.uv_device, v.duration) == (3, 2, 1, 1, 20)
    assert v.pv_ctr == pytest.approx(1 / 3) and v.uv_ctr == 0.5 and v.duration_pp == 10.0
    lr = got["v_lr_v1"]
    assert (lr.pv, lr.pv_device, lr.uv, lr.uv_device, lr.duration) == (1, 1, -1, -1, -1)
    assert (lr.pv_ctr, lr.uv_ctr, lr.duration_pp) == (-1.0, -1.0, -1.0)
    w = got["welfare_v1"]
    assert (w.pv, w.pv_device, w.uv) == (0, 0, -1) and w.pv_ctr is None
    for arm in ("cartoon_v1", "animation_v1"):
        a = got[arm]
        assert (a.pv, a.uv, a.duration, a.pv_ctr, a.uv_ctr, a.duration_pp) == (-1, -1, -1, 1.0, 1.0, 1.0)
    app = got["app"]
    assert (app.pv, app.pv_device, app.uv, app.uv_device, app.duration) == (5, 3, 1, 1, 20)
    assert app.duration_pp == pytest.approx(20 / 3)


def test_report_without_rows_has_six_rows(day_events, arms):
    got = {r.name: r for r in R.daily_ab_report(day_events, arms, "20170101").collect()}
    assert len(got) == 6
    assert (got["app"].pv, got["app"].uv, got["app"].duration) == (0, 0, -1)
    assert got["v_ctr2"].pv == -1
    assert got["app"].pv_ctr is None


def test_report_parts(day_events, arms):
    exp = {r.name: (r.pv, r.pv_device) for r in R.exposure_stats(day_events, arms, "20180702").collect()}
    assert exp == {"app": (5, 3), "v_ctr2": (3, 2), "v_lr_v1": (1, 1), "welfare_v1": (0, 0)}
    clk = {r.name: (r.uv, r.uv_device) for r in R.click_stats(day_events, arms, "20180702").collect()}
    assert clk == {"app": (1, 1), "v_ctr2": (1, 1)}
    dw = {r.name: r.duration for r in R.dwell_stats(day_events, arms, "20180702").collect()}
    assert dw == {"app": 20, "v_ctr2": 20}


def test_normalize_actions(day_events, rules):
    got = sorted(
        (r.imei, r.algo_v, r.content_id, r.actions, r.actions_value)
        for r in A.normalize_actions(day_events, rules, "20180702").collect()
    )
    assert got == sorted([
        ("d1", "v_ctr2", "1", "content_exposure", "1:1"),
        ("d1", "v_ctr2", "2", "channel_item_exposure", "null"),
        ("d1", "v_ctr2", "1", "content_click", "1:1"),
        ("d1", "v_ctr2", "1", "page_stay_time", "Page_video_details:12.7"),
        ("d1", "v_ctr2", "1", "page_stay_time", "page_settings:99"),
        ("d3", "unk", "3", "content_exposure", "3:1"),
        ("d3", "unk", "3", "app_error", "null"),
        ("d9", "v_ctr2", "1", "Content_Click", "null"),
    ])


def test_action_statistics(day_events, rules, arms):
    actions = A.normalize_actions(day_events, rules, "20180702")
    share = {r.algo_v: (r.n, r.share) for r in A.arm_action_share(actions).collect()}
    assert share["v_ctr2"][0] == 6 and share["unk"][0] == 2
    assert sum(s for _, s in share.values()) == pytest.approx(1.0)
    ctr = {r.algo_v: (r.pv_ctr, r.uv_ctr) for r in A.ctr_from_actions(actions, arms).collect()}
    assert ctr["v_ctr2"] == (0.5, 1.0)
    assert ctr["v_lr_v1"] == (None, None) and len(ctr) == 5
    assert A.identified_action_count(actions).first().n == 8
    counts = {r.actions: (r.n, r.total) for r in A.action_type_counts(actions, arms).collect()}
    assert sum(n for n, _ in counts.values()) == 6 and {t for _, t in counts.values()} == {6}


def test_repeated_rows_stay(spark, rules):
    row = raw_row(umid="d1", name="content_exposure", arm="v_ctr2", content_id=" 12")
    df = frame(spark, "raw_events", [row, row])
    got = A.normalize_actions(df, rules, "20180702").collect()
    assert len(got) == 2 and got[0].content_id == " 12" and got[0].actions_value == " 12:1"
