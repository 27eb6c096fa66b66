"""Stages that sessions reach, against a plain search over made-up sessions."""

import random

from conftest import frame, raw_row

from feedlens.operators.funnels import FUNNEL_MS, FUNNEL_STAGES, session_funnel

START = 1530500000000


def _event(session, name, minute, arm="v_ctr2", item="12", device="d1"):
    row = raw_row(umid=device, name=name, arm=arm, content_id=item, time=str(START + int(minute * 60_000)))
    if session is not None:
        row[1]["_session_"] = session
    return row


def _reached(spark, rows):
    return {(r.algo_v, r.stage): r.reached for r in session_funnel(frame(spark, "raw_events", rows)).collect()}


def test_stages_follow_each_other_within_the_limit(spark):
    rows = [
        # Complete, all at one time and given in the wrong order; the share has another arm.
        _event("a", "content_share", 0, "v_lr_v1"), _event("a", "video_play", 0), _event("a", "content_click", 0), _event("a", "content_exposure", 0),
        # Played before it was clicked.
        _event("b", "content_exposure", 0), _event("b", "video_play", 1), _event("b", "content_click", 2), _event("b", "content_share", 3),
        # The favourite comes 31 minutes after the first exposure, but 30 after the second.
        _event("c", "content_exposure", 0), _event("c", "channel_item_exposure", 1, "v_lr_v1"), _event("c", "content_click", 2),
        _event("c", "page_stay_time", 3), _event("c", "content_favorite", 31),
        # No session, and a click without an exposure.
        _event(None, "content_exposure", 0), _event("d", "content_click", 0),
    ]
    expected = {("v_ctr2", 1): 3, ("v_ctr2", 2): 3, ("v_ctr2", 3): 2, ("v_ctr2", 4): 1, **{("v_lr_v1", k): 1 for k in range(1, 5)}}
    assert _reached(spark, rows) == _reached(spark, rows * 3) == expected
    assert _reached(spark, rows[:0]) == {}


def test_equals_a_plain_search(spark):
    rng = random.Random(5)
    names = [name for names in FUNNEL_STAGES for name in names]
    rows = [_event(f"s{rng.randrange(40)}", rng.choice(names), rng.randrange(0, 80, 5), rng.choice(["x", "y"]), str(rng.randrange(1, 3))) for _ in range(700)]
    stage = {name: k for k, names in enumerate(FUNNEL_STAGES, 1) for name in names}
    groups = {}
    for _, infos, values, *_ in rows:
        groups.setdefault((infos["_session_"], values["content_id"]), []).append((stage[infos["_name_"]], int(infos["_time_"]), values["algoVersion"]))

    def depth(events, k, at, until):
        return max((depth(events, k + 1, t, until) for s, t, _ in events if s == k + 1 and at <= t <= until), default=k)

    expected = {(arm, k): 0 for arm in "xy" for k in range(1, 5)}
    for events in groups.values():
        for arm in "xy":
            best = max((depth(events, 1, t, t + FUNNEL_MS) for s, t, a in events if s == 1 and a == arm), default=0)
            for k in range(1, best + 1):
                expected[arm, k] += 1
    assert _reached(spark, rows) == expected
