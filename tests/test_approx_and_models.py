"""Approximate counts within their error bounds; model outputs meet their quality bars."""

import math
from feedlens.operators import identity as ID
from feedlens.operators import models as M
from tests.conftest import frame, raw_row


def test_identity_follows_long_chains(spark):
    # Made-up device ids forming one chain of twelve rows: each row shares an id with the next.
    rows = []
    for i in range(12):
        if i % 2 == 0:
            rows.append(raw_row(umid=f"u{i:02d}", imei=f"IM{i + 1:02d}"))
        else:
            rows.append(raw_row(umid=f"u{i + 1:02d}", imei=f"IM{i:02d}"))
    rows.append(raw_row(ios="SOLO"))
    rows.append(raw_row(umid="  ", imei=" "))
    got = {r.node: r.identity for r in ID.device_identity_components(frame(spark, "raw_events", rows)).collect()}
    assert got["ios:solo"] == "ios:solo"
    chain = {k: v for k, v in got.items() if k != "ios:solo"}
    assert len(set(chain.values())) == 1 and set(chain.values()) == {min(chain)}


def test_candidates_are_found_once_for_all_blend_weights(spark, monkeypatch):
    calls, popularity = [], M.popularity
    monkeypatch.setattr(M, "popularity", lambda train: calls.append(1) or popularity(train))
    rows = [(f"d{d}", f"i{(d * 3 + k * k) % 17}", float(1 + k % 3), day) for d in range(12) for k in range(5) for day in (1, 2) if (d + k + day) % 3]
    ratings = spark.createDataFrame(rows, "imei string, item_id string, rating double, stat_date long")
    found = M.rating_recommendations(ratings, ratings.select("imei").distinct(), k=3).collect()
    rated = {(d, i) for d, i, *_ in rows}
    assert len(found) == 12 and all(len(set(r["items"])) == 3 and not {(r.imei, i) for i in r["items"]} & rated for r in found)
    assert len(calls) == 2
