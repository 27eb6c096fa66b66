"""Jobs that must not depend on earlier jobs of a session, and rows at the edges of their rules."""

from conftest import frame, raw_row

from feedlens.functions.columns import numeric_version_gate
from feedlens.operators.breakdowns import position_ctr
from feedlens.streaming import jobs


def test_an_arm_called_app_stays_out_of_the_total(spark, arms):
    raw = frame(spark, "raw_events", [
        raw_row(umid=f"{k:032x}", name="content_exposure", arm=arm, content_id="1", position="3")
        for k, arm in enumerate(["app", "v_ctr2"])
    ])
    found = {(r.name, r.examples) for r in position_ctr(raw, arms, "20180702").collect()}
    assert found == {("app", 2), ("v_ctr2", 1)}


def test_long_version_parts_compare_as_integers(spark):
    cases = {"1.0." + "9" * 40: True, "0001.0.7": True, "1.0.7\n": None, "1.0.0": False, "1": False, "2": True}
    df = spark.createDataFrame([(v,) for v in cases], "v string")
    assert {r.v: r.ok for r in df.select("v", numeric_version_gate(df.v, "1.0.5").alias("ok")).collect()} == cases


def test_report_stream_has_days_without_counted_rows(spark, arms, workdir):
    rows = [
        raw_row(umid="a", name="content_exposure", arm="v_ctr2", content_id="1", pkg=pkg, stat=stat)
        for pkg, stat in (("0.0.1", "2018070210"), ("1.0.7", "2018070310"))
    ]
    frame(spark, "raw_events", rows[:1]).coalesce(1).write.parquet(f"{workdir}/t/raw_events.parquet")
    frame(spark, "raw_events", rows[1:]).coalesce(1).write.mode("append").parquet(f"{workdir}/t/raw_events.parquet")
    arms.write.parquet(f"{workdir}/t/report_arms.parquet")
    report = jobs.stream_daily_report(spark, f"{workdir}/t", max_files_per_trigger=1)
    assert {r.stat_date: r["count"] for r in report.groupBy("stat_date").count().collect()} == {20180702: 6, 20180703: 6}
