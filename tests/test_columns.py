"""Column expressions on dirty values."""

from pyspark.sql import functions as F

from feedlens.functions.columns import (
    digits_only,
    int_part,
    is_nonzero_number,
    numeric_version_gate,
    strip_control,
    version_gate,
)


def test_int_part(spark):
    df = spark.createDataFrame(
        [("12.7",), ("-5",), (" 8 ",), ("NaN",), ("",), (None,), ("1e3",), ("99999999999999999999",), ("+3.",)],
        "s string",
    )
    got = [r[0] for r in df.select(int_part(F.col("s"))).collect()]
    assert got == [12, -5, 8, None, None, None, None, None, 3]


def test_nonzero_number(spark):
    df = spark.createDataFrame([("0",), ("0.0",), ("undefined",), (" 12",), ("\t7",), (None,), ("abc",)], "s string")
    got = [r[0] for r in df.select(is_nonzero_number(F.col("s"))).collect()]
    assert got == [False, False, False, True, True, False, False]


def test_strip_control_removes_tabs_and_nuls(spark):
    df = spark.createDataFrame([("\t a b \x00",), ("  ",), (None,)], "s string")
    got = [r[0] for r in df.select(strip_control(F.col("s"))).collect()]
    assert got == ["a b", "", None]


def test_version_gates(spark):
    df = spark.createDataFrame([("1.0.7",), ("1.0.10",), ("1.0.6",), ("1.1",), ("",), (None,), ("1.x.0",), ("2",)], "v string")
    got = df.select(version_gate(F.col("v")).alias("t"), numeric_version_gate(F.col("v")).alias("n")).collect()
    assert [r.t for r in got] == [True, False, False, True, False, False, True, True]
    assert [r.n for r in got] == [True, True, False, True, None, None, None, True]


def test_digits_only(spark):
    df = spark.createDataFrame([("2018-07-01 10:00:00",), ("2018/07/01 10:00",), ("bad",)], "s string")
    assert [r[0] for r in df.select(digits_only(F.col("s"))).collect()] == ["20180701100000", "201807011000", ""]
