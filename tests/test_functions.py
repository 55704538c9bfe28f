import math

from pyspark.sql import functions as F

from paysift.functions import (
    balance_anomaly_flag,
    half_even_percent_label,
    normalize_type,
    round_half_away,
    round_half_even,
)


def test_balance_flag_cases(spark):
    nan = float("nan")
    rows = [
        (1000.0, 250.0, 750.0, 0),
        (0.3, 0.1, 0.2, 1),  # rounding noise still flags
        (100.0, 50.0, 150.0, 1),  # a correct deposit still flags
        (None, 1.0, 1.0, 1),
        (nan, 1.0, nan, 1),
        (5.0, None, 5.0, 1),
    ]
    df = spark.createDataFrame(rows, "old double, amount double, new double, want int")
    got = df.select(balance_anomaly_flag("old", "amount", "new").alias("f"), "want").collect()
    assert [r.f for r in got] == [r.want for r in got]
    tolerant = df.select(balance_anomaly_flag("old", "amount", "new", tolerance=0.005).alias("f")).collect()
    assert [r.f for r in tolerant] == [0, 0, 1, 1, 1, 1]


def test_normalize_type_keeps_spaces_and_maps_unicode(spark):
    df = spark.createDataFrame([(" transfer",), ("Cash_Out ",), ("ｃａｓｈ＿ｉｎ",), (None,), ("straße",)], "t string")
    got = [r.u for r in df.select(normalize_type("t").alias("u")).collect()]
    assert got == [" TRANSFER", "CASH_OUT ", "ＣＡＳＨ＿ＩＮ", None, "STRASSE"]


def test_rounding(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (-0.125,)], "x double")
    out = df.select(round_half_even("x", 2).alias("e"), round_half_away("x", 2).alias("a")).collect()
    import pandas as pd

    assert [r.e for r in out] == pd.Series([0.125, 1.015, 2.675, -0.125]).round(2).tolist()
    assert [float(r.a) for r in out] == [0.13, 1.02, 2.68, -0.13]


def test_percent_label_zero_and_exact_halves(spark):
    df = spark.createDataFrame([(1, 31), (0, 0), (1, 0), (1, 2), (5, 195)], "fp bigint, tp bigint")
    got = [r.l for r in df.select(half_even_percent_label(F.col("fp"), F.col("fp") + F.col("tp")).alias("l")).collect()]
    assert got == ["3.12%", "0.00%", "100.00%", "33.33%", "2.50%"]
    assert math.isclose(5 / 200, 0.025)
