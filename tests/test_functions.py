"""Column functions on made-up edge values."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradelake.functions import columns as C


def _one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr.alias("x")).collect()]


def test_short_label_cuts_at_first_comma_and_trims_unicode_space(spark):
    data = [
        ("Café verde , não torrado",),
        ("Soja; triturada, a granel",),
        (", sem prefixo",),
        (" \tSoybeans  ",),
        ("sem vírgula",),
        (None,),
    ]
    got = _one(spark, C.short_label("s"), data, "s string")
    assert got == ["Café verde", "Soja; triturada", "", "Soybeans", "sem vírgula", None]
    assert all("," not in g for g in got if g is not None)


def test_geo_code_keeps_null(spark):
    assert _one(spark, C.geo_code("s"), [("SP",), (None,)], "s string") == ["BR-SP", None]


def test_null_tokens_and_money(spark):
    data = [(t,) for t in ("", "NA", "N/A", "NULL", "null", "NaN", "None")]
    assert _one(spark, C.money("v"), data, "v string") == [None] * 7
    # Only the exact tokens mean NULL: a lower-case "na" is no number and fails.
    with pytest.raises(Exception):
        _one(spark, C.money("v"), [("na",)], "v string")
    assert _one(spark, C.money("v"), [(" 12.5 ",), ("0",)], "v string") == [Decimal("12.50"), Decimal("0.00")]
    assert _one(spark, C.try_money("v"), [("abc",), ("3",)], "v string") == [None, Decimal("3.00")]


def test_hhi_rounds_exact_halves_up(spark):
    # Shares 101/200 and 99/200: 2550.25 + 2450.25 = 5000.5, which rounds to 5001.
    df = spark.createDataFrame([(Decimal("101.00"),), (Decimal("99.00"),)], "e decimal(18,2)")
    out = df.agg(
        F.sum(C.cents("e") * C.cents("e")).alias("s2"), F.sum(C.cents("e")).alias("t")
    ).select(C.hhi_from_sums("s2", "t")).first()[0]
    assert out == 5001
    zero = spark.createDataFrame([(Decimal("0.00"),)], "e decimal(18,2)")
    out0 = zero.agg(F.sum(C.cents("e") * C.cents("e")).alias("s2"), F.sum(C.cents("e")).alias("t")).select(
        C.hhi_from_sums("s2", "t")
    ).first()[0]
    assert out0 is None


def test_safe_ratio_and_year_start(spark):
    df = spark.createDataFrame([(1, 0, 2020), (1, 4, 1997)], "a int, b int, y bigint")
    rows = df.select(C.safe_ratio("a", "b").alias("r"), C.year_start_date("y").alias("d")).collect()
    assert rows[0]["r"] is None and rows[1]["r"] == 0.25
    assert str(rows[0]["d"]) == "2020-01-01"


def test_numbers_are_judged_as_written(spark):
    texts = ["0.004", "12345678901234567", "0", "-0.00", ".0", "1e3", " 7 ", "0e5", "1,5", "abc", ".", "1-2", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = [tuple(r) for r in rows.orderBy("i").select(C.is_number("v"), C.is_zero("v")).collect()]
    assert got == [(True, t in ("0", "-0.00", ".0", "0e5")) for t in texts[:8]] + [(False, False)] * 4 + [(None, None)]
