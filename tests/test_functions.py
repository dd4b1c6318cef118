"""Column functions: the published rule examples and edge cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.functions.parsing import lenient_decimal, lenient_int, lenient_timestamp, parse_flag, zone_default, zone_id
from farebox.functions.trips import basic_validity_flag, payment_label, tip_percentage


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


@pytest.mark.parametrize(
    "row, expected",
    [
        ((1, 2.5, 14.0, 18.4), True),
        ((0, 2.5, 14.0, 18.4), False),
        ((1, 0.0, 14.0, 18.4), False),
        ((1, 2.5, -1.0, 18.4), False),
        ((1, 2.5, 14.0, None), False),
        ((1, 500.01, 14.0, 18.4), True),
        ((8, 0.01, 0.0, 0.0), True),
        ((9, 1.0, 1.0, 1.0), False),
        ((None, 1.0, 1.0, 1.0), False),
    ],
)
def test_basic_validity_flag(spark, row, expected):
    df = spark.createDataFrame([row], "p int, d double, f double, t double")
    got = df.select(basic_validity_flag(F.col("p"), F.col("d"), F.col("f"), F.col("t"))).first()[0]
    assert got is expected


@pytest.mark.parametrize(
    "tip, fare, expected",
    [(2.5, 10.0, 25.0), (2.5, 0.0, 0.0), (None, 10.0, None), (None, 0.0, 0.0), (1.0, None, 0.0),
     (-1.0, 10.0, -10.0), (1.0, 32.0, 3.13)],
)
def test_tip_percentage(spark, tip, fare, expected):
    df = spark.createDataFrame([(tip, fare)], "tip double, fare double")
    assert df.select(tip_percentage(F.col("tip"), F.col("fare"))).first()[0] == expected


def test_payment_label(spark):
    df = one_column(spark, [1, 2, 3, 4, 5, 6, 0, 99, None], "int")
    got = [r[0] for r in df.select(payment_label(F.col("v"))).collect()]
    assert got == ["Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip", "Unknown", "Unknown",
                   "Unknown"]


def test_payment_label_of_text_codes(spark):
    df = one_column(spark, ["2", "1.0"], "string")
    got = [r[0] for r in df.select(payment_label(F.col("v"))).collect()]
    assert got == ["Cash", "Unknown"]


def test_lenient_int(spark):
    values = ["1.0", "-1.9", "1e2", "", None, "abc", "#N/A", "--", "1..5", " 7 ", "99999999999", "NaN"]
    parsed = lenient_int(F.col("v"))
    rows = one_column(spark, values, "string").select(parsed.value, parsed.malformed).collect()
    assert [r[0] for r in rows] == [1, -1, 100, None, None, None, None, None, None, 7, None, None]
    assert [r[1] for r in rows] == [False, False, False, False, False, True, True, True, True, False, True, True]


def test_lenient_decimal(spark):
    parsed = lenient_decimal(F.col("v"), 12, 2)
    rows = one_column(spark, ["2.675", "-2.675", "", "abc", "12.345"], "string").select(
        parsed.value, parsed.malformed
    ).collect()
    assert [r[0] for r in rows] == [Decimal("2.68"), Decimal("-2.68"), None, None, Decimal("12.35")]
    assert [r[1] for r in rows] == [False, False, False, True, False]


def test_lenient_timestamp(spark):
    parsed = lenient_timestamp(F.col("v"))
    values = ["2023-01-01T00:00:01.999", "2023-01-05 08:12:33", "2023-02-30 10:00:00", "", "abc"]
    rows = one_column(spark, values, "string").select(parsed.value, parsed.malformed).collect()
    assert [r[0] for r in rows] == [dt.datetime(2023, 1, 1, 0, 0, 1), dt.datetime(2023, 1, 5, 8, 12, 33), None, None,
                                    None]
    assert [r[1] for r in rows] == [False, False, True, False, True]


def test_flag_length(spark):
    parsed = parse_flag(F.col("v"))
    rows = one_column(spark, ["Y", "", "X" * 11], "string").select(parsed.value, parsed.malformed).collect()
    assert [(r[0], r[1]) for r in rows] == [("Y", False), (None, False), ("X" * 11, True)]


def test_zone_id_and_defaults(spark):
    rows = one_column(spark, ["007", " 12 ", "1.0", "", "x", None], "string").select(
        zone_id(F.col("v")), zone_default(F.col("v"), "Unknown")
    ).collect()
    assert [r[0] for r in rows] == [7, 12, None, None, None, None]
    assert [r[1] for r in rows] == ["007", " 12 ", "1.0", "Unknown", "x", "Unknown"]
