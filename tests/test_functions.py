"""Scalar functions against known vectors, including rounding ties and dirty input."""

from decimal import ROUND_HALF_EVEN, Context, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quotelake.functions import (
    currency_name,
    mul_price_rate,
    normalize_decimal,
    normalize_int,
    parse_timestamp,
    with_percent_change,
    rank_tier,
    short_number,
    to_money,
)
from quotelake.session import configure


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def test_normalize_int_from_text(spark):
    configure(spark)
    df = one_col(spark, ["0.314e3", None, "5.23e5", "0", "7389", "2.1", "-2.9"], "string")
    got = [r[0] for r in df.select(normalize_int("x", StringType())).collect()]
    assert got == [314, None, 523000, 0, 7389, 2, -2]


def test_normalize_int_nan_and_large(spark):
    configure(spark)
    df = one_col(spark, [float("nan"), 2.0**60 + 2.0**10, -0.5], "double")
    got = [r[0] for r in df.select(normalize_int("x")).collect()]
    assert got == [None, 2**60 + 2**10, 0]


def test_normalize_int_bad_text_raises(spark):
    configure(spark)
    df = one_col(spark, ["10", "abc", "30"], "string")
    with pytest.raises(Exception):
        df.select(normalize_int("x", StringType())).collect()


def test_normalize_int_overflow_raises(spark):
    configure(spark)
    df = one_col(spark, [1e30], "double")
    with pytest.raises(Exception):
        df.select(normalize_int("x")).collect()


def test_normalize_decimal_scale_4(spark):
    configure(spark)
    a = one_col(spark, ["3.14256789", "2", None, "0.00052"], "string")
    b = one_col(spark, ["1.535e-3", "2.5e-8", None, "30.987654321"], "string")
    got_a = [r[0] for r in a.select(normalize_decimal("x", 4, StringType())).collect()]
    got_b = [r[0] for r in b.select(normalize_decimal("x", 4, StringType())).collect()]
    assert got_a == [Decimal("3.1426"), Decimal("2.0000"), None, Decimal("0.0005")]
    assert got_b == [Decimal("0.0015"), Decimal("0.0000"), None, Decimal("30.9877")]


def test_normalize_decimal_half_even_on_doubles(spark):
    configure(spark)
    df = one_col(spark, [0.00025, 0.00035, 1.535e-3, float("nan"), None], "double")
    got = [r[0] for r in df.select(normalize_decimal("x", 4)).collect()]
    assert got == [Decimal("0.0002"), Decimal("0.0004"), Decimal("0.0015"), None, None]


def test_normalize_decimal_rounds_only_small_doubles(spark):
    configure(spark)
    values = [s * m * 10.0**e for e in range(-20, 15, 2) for m in (1.0, 1.2345678901234567, 9.999999999999998) for s in (1, -1)]
    got = [r[0] for r in one_col(spark, values, "double").select(normalize_decimal("x")).collect()]
    assert got == [Decimal(repr(v)).quantize(Decimal("1e-18"), ROUND_HALF_EVEN, Context(prec=38)) for v in values]


def test_normalize_decimal_bad_text_raises(spark):
    configure(spark)
    df = one_col(spark, ["abc", "123"], "string")
    with pytest.raises(Exception):
        df.select(normalize_decimal("x", 18, StringType())).collect()


def test_short_number_vectors(spark):
    configure(spark)
    values = [1520348589.0, 27244874229.0, 15432.0, 0.179627, None, 999.0, 1000.0, 1125.0, 2675.0,
              999999.0, -2500000.0, 3e12, 0.0, float("nan"), float("inf")]
    df = one_col(spark, values, "double")
    got = [r[0] for r in df.select(short_number("x")).collect()]
    assert got == ["1.52B", "27.24B", "15.43K", "0.18", "-", "999.00", "1.00K", "1.12K", "2.67K",
                   "1000.00K", "-2.50M", "3.00T", "0.00", "-", "-"]


def test_short_number_text(spark):
    configure(spark)
    df = one_col(spark, ["texto", "1500"], "string")
    assert [r[0] for r in df.select(short_number("x")).collect()] == ["-", "1.50K"]


def test_to_money_half_up(spark):
    configure(spark)
    df = one_col(spark, ["10", "10.123", "10.126", "3.456", "10.125", "-10.125", "texto", "1172,90", None], "string")
    got = [r[0] for r in df.select(to_money("x")).collect()]
    assert got == [Decimal("10.00"), Decimal("10.12"), Decimal("10.13"), Decimal("3.46"), Decimal("10.13"),
                   Decimal("-10.13"), None, None, None]


def test_currency_name(spark):
    configure(spark)
    df = one_col(spark, ["USD", "eur", " ArS ", "\tars\n", "XYZ", "", "pesos", None], "string")
    got = [r[0] for r in df.select(currency_name("x")).collect()]
    assert got == ["US Dollar", "Euro", "Argentine Peso", "Argentine Peso"] + ["Unknown currency"] * 4


def test_rank_tier_bounds(spark):
    configure(spark)
    df = one_col(spark, [0, 1, 10, 11, 20, 21, 50, 51, 100, 101, None, -3], "int")
    got = [r[0] for r in df.select(rank_tier("x")).collect()]
    assert got == ["TOP +100", "TOP 10", "TOP 10", "TOP 10-20", "TOP 10-20", "TOP 20-50", "TOP 20-50",
                   "TOP 50-100", "TOP 50-100", "TOP +100", "TOP +100", "TOP +100"]


def test_parse_timestamp_offsets(spark):
    configure(spark)
    df = one_col(spark, ["2025-01-01T10:00:00.123456Z", "2025-01-14T10:00:00-03:00", "2025-01-01T01:27:37+00:00",
                         None, ""], "string")
    got = [r[0] for r in df.select(parse_timestamp("x").cast("string")).collect()]
    assert got == ["2025-01-01 10:00:00.123456", "2025-01-14 13:00:00", "2025-01-01 01:27:37", None, None]


def test_parse_timestamp_bad_text_raises(spark):
    configure(spark)
    df = one_col(spark, ["yesterday"], "string")
    with pytest.raises(Exception):
        df.select(parse_timestamp("x")).collect()


def test_price_times_rate_keeps_precision(spark):
    configure(spark)
    df = spark.createDataFrame([(Decimal("0.000012345678"), Decimal("1450.55"))],
                               "p decimal(38,18), r decimal(16,2)")
    got = df.select(mul_price_rate("p", "r")).first()[0]
    assert got == Decimal("0.017908023222900000")


def test_percent_change_exact(spark):
    configure(spark)
    df = spark.createDataFrame(
        [(Decimal("1"), Decimal("3")), (Decimal("2"), Decimal("0")), (Decimal("2"), None),
         (Decimal("-11"), Decimal("110")), (Decimal("0.000000000001"), Decimal("0.000000000003")),
         (Decimal("1000000000"), Decimal("0.000000000001"))],
        "d decimal(38,18), b decimal(38,18)",
    )
    got = [r[0] for r in with_percent_change(df, "d", "b", "q").select("q").collect()]
    assert got == [Decimal("33.333333333333333333"), None, None, Decimal("-10.000000000000000000"),
                   Decimal("33.333333333333333333"), None]


def test_stack_columns_keeps_nulls_and_repeats(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "c1 string, c2 string")
    got = [r[0] for r in df.select(F.explode(F.array("c1", "c2")).alias("combined")).collect()]
    assert sorted(got, key=lambda v: (v is not None, v or "")) == [None, "a", "a", "b"]
