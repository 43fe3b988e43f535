"""Conversions and percentages against Python's decimals, from tiny to very large."""

from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

from quotelake.functions.numbers import mul_price_rate, percent_change

EXACT = Context(prec=120, rounding=ROUND_HALF_UP)
PLACES = Decimal("1e-18")
LARGEST = Decimal(10) ** 20
PRICES = [Decimal(x) for x in ("1e-18", "3e-18", "0.000000123456789012", "1", "66.666666666666666667", "1500000000.123456789012345678", "200000000000.5", "1e12", "-7.25")]


def rounded(x):
    x = EXACT.quantize(x, PLACES)
    return x if abs(x) < LARGEST else None


def test_converted_prices_are_exact(spark):
    rates = [Decimal(x) for x in ("0.01", "1172.95", "99999999.99", "100000000.00")]
    rows = list(product(PRICES, rates))
    df = spark.createDataFrame(rows, "p decimal(38,18), r decimal(16,2)").withColumn("x", mul_price_rate("p", "r"))
    for p, r, x in df.collect():
        assert x == rounded(EXACT.multiply(p, r)), (p, r)


def test_percentages_are_exact(spark):
    rows = list(product(PRICES, [*PRICES, Decimal(0)]))
    df = spark.createDataFrame(rows, "d decimal(38,18), b decimal(38,18)").withColumn("x", percent_change("d", "b"))
    for d, b, x in df.collect():
        assert x == (rounded(EXACT.divide(d * 100, b)) if b else None), (d, b)


def test_percentages_are_exact_around_changes_of_one_and_baselines_of_a_hundred(spark):
    changes = [Decimal(x) for x in ("0", "0.999999999999999999", "-0.999999999999999999", "1.000000000000000001", "0.123456789012345678")]
    baselines = [Decimal(x) for x in ("1e-18", "-3e-18", "0.7", "99.999999999999999999", "100", "-100.000000000000000001")]
    df = spark.createDataFrame(list(product(changes, baselines)), "d decimal(38,18), b decimal(38,18)").withColumn("x", percent_change("d", "b"))
    for d, b, x in df.collect():
        assert x == rounded(EXACT.divide(d * 100, b)), (d, b)


def test_very_large_operands_do_not_stop_the_job(spark):
    df = spark.createDataFrame([(Decimal("1e15"), Decimal("2e15"))], "d decimal(38,18), b decimal(38,18)")
    assert df.select(percent_change("d", "b")).first()[0] == 50


def _snapshots():
    from .conftest import data_root

    return f"{data_root()}/sf0.001/quote_snapshots.parquet"
