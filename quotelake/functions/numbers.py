"""Numeric normalisation and formatting.

The feed sends floating-point numbers; the warehouse stores exact decimals and
whole numbers. The conversions below follow the decimal text of each double
(its shortest round-trip representation), not its binary expansion.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StringType



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _not_nan(c: Column) -> Column:
    """The double value with NaN turned into null."""
    return F.nanvl(c, F.lit(None).cast("double"))


def normalize_decimal(c, scale: int = 18, source_type=DoubleType()) -> Column:
    """A number as ``decimal(38, scale)``, rounded half-even at ``scale`` places.

    Doubles are rounded on their shortest decimal text, so 0.00025 at four
    places gives 0.0002 and 0.00035 gives 0.0004. Null and NaN give null. Text
    input is read as an exact decimal first; text that is not a number, a
    value too wide for the target type, or infinity raises an error (ANSI).
    """
    c = _col(c)
    target = DecimalType(38, scale)
    if isinstance(source_type, StringType):
        # 38 digits leave room for 14 integer digits at 24 places.
        exact = c.cast(DecimalType(38, max(24, scale)))
        return F.bround(exact, scale).cast(target)
    if isinstance(source_type, DecimalType):
        return F.bround(c, scale).cast(target)
    x = _not_nan(c.cast("double"))
    # The text of a double has at most 17 digits, so from this size on there is nothing to round, which is slow.
    return F.when(F.abs(x) >= F.lit(float(f"1e{16 - scale}")), x).otherwise(F.bround(x, scale)).cast(target)


def normalize_int(c, source_type=DoubleType()) -> Column:
    """A number as ``bigint``, truncated toward zero through its double value.

    Accepts scientific notation in text. Above 2^53 the double's own integer
    value is kept. Null and NaN give null; text that is not a number or a value
    outside the bigint range raises an error (ANSI).
    """
    c = _col(c)
    return _not_nan(c.cast("double")).cast("long")


_SUFFIXES = [(1e12, "T"), (1e9, "B"), (1e6, "M"), (1e3, "K")]


def _two_decimals(x: Column) -> Column:
    # The pattern form prints the correctly rounded value without grouping
    # separators; the integer-argument form would add thousands separators.
    return F.call_function("format_number", x, F.lit("0.00"))


def short_number(c) -> Column:
    """Short label of a number: 1.52B, 27.24B, 15.43K, 0.18, -2.50M.

    The suffix is picked on the absolute value before rounding, so 999999
    gives 1000.00K. Null, NaN, infinity and text that is not a number give "-".
    """
    x = _col(c).try_cast("double")
    ax = F.abs(x)
    label = F.when(x.isNull() | F.isnan(x) | (ax == float("inf")), F.lit("-"))
    for bound, suffix in _SUFFIXES:
        label = label.when(ax >= F.lit(bound), F.concat(_two_decimals(x / F.lit(bound)), F.lit(suffix)))
    return label.otherwise(_two_decimals(x))


def to_money(c, source_type=None) -> Column:
    """A value as ``decimal(16,2)``, rounded half-up; null when it is not a number.

    Doubles go through their shortest decimal text, so 10.125 gives 10.13.
    Text such as "1172,90" gives null rather than an error.
    """
    c = _col(c)
    if isinstance(source_type, (DoubleType, FloatType)):
        c = F.when(~F.isnan(c), c.cast("string"))
    elif source_type is not None:
        c = c.cast("string")
    return c.try_cast("decimal(16,2)")


def _from_units(units: Column) -> Column:
    """A whole number of 10^-18 as ``decimal(38,18)``, by way of its digits."""
    # Spark's sign changes keep only 34 digits, so the sign is taken off the text.
    digits = F.lpad(F.translate(units.cast("string"), "-", ""), 38, "0")
    sign = F.when(units < 0, "-").otherwise("")
    return F.concat(sign, F.substring(digits, 1, 20), F.lit("."), F.substring(digits, 21, 18)).cast(DecimalType(38, 18))


def mul_price_rate(price, rate) -> Column:
    """price x rate, exact, half-up to 18 places, as ``decimal(38,18)``; null
    only when the product does not fit.

    Spark would cut a ``decimal(38,18) * decimal(16,2)`` product to 6 places, so
    the price's whole part and fraction are multiplied apart: both products are
    exact, and only the fraction's needs rounding. Their sum has room for 19
    whole digits; the rare larger product is put together in units of 10^-18.
    """
    p = _col(price).cast(DecimalType(38, 18))
    r = _col(rate).cast(DecimalType(16, 2))
    whole = F.when(p < 0, F.ceil(p)).otherwise(F.floor(p)).cast(DecimalType(20, 0))
    large = (whole * r).cast(DecimalType(37, 2))
    small = ((p % _dec(1, 1)).cast(DecimalType(18, 18)) * r).cast(DecimalType(33, 18))
    fits = large.try_cast(DecimalType(21, 2)) + small.cast(DecimalType(32, 18))
    cents = (large * _dec(100, 3)).cast(DecimalType(38, 0))
    units = F.call_function("try_multiply", cents, _dec(10**16, 17)).try_cast(DecimalType(38, 0))
    rest = (small * _dec(10**18, 19)).try_cast(DecimalType(38, 0))
    return F.coalesce(fits.cast(DecimalType(38, 18)), _from_units(F.try_add(units, rest)))


def price_delta(price, base) -> Column:
    """price - base, exact, as ``decimal(38,18)``."""
    p = _col(price).cast(DecimalType(37, 18))
    b = _col(base).cast(DecimalType(37, 18))
    return (p - b).cast(DecimalType(38, 18))


def _dec(v: int, digits: int) -> Column:
    return F.lit(str(v)).cast(DecimalType(digits, 0))


def percent_change(delta, base) -> Column:
    """delta / base x 100, half-up to 18 places, as ``decimal(38,18)``; null
    when base is null or zero, or when the percentage does not fit.

    Spark's decimal division keeps at most 38 digits in total and gives up
    scale to fit, which would cut this quotient short of 18 places for small
    baselines. It is done instead as exact long division on whole numbers
    (both operands scaled by 10^18): the integer part, three blocks of six
    decimals from exact remainders, then half-up on the last remainder. The
    blocks come from a fold over their numbers, so each remainder is computed
    once and the generated code stays small. Operands from 10^14 on leave no
    room for this; their percentage is Spark's own quotient, with fewer decimals.

    Most prices need none of it: a change below 1 leaves a single division room
    for 18 places. Spark rounds at 38 places first, which cannot change the
    result for baselines below 100.
    """
    whole = DecimalType(38, 0)
    e18, e6 = _dec(10**18, 19), _dec(10**6, 7)
    d = _col(delta).cast(DecimalType(38, 18))
    b = _col(base).cast(DecimalType(38, 18))
    limit = _dec(10**14, 15)
    exact = (b != 0) & (F.abs(b) < limit) & (F.abs(d) < limit)
    n = F.when(exact, ((F.abs(d) * e18).cast(whole) * _dec(100, 3)).cast(whole))
    m = F.when(exact, (F.abs(b) * e18).cast(whole))
    r = (n % m).cast(whole)
    # (n - n % m) / m is a whole number, so the 6-place decimal quotient is exact.
    quotient = F.try_divide((n - r).cast(whole), m).try_cast(DecimalType(32, 0))

    def next_block(state, _):
        step = (state["rest"] * e6).cast(whole)
        rest = (step % m).cast(whole)
        block = F.try_divide((step - rest).cast(whole), m).cast(DecimalType(7, 0))
        return F.struct(rest.alias("rest"), (state["decimals"] * e6 + block).cast(DecimalType(19, 0)).alias("decimals"))

    def rounded(state):
        up = F.when(state["rest"] * _dec(2, 1) >= m, _dec(1, 1)).otherwise(_dec(0, 1))
        return (state["decimals"] + up).cast(DecimalType(19, 0))

    start = F.struct(r.alias("rest"), _dec(0, 1).cast(DecimalType(19, 0)).alias("decimals"))
    decimals = F.aggregate(F.array(*map(F.lit, range(3))), start, next_block, rounded)
    # Both parts get the sign while they are short: Spark's sign changes keep only 34 digits.
    quotient, decimals = (F.when((d < 0) == (b < 0), x).otherwise(-x) for x in (quotient, decimals))
    places = (decimals * F.lit("0.000000000000000001").cast(DecimalType(18, 18))).cast(DecimalType(19, 18))
    fits = (quotient.try_cast(DecimalType(19, 0)).cast(DecimalType(37, 18)) + places).cast(DecimalType(38, 18))
    units = F.try_add(F.call_function("try_multiply", quotient, e18).try_cast(whole), decimals.cast(whole))
    signed = F.coalesce(fits, _from_units(units))
    rough = F.try_divide(d, b).try_cast(DecimalType(35, 15)) * _dec(100, 3)
    short = (F.abs(d) < _dec(1, 1)) & (F.abs(b) < _dec(100, 3)) & (b != 0)
    direct = F.try_divide((d.try_cast(DecimalType(18, 18)) * _dec(100, 3)).cast(DecimalType(20, 18)), b)
    return F.when(short, direct.cast(DecimalType(38, 18))).when(exact, signed).when(b != 0, rough.try_cast(DecimalType(38, 18)))


def with_percent_change(df: DataFrame, delta: str, base: str, out: str) -> DataFrame:
    """``df`` with ``out`` = :func:`percent_change` of two of its columns."""
    return df.withColumn(out, percent_change(delta, base))
