"""Column -> Column scalar expressions.

They are built from Spark's own expressions and run on the JVM.
"""

from quotelake.functions.numbers import (
    mul_price_rate,
    normalize_decimal,
    normalize_int,
    percent_change,
    with_percent_change,
    price_delta,
    short_number,
    to_money,
)
from quotelake.functions.text import CURRENCY_NAMES, UNKNOWN_CURRENCY, currency_name, strip_ws
from quotelake.functions.tiers import CATCH_ALL_TIER, CUMULATIVE_TIERS, TIERS, rank_tier
from quotelake.functions.time import micros, parse_timestamp, time_gap_us, trading_micros, utc_ntz

__all__ = [
    "trading_micros",
    "normalize_decimal",
    "normalize_int",
    "short_number",
    "to_money",
    "mul_price_rate",
    "price_delta",
    "percent_change",
    "with_percent_change",
    "currency_name",
    "strip_ws",
    "CURRENCY_NAMES",
    "UNKNOWN_CURRENCY",
    "parse_timestamp",
    "time_gap_us",
    "utc_ntz",
    "micros",
    "rank_tier",
    "TIERS",
    "CATCH_ALL_TIER",
    "CUMULATIVE_TIERS",
]
