"""Time helpers. Stored times are UTC wall-clock ``timestamp_ntz`` values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """ISO 8601 text with its own offset (Z, +00:00, -03:00) -> UTC ``timestamp_ntz``.

    The offset is applied, so 10:00-03:00 gives 13:00. Fractions are kept to
    the microsecond. Null and empty text give null; other text that is not
    ISO 8601 raises an error (ANSI). Needs a UTC session time zone, which
    ``quotelake.session.configure`` sets.
    """
    s = F.nullif(_col(c), F.lit(""))
    return s.cast("timestamp").cast("timestamp_ntz")


def utc_ntz(c) -> Column:
    """A zoned ``timestamp`` (for instance from Parquet) as UTC ``timestamp_ntz``."""
    return _col(c).cast("timestamp_ntz")


def micros(c) -> Column:
    """Microseconds since the epoch of a UTC ``timestamp_ntz``."""
    return F.unix_micros(_col(c).cast("timestamp"))


def time_gap_us(a, b) -> Column:
    """Absolute gap between two UTC ``timestamp_ntz`` values, in microseconds."""
    return F.abs(micros(a) - micros(b))


def trading_micros(c, opens: int = 13, closes: int = 21) -> Column:
    """Trading time from a fixed Monday up to a UTC ``timestamp_ntz``, in microseconds.

    Only Monday to Friday between the hours ``opens`` and ``closes`` count, so
    the trading time between two moments is the difference of their values.
    """
    day, session = 86_400_000_000, (closes - opens) * 3_600_000_000
    # 1969-12-29 was a Monday.
    since = micros(c) + F.lit(3 * day)
    time_of_day = F.pmod(since, F.lit(day))
    days = F.floor((since - time_of_day) / day).cast("long")
    weekday = F.pmod(days, F.lit(7))
    weeks = F.floor((days - weekday) / 7).cast("long")
    today = F.greatest(F.lit(0), F.least(F.lit(session), time_of_day - F.lit(opens * 3_600_000_000)))
    return (weeks * 5 + F.least(weekday, F.lit(5))) * F.lit(session) + F.when(weekday < 5, today).otherwise(F.lit(0))
