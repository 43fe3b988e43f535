"""Text helpers: white-space stripping and currency names."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency code -> display name, as the collector names the two sides of a pair.
CURRENCY_NAMES = {
    "USD": "US Dollar",
    "EUR": "Euro",
    "ARS": "Argentine Peso",
    "GBP": "British Pound",
    "JPY": "Japanese Yen",
    "CNY": "Chinese Yuan",
    "CAD": "Canadian Dollar",
    "AUD": "Australian Dollar",
    "CHF": "Swiss Franc",
    "MXN": "Mexican Peso",
    "BRL": "Brazilian Real",
}
UNKNOWN_CURRENCY = "Unknown currency"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space (spaces, tabs, new lines, ...) at both ends.

    ``trim`` only removes the space character, so a code between a tab and a
    new line would survive it.
    """
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def currency_name(c, names: dict[str, str] | None = None, default: str = UNKNOWN_CURRENCY) -> Column:
    """Display name of a currency code, whatever its case or outer white space.

    A code not in the table, an empty code and null all give ``default``.
    """
    names = CURRENCY_NAMES if names is None else names
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(names.items())])
    key = F.upper(strip_ws(c))
    return F.coalesce(F.try_element_at(lookup, key), F.lit(default))
