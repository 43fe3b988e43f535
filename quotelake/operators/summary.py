"""Quote-level summaries shared by the batch jobs: tiers, price change, conversion.

Each takes a DataFrame of quotes with the columns ``run_id``, ``id``,
``current_price_usd``, ``market_cap``, ``market_cap_rank``, ``last_updated``
(UTC), ``run_key`` (sorts runs) and ``run_bucket`` (see ``operators.history``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quotelake import schemas
from quotelake.functions import micros, mul_price_rate, price_delta, rank_tier, with_percent_change
from quotelake.operators.history import prior_best
from quotelake.operators.rates import nearest_time



def tier_summary_of(quotes: DataFrame, tiers=None) -> DataFrame:
    """Per run and disjoint rank tier: latest quote time and total market cap
    (null if every market cap is null). Empty tiers give no row."""
    q = quotes.withColumn("ranking", rank_tier("market_cap_rank", tiers))
    return q.groupBy("run_id", "ranking").agg(
        F.max("last_updated").alias("rank_date"),
        F.sum(F.col("market_cap").cast(schemas.MONEY_CAP)).cast(schemas.MONEY_CAP).alias("total_market_cap"),
    )


def newest_quote_key(time_col: str = "last_updated") -> list:
    """Comparison key of "the newest stored quote": greatest quote time, null
    time oldest, later run on equal times."""
    t = F.col(time_col)
    return [t.isNotNull().alias("has_t"), F.coalesce(micros(t), F.lit(0).cast(LongType())).alias("t_us"), F.col("run_key").alias("run")]


def with_baseline(quotes: DataFrame, price_col: str = "current_price_usd") -> DataFrame:
    """Add ``baseline_price``: the price of the asset's newest quote in earlier runs."""
    value = F.struct(*newest_quote_key(), F.col(price_col).alias("price"))
    out = prior_best(quotes, ["id"], value, "_base")
    return out.withColumn("baseline_price", F.col("_base.price")).drop("_base")


def price_change_of(quotes: DataFrame) -> DataFrame:
    """Quotes with ``baseline_price``, ``change`` = price - baseline and
    ``change_pct`` = change / baseline x 100 (half-up, 18 places; null when the
    baseline is null or zero). First sightings have both null."""
    h = with_baseline(quotes)
    change = price_delta("current_price_usd", "baseline_price")
    return with_percent_change(h.withColumn("change", change), "change", "baseline_price", "change_pct")


def convert_at_nearest(quotes: DataFrame, times: DataFrame) -> DataFrame:
    """Quotes with the rate nearest in time (``exchange_rate``,
    ``exchange_rate_date``) and ``current_price_other_currency``.

    ``times`` holds one row per rate time: rate_us, exchange_rate_date,
    exchange_rate. A null quote time takes the newest rate; no rates, no rows.
    """
    j = nearest_time(quotes, times.select("rate_us", "exchange_rate_date", "exchange_rate"), "last_updated", out_prefix="_r")
    return (
        j.withColumnRenamed("_r_exchange_rate", "exchange_rate")
        .withColumnRenamed("_r_exchange_rate_date", "exchange_rate_date")
        .drop("_r_us")
        .withColumn("current_price_other_currency", mul_price_rate("current_price_usd", "exchange_rate"))
    )
