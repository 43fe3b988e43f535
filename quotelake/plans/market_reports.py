"""Reports for traders and dashboards: what followed alerts, a market index, price candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions import micros, price_delta, rank_tier
from quotelake.operators.history import first_at_or_after, prior_best, run_bucket
from quotelake.operators.listings import QUOTE_TIME, one_row_per_asset, with_quote_time
from quotelake.operators.summary import price_change_of
from quotelake.plans.common import listings, runs, table

HOUR_US = 3_600_000_000
# Least move since the last stored quote, in percent, that is worth an alert.
TIER_THRESHOLDS = {"TOP 10": 2, "TOP 10-20": 3, "TOP 20-50": 4, "TOP 50-100": 5, "TOP +100": 10}


def alert_outcomes(spark: SparkSession, data_dir: str, threshold: float = 5.0, hours: int = 24) -> DataFrame:
    """For every price-move alert, the asset's first price at least ``hours`` after the alerting quote.

    The follow-up is the positively priced listing with the least quote time
    from then on, of the later run on equal times. Alerts without one stay,
    with nulls.
    """
    h = listings(spark, data_dir)
    pct = F.col("change_pct")
    alerts = price_change_of(h).filter(F.abs(pct) >= F.lit(threshold)).select(
        "run_id",
        "id",
        F.when(pct > 0, "up").otherwise("down").alias("direction"),
        F.col("current_price_usd").alias("price"),
        (micros("last_updated") + F.lit(hours * HOUR_US)).alias("t_us"),
    )
    quotes = h.filter((F.col("current_price_usd") > 0) & F.col("last_updated").isNotNull()).withColumn("t_us", micros("last_updated"))
    quote = F.struct("run_key", F.struct("last_updated", F.col("current_price_usd").alias("price")).alias("quote"))
    later = first_at_or_after(quotes, alerts, ["id"], "t_us", quote, "later").withColumn("later", F.col("later.quote"))
    change = price_delta("later.price", "price").cast("double") * 100
    return later.select(
        "run_id",
        "id",
        "direction",
        F.col("later.last_updated").alias("later_at"),
        F.col("later.price").alias("later_price"),
        F.when(F.col("price") != 0, change / F.col("price").cast("double")).alias("later_change_pct"),
    )


def price_move_alerts_by_tier(spark: SparkSession, data_dir: str, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Listings whose price moved since the last stored quote by at least the threshold of their own rank tier, in percent."""
    limits = F.create_map(*[F.lit(x) for tier, limit in (thresholds or TIER_THRESHOLDS).items() for x in (tier, str(limit))])
    pct = F.col("change_pct")
    moves = price_change_of(listings(spark, data_dir)).withColumn("ranking", rank_tier("market_cap_rank"))
    moves = moves.withColumn("threshold_pct", F.try_element_at(limits, F.col("ranking")).cast("decimal(5,2)"))
    return moves.filter(F.abs(pct) >= F.col("threshold_pct")).select(
        "run_id", "id", "ranking", "threshold_pct", "change_pct", F.when(pct > 0, "up").otherwise("down").alias("direction")
    )


def running_product(df: DataFrame, value: str, order: str, block: str, out: str) -> DataFrame:
    """Add ``out``: the product of ``value`` over all rows up to each row in ``order``.

    Products run within each ``block``, which must grow with ``order``; a
    second, short scan has one row per block.
    """
    so_far = Window.partitionBy(block).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = df.groupBy(block).agg(F.product(value).alias("_block")).select(block, F.coalesce(F.product("_block").over(earlier), F.lit(1.0)).alias("_before"))
    return df.withColumn("_within", F.product(value).over(so_far)).join(blocks, block).withColumn(out, F.col("_before") * F.col("_within")).drop("_before", "_within")


def top100_index(spark: SparkSession, data_dir: str, size: int = 100, start: float = 1000.0) -> DataFrame:
    """A market index of the ``size`` largest assets, one value per run that lists all of these ranks.

    From one such run to the next the index moves by the members' price
    changes, weighted by their market capitalisation in the earlier run.
    Members are the assets ranked then that are listed now, with positive
    values throughout. It starts at ``start``, and stands still without members.
    """
    kept = one_row_per_asset(with_quote_time(table(spark, data_dir, "quote_snapshots")), time_col=QUOTE_TIME)
    kept = kept.select("run_id", "id", "market_cap_rank", F.nanvl("market_cap", F.lit(None)).alias("cap"), F.nanvl("current_price", F.lit(None)).alias("price"))
    ranked = kept.filter(F.col("market_cap_rank").between(1, size))
    full = ranked.groupBy("run_id").agg(F.count_distinct("market_cap_rank").alias("n")).filter(F.col("n") == size).select("run_id")
    full = full.join(runs(spark, data_dir), "run_id").withColumn("hour", run_bucket("logical_date")).withColumn("all", F.lit(0))
    steps = prior_best(full, ["all"], F.col("run_key"), "before", bucket="hour").select("run_id", "run_key", "hour", F.col("before.run_id").alias("before")).checkpoint(eager=True)

    now = kept.join(steps.select("run_id", "before"), "run_id").filter("price > 0").select("run_id", "before", "id", F.col("price").alias("now"))
    then = ranked.filter("price > 0 AND cap > 0").select(F.col("run_id").alias("before"), "id", "cap", F.col("price").alias("was"))
    moves = now.join(then, ["before", "id"]).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), (F.sum(F.col("cap") * F.col("now") / F.col("was")) / F.sum("cap")).alias("factor")
    )
    chained = steps.join(moves, "run_id", "left").withColumn("factor", F.coalesce("factor", F.lit(1.0)))
    members = F.when(F.col("before").isNotNull(), F.coalesce("n", F.lit(0)))
    return running_product(chained, "factor", "run_key", "hour", "growth").select("run_id", members.alias("n_members"), (F.col("growth") * start).alias("index_value"))


def hourly_price_candles(spark: SparkSession, data_dir: str, fill_hours: int = 24) -> DataFrame:
    """Open, high, low and close of every asset's USD price per hour of quote time.

    Hours without quotes repeat the last close, for at most ``fill_hours``
    after the last quoted hour and only while a later quoted hour exists.
    """
    h = listings(spark, data_dir).filter((F.col("current_price_usd") > 0) & F.col("last_updated").isNotNull())
    order, price = F.struct("last_updated", "run_key"), F.col("current_price_usd")
    candles = h.groupBy("id", F.date_trunc("hour", "last_updated").cast("timestamp_ntz").alias("hour")).agg(
        F.min_by(price, order).alias("open"), F.max(price).alias("high"), F.min(price).alias("low"), F.max_by(price, order).alias("close"), F.count(F.lit(1)).alias("n_quotes")
    )
    # One row per asset and quoted hour: an asset adds at most 8,784 a year.
    hour = F.expr("INTERVAL 1 HOUR")
    following = candles.select("id", "hour", "close", F.lead("hour").over(Window.partitionBy("id").orderBy("hour")).alias("next"))
    last = F.least(F.col("next") - hour, F.col("hour") + F.expr(f"INTERVAL {fill_hours} HOUR"))
    gaps = following.filter(F.col("next") > F.col("hour") + hour).select("id", "close", F.explode(F.sequence(F.col("hour") + hour, last, hour)).alias("hour"))
    same = [F.col("close").alias(c) for c in ("open", "high", "low", "close")]
    return candles.unionByName(gaps.select("id", "hour", *same, F.lit(0).cast("long").alias("n_quotes")))
