"""Row-level and per-run reports over the landed listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from quotelake import schemas
from quotelake.functions import (
    CUMULATIVE_TIERS,
    normalize_decimal,
    normalize_int,
    parse_timestamp,
    rank_tier,
    short_number,
    time_gap_us,
)
from quotelake.operators.listings import one_row_per_asset, with_quote_time, QUOTE_TIME
from quotelake.plans.common import runs, table, utc_day


def _snapshots(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "quote_snapshots")


def _valid(c) -> F.Column:
    """Not null and not NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def rank_tier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with its disjoint market-cap rank tier."""
    qs = _snapshots(spark, data_dir)
    return qs.select("run_id", "id", "market_cap_rank", rank_tier("market_cap_rank").alias("ranking"))


def short_number_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing's market cap in short form (K, M, B, T)."""
    qs = _snapshots(spark, data_dir)
    return qs.select("run_id", "id", "market_cap", short_number("market_cap").alias("market_cap_short_number"))


def decimal_listings(spark: SparkSession, data_dir: str, scale: int = 18, columns: list[str] | None = None) -> DataFrame:
    """Numeric listing columns (default: all of them) as ``decimal(38, scale)``, half-even."""
    qs = _snapshots(spark, data_dir)
    if columns is None:
        columns = [f.name for f in qs.schema.fields if isinstance(f.dataType, NumericType)]
    return qs.select("run_id", "id", *[normalize_decimal(c, scale, qs.schema[c].dataType).alias(c) for c in columns])


def whole_number_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size columns of every listing as ``bigint``, truncated toward zero."""
    qs = _snapshots(spark, data_dir)
    return qs.select("run_id", "id", *[normalize_int(c).alias(c) for c in schemas.SIZE_COLUMNS])


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote, all-time-high and all-time-low times of every listing, as UTC."""
    qs = _snapshots(spark, data_dir)
    return qs.select("run_id", "id", *[parse_timestamp(c).alias(c) for c in ("last_updated", "ath_date", "atl_date")])


def quote_time_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each listing's quote time from its run's scheduled time, in microseconds."""
    qs = _snapshots(spark, data_dir)
    r = runs(spark, data_dir)
    return qs.join(r, "run_id", "inner").select(
        "run_id", "id", time_gap_us(parse_timestamp("last_updated"), F.col("logical_date")).alias("gap_us")
    )


def select_run(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """All landed listings of one run, repeats kept; the filter reaches the scan.

    With no ``run_id`` the latest landed run (by scheduled time) is taken.
    """
    qs = _snapshots(spark, data_dir)
    if run_id is None:
        landed = qs.select("run_id").distinct().join(runs(spark, data_dir), "run_id")
        top = landed.agg(F.max("run_key").alias("k")).first()["k"]
        run_id = top["run_id"] if top is not None else ""
    return qs.filter(F.col("run_id") == F.lit(run_id)).select("run_id", *schemas.LISTING_FIELDS.fieldNames())


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets listed more than once in a run: number of rows and of distinct variants.

    Variants compare all columns, null equal to null and NaN equal to NaN
    (grouping semantics); rows are grouped by their full content first, so the
    distinct count is a second, small aggregation.
    """
    qs = _snapshots(spark, data_dir)
    variants = qs.groupBy(*qs.columns).count()
    per = variants.groupBy("run_id", "id").agg(
        F.sum("count").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_variants")
    )
    return per.filter(F.col("n_rows") > 1)


def price_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose price breaks a rule, with the first broken rule as reason."""
    qs = _snapshots(spark, data_dir)
    p, lo, hi = F.col("current_price"), F.col("low_24h"), F.col("high_24h")
    band = _valid("low_24h") & _valid("high_24h")
    reason = (
        F.when(~_valid("current_price"), F.lit("missing_price"))
        .when(p <= 0, F.lit("non_positive_price"))
        .when(band & (lo > hi), F.lit("inverted_band"))
        .when(band & ((p < lo) | (p > hi)), F.lit("outside_band"))
    )
    return qs.select("run_id", "id", "current_price", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _deduped(spark, data_dir) -> DataFrame:
    """One raw listing per asset and run, with its parsed quote time in QUOTE_TIME."""
    return one_row_per_asset(with_quote_time(_snapshots(spark, data_dir)), time_col=QUOTE_TIME)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, assets that rose, fell, held or lack a 24-hour change."""
    d = _deduped(spark, data_dir)
    x = F.col("price_change_percentage_24h")
    ok = _valid(x)
    return d.groupBy("run_id").agg(
        F.count(F.when(ok & (x > 0), 1)).alias("advancers"),
        F.count(F.when(ok & (x < 0), 1)).alias("decliners"),
        F.count(F.when(ok & (x == 0), 1)).alias("unchanged"),
        F.count(F.when(~ok, 1)).alias("missing"),
    )


def top_n_assets(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The N largest assets of each run by market cap (ties by id; null and NaN last)."""
    d = _deduped(spark, data_dir)
    cap = F.nanvl(F.col("market_cap"), F.lit(None).cast("double"))
    w = Window.partitionBy("run_id").orderBy(cap.desc_nulls_last(), F.col("id").asc())
    return (
        d.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select("run_id", "id", "market_cap", F.col("position").cast("int"))
    )


def _capped(d: DataFrame) -> DataFrame:
    return d.withColumn("_cap", normalize_int("market_cap").cast(schemas.MONEY_CAP))


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market cap per run and disjoint rank tier, over one listing per asset and run."""
    d = _capped(_deduped(spark, data_dir))
    return tier_totals(d.withColumn("ranking", rank_tier("market_cap_rank")), time_col=QUOTE_TIME)


def tier_totals(d: DataFrame, time_col: str, cap_col: str = "_cap") -> DataFrame:
    """groupBy(run_id, ranking): latest quote time and total market cap (null if all null)."""
    return d.groupBy("run_id", "ranking").agg(
        F.max(time_col).alias("rank_date"), F.sum(cap_col).cast(schemas.MONEY_CAP).alias("total_market_cap")
    )


def cumulative_tier_summary(spark: SparkSession, data_dir: str, tiers=None) -> DataFrame:
    """Market cap of the top 10, 20, 50 and 100 of each run, each including the smaller ones.

    Each listing is counted in every cumulative tier whose bound covers its
    rank (at most four), then one aggregation per (run, tier) does the rest.
    """
    tiers = CUMULATIVE_TIERS if tiers is None else tiers
    d = _capped(_deduped(spark, data_dir))
    top = max(b for b, _ in tiers)
    d = d.filter(F.col("market_cap_rank").between(1, top))
    member = F.array(
        *[F.when(F.col("market_cap_rank") <= b, F.lit(label)) for b, label in tiers]
    )
    d = d.withColumn("ranking", F.explode(F.array_compact(member)))
    return tier_totals(d, time_col=QUOTE_TIME)


def tier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each rank tier in its run's total market cap."""
    t = tier_summary(spark, data_dir)
    run_sum = F.sum(F.col("total_market_cap").cast("double")).over(Window.partitionBy("run_id"))
    share = F.when(F.col("total_market_cap").isNotNull() & (run_sum != 0), F.col("total_market_cap").cast("double") / run_sum)
    return t.select("run_id", "ranking", "total_market_cap", share.alias("share"))


def flagship_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the rank-1 asset in the top-100 market cap, per full snapshot run."""
    d = _deduped(spark, data_dir)
    rank = F.col("market_cap_rank")
    in_top = rank.between(1, 100)
    per = d.groupBy("run_id").agg(
        F.count_distinct(F.when(in_top, rank)).alias("_ranks"),
        F.min(F.when(rank == 1, F.struct("id", "market_cap"))).alias("_top"),
        F.sum(F.when(in_top, F.col("market_cap"))).cast(DoubleType()).alias("total_top100"),
    )
    total = F.col("total_top100")
    share = F.when(total.isNotNull() & ~F.isnan(total) & (total != 0), F.col("_top.market_cap") / total)
    return per.filter(F.col("_ranks") == 100).select(
        "run_id", F.col("_top.id").alias("top_id"), "total_top100", share.alias("share")
    )


def asset_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last quote time of each asset, its number of runs, first and last run."""
    qs = _snapshots(spark, data_dir).select("id", "run_id", parse_timestamp("last_updated").alias("t"))
    per_run = qs.groupBy("id", "run_id").agg(F.min("t").alias("t0"), F.max("t").alias("t1"))
    r = runs(spark, data_dir)
    per_run = per_run.join(r, "run_id", "inner")
    return per_run.groupBy("id").agg(
        F.min("t0").alias("first_quote"),
        F.max("t1").alias("last_quote"),
        F.count(F.lit(1)).alias("n_runs"),
        F.min("run_key").getField("run_id").alias("first_run_id"),
        F.max("run_key").getField("run_id").alias("last_run_id"),
    )


def supply_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circulating-supply growth of each asset between its first and last quote."""
    qs = _snapshots(spark, data_dir).select(
        "id", "run_id", parse_timestamp("last_updated").alias("t"), normalize_int("circulating_supply").alias("s")
    )
    qs = qs.filter(F.col("t").isNotNull() & F.col("s").isNotNull()).join(runs(spark, data_dir), "run_id", "inner")
    t_us = F.unix_micros(F.col("t").cast("timestamp"))
    per = qs.groupBy("id").agg(
        F.max(F.struct((-t_us).alias("a"), F.col("run_key").alias("b"), F.col("s").alias("v"))).getField("v").alias("first_supply"),
        F.max(F.struct(t_us.alias("a"), F.col("run_key").alias("b"), F.col("s").alias("v"))).getField("v").alias("last_supply"),
    )
    change = F.col("last_supply") - F.col("first_supply")
    pct = F.when(F.col("first_supply") != 0, change.cast("double") / F.col("first_supply").cast("double") * 100.0)
    return per.select("id", "first_supply", "last_supply", change.alias("change"), pct.alias("change_pct"))


def _listing_day(spark, data_dir) -> DataFrame:
    """Deduplicated raw listings with the UTC day of their run's logical date."""
    d = _deduped(spark, data_dir)
    return d.join(runs(spark, data_dir), "run_id", "inner").withColumn("day", utc_day("logical_date"))


def approx_distinct_assets(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct assets quoted per day (HyperLogLog++, relative error ``rsd``)."""
    qs = _snapshots(spark, data_dir).select("run_id", "id")
    d = qs.join(runs(spark, data_dir), "run_id", "inner").withColumn("day", utc_day("logical_date"))
    return d.groupBy("day").agg(F.approx_count_distinct("id", rsd).cast("double").alias("distinct_assets"))


def approx_change_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the 24-hour price change of each day's listings."""
    d = _listing_day(spark, data_dir).filter(_valid("price_change_percentage_24h"))
    q = F.percentile_approx("price_change_percentage_24h", [0.25, 0.5, 0.75], accuracy)
    return d.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "day", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def top_movers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The K biggest 24-hour gainers and losers of each day.

    Each asset counts once per day, by its listing in the day's latest run
    listing it. The per-side ranking keeps K rows per day, which Spark applies
    as a group limit before the shuffle.
    """
    d = _listing_day(spark, data_dir)
    last = d.groupBy("day", "id").agg(
        F.max(F.struct("run_key", F.col("price_change_percentage_24h").alias("pct"))).getField("pct").alias("pct_24h")
    ).filter(_valid("pct_24h"))
    sides = last.withColumn("side", F.explode(F.array(F.lit("gainers"), F.lit("losers"))))
    key = F.when(F.col("side") == "gainers", -F.col("pct_24h")).otherwise(F.col("pct_24h"))
    w = Window.partitionBy("day", "side").orderBy(key.asc(), F.col("id").asc())
    return (
        sides.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= k)
        .select("day", "side", F.col("position").cast("int"), "id", "pct_24h")
    )
