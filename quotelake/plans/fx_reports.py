"""Reports over the FX feed: names, money, pairs, batch validation, rate history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import currency_name, micros, to_money, trading_micros, utc_ntz
from quotelake.operators.fx import DEFAULT_PAIR, object_rows
from quotelake.operators.history import first_at_or_after, prior_best, run_bucket
from quotelake.operators.rates import rate_events
from quotelake.plans.common import batches, rates, runs, table, utc_day


def currency_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The currency code of each single-object FX response, named."""
    rows = object_rows(table(spark, data_dir, "fx_responses"))
    return rows.select("run_id", "requested_at", "moneda", currency_name("moneda").alias("currency_name"))


def sell_price_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sell price of each single-object FX response as money (two places, half-up)."""
    rows = object_rows(table(spark, data_dir, "fx_responses"))
    return rows.select("run_id", "requested_at", to_money("venta_text").alias("exchange_rate"))


def supported_pair_requests(
    spark: SparkSession,
    data_dir: str,
    allow: list[tuple[str, str]] | None = None,
    requested_pair: tuple[str, str] = DEFAULT_PAIR,
) -> DataFrame:
    """FX requests whose currency pair is on the allow-list (default: USD to ARS only).

    Every request of the collector asks for ``requested_pair``; codes compare
    exactly, in upper case.
    """
    allow = [DEFAULT_PAIR] if allow is None else allow
    src, tgt = (x.upper() for x in requested_pair)
    fx = table(spark, data_dir, "fx_responses")
    ok = any(a.upper() == src and b.upper() == tgt for a, b in allow)
    out = fx.select(
        "run_id",
        F.col("requested_at").cast("timestamp_ntz").alias("requested_at"),
        F.lit(src).alias("source_currency_id"),
        F.lit(tgt).alias("target_currency_id"),
    )
    return out if ok else out.filter(F.lit(False))


def validate_fx_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted or rejected FX batch per run, with the first failing check."""
    return batches(spark, data_dir).select("run_id", "accepted", "reason", "n_objects")


def fx_rate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One USD->ARS rate row per run with an accepted batch (``load_date``: now)."""
    r = rates(spark, data_dir)
    return r.select(
        "source_currency_id", "target_currency_id", "exchange_rate", "exchange_rate_date",
        F.localtimestamp().alias("load_date"), "run_id",
    )


def stack_currency_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and target currency codes of the rate rows stacked into one column."""
    r = rates(spark, data_dir)
    return r.select("run_id", F.explode(F.array("source_currency_id", "target_currency_id")).alias("combined"))


def stack_currency_pairs(spark: SparkSession, data_dir: str, pair=DEFAULT_PAIR) -> DataFrame:
    """Code and name rows for both currencies of every accepted FX batch."""
    src, tgt = pair
    b = batches(spark, data_dir).filter("accepted")
    sides = F.array(
        F.struct(F.lit(src).alias("currency_id"), currency_name(F.lit(src)).alias("currency_name")),
        F.struct(F.lit(tgt).alias("currency_id"), currency_name(F.lit(tgt)).alias("currency_name")),
    )
    return b.select("run_id", F.inline(sides))


def rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rates keyed by rate time: the latest run's rate, first run and run count."""
    ev = rate_events(rates(spark, data_dir), runs(spark, data_dir))
    return ev.groupBy("exchange_rate_date").agg(
        F.max(F.struct("run_key", "exchange_rate")).alias("_last"),
        F.min("run_key").alias("_first"),
        F.count(F.lit(1)).alias("n_runs"),
    ).select(
        "exchange_rate_date",
        F.col("_last.exchange_rate").alias("exchange_rate"),
        F.col("_last.run_key.run_id").alias("run_id"),
        F.col("_first.run_id").alias("first_run_id"),
        "n_runs",
    )


_HISTORY = (
    "exchange_rate_date timestamp_ntz, latest struct<run_key: struct<logical_date: timestamp_ntz, run_id: string>, "
    "exchange_rate: decimal(16,2)>, first_key struct<logical_date: timestamp_ntz, run_id: string>, n_runs bigint"
)


def merge_rate_history(spark: SparkSession, events: DataFrame, history_path: str, merged_path: str) -> None:
    """Upsert the rates of ``events`` (``rate_events`` rows) into the history
    table keyed by rate time: the latest run's rate, the first run and the
    number of runs per time. Runs merged before are skipped, so merging a run
    again changes nothing."""
    from quotelake.plans.landing import _exists

    if _exists(spark, merged_path):
        events = events.join(spark.read.schema("run_id string").parquet(merged_path), "run_id", "left_anti")
    events = events.checkpoint(eager=True)
    new = events.groupBy("exchange_rate_date").agg(
        F.max(F.struct("run_key", "exchange_rate")).alias("latest"),
        F.min("run_key").alias("first_key"),
        F.count(F.lit(1)).alias("n_runs"),
    )
    if _exists(spark, history_path):
        old = spark.read.schema(_HISTORY).parquet(history_path)
        new = old.unionByName(new).groupBy("exchange_rate_date").agg(
            F.max("latest").alias("latest"), F.min("first_key").alias("first_key"), F.sum("n_runs").alias("n_runs")
        )
    # The merged rows are read from the table they replace: materialise first.
    new.checkpoint(eager=True).write.mode("overwrite").parquet(history_path)
    events.select("run_id").distinct().write.mode("append").parquet(merged_path)


def rate_history_upserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate history after merging the runs' rates in run order (in two
    time-ordered batches, the second merged twice); one row per rate time."""
    from quotelake.session import new_job_dir

    r = runs(spark, data_dir)
    ev = rate_events(rates(spark, data_dir), r).join(r.select("run_id", "logical_date"), "run_id")
    root = new_job_dir(spark, "rate-history")
    history, merged = root + "/history", root + "/merged_runs"
    span = r.agg(F.min("logical_date").alias("a"), F.max("logical_date").alias("b")).first()
    if span["a"] is not None:
        mid = F.lit((span["a"] + (span["b"] - span["a"]) / 2).isoformat()).cast("timestamp_ntz")
        merge_rate_history(spark, ev.filter(F.col("logical_date") < mid), history, merged)
        for _ in range(2):
            merge_rate_history(spark, ev.filter(F.col("logical_date") >= mid), history, merged)
    else:
        merge_rate_history(spark, ev, history, merged)
    h = spark.read.schema(_HISTORY).parquet(history)
    return h.select(
        "exchange_rate_date",
        F.col("latest.exchange_rate").alias("exchange_rate"),
        F.col("latest.run_key.run_id").alias("run_id"),
        F.col("first_key.run_id").alias("first_run_id"),
        "n_runs",
    )


def fx_rate_daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low and close of the distinct rate updates."""
    h = rate_history(spark, data_dir).filter(F.col("exchange_rate").isNotNull())
    return h.groupBy(utc_day("exchange_rate_date").alias("day")).agg(
        F.min(F.struct("exchange_rate_date", "exchange_rate")).getField("exchange_rate").alias("open"),
        F.max("exchange_rate").alias("high"),
        F.min("exchange_rate").alias("low"),
        F.max(F.struct("exchange_rate_date", "exchange_rate")).getField("exchange_rate").alias("close"),
        F.count(F.lit(1)).alias("n_updates"),
    )


def fx_rate_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each accepted batch's rate at run time, and whether it changed since the previous batch."""
    r = rates(spark, data_dir).join(runs(spark, data_dir), "run_id", "inner")
    r = r.withColumn("run_bucket", run_bucket("logical_date")).withColumn("_k", F.lit(0))
    prev = prior_best(r, ["_k"], F.struct("run_key", "exchange_rate", "exchange_rate_date"), "_prev")
    age = micros("logical_date") - micros("exchange_rate_date")
    changed = F.when(
        F.col("_prev").isNotNull(),
        ~(F.col("exchange_rate").eqNullSafe(F.col("_prev.exchange_rate"))
          & F.col("exchange_rate_date").eqNullSafe(F.col("_prev.exchange_rate_date"))),
    )
    return prev.select("run_id", age.alias("age_us"), changed.alias("changed"))


def fx_rejections_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of the runs' logical date, how many FX batches were accepted
    and how many were rejected for each reason; a feed-health view."""
    b = batches(spark, data_dir).join(runs(spark, data_dir), "run_id", "inner")
    return b.groupBy(utc_day("logical_date").alias("day"), F.coalesce("reason", F.lit("accepted")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_runs")
    )


def rate_gaps(spark: SparkSession, data_dir: str, minutes: int = 30, opens: int = 13, closes: int = 21) -> DataFrame:
    """Stretches without a new update time of the FX source that last more than ``minutes`` of trading time.

    Trading hours are Monday to Friday from ``opens`` to ``closes`` (UTC). The
    newest update time has no end yet; its gap runs to the latest request.
    """
    times = rates(spark, data_dir).select(F.col("exchange_rate_date").alias("gap_start")).filter("gap_start IS NOT NULL").distinct()
    times = times.withColumn("t_us", micros("gap_start")).withColumn("all", F.lit(0))
    after = first_at_or_after(times, times.withColumn("t_us", F.col("t_us") + 1), ["all"], "t_us", F.col("gap_start"), "gap_end")
    asked = table(spark, data_dir, "fx_responses").agg(utc_ntz(F.max("requested_at")).alias("asked"))
    # One row, with the latest request.
    gaps = after.join(F.broadcast(asked.withColumn("all", F.lit(0))), "all")
    end = F.coalesce("gap_end", F.greatest("asked", "gap_start"))
    length = trading_micros(end, opens, closes) - trading_micros("gap_start", opens, closes)
    return gaps.select("gap_start", "gap_end", length.alias("trading_us")).filter(F.col("trading_us") > minutes * 60_000_000)
