"""Streaming jobs over a folder of landed tables.

Each job copies the landed tables into landing folders in two time-ordered
phases, drains the stream after the first, stops it, lands the second phase
and restarts from the same checkpoint -- the output equals the batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions import normalize_int
from quotelake.operators.fx import fx_batches
from quotelake.operators.history import prior_best, run_bucket
from quotelake.operators.listings import QUOTE_TIME, history_listings, one_row_per_asset, with_quote_time
from quotelake.operators.rates import rate_events
from quotelake.operators.summary import newest_quote_key, price_change_of, tier_summary_of
from quotelake.plans.collector import Landed, process_arrivals, rate_rows
from quotelake.plans.run_reports import health_of
from quotelake.plans.warehouse import Warehouse, replace_runs
from quotelake.session import configure, new_job_dir
from quotelake.sources.tables import read_landed, run_order
from quotelake.streaming.landing import drain, land_in_phases, read_landing
from quotelake.streaming.readiness import ready_runs


def _overwrite_days(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def _phased(spark, data_dir, name, target):
    """Return a function landing phase k of table ``name``."""
    df = read_landed(spark, data_dir, name)
    runs = run_order(read_landed(spark, data_dir, "run_log"))
    return lambda k: land_in_phases(df, runs, target, k)


def stream_tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier totals maintained as listings land; equals the batch tier summary."""
    configure(spark)
    root = new_job_dir(spark, "stream-tiers")
    landing, out, ckpt = root + "/landing/quotes", root + "/tiers", root + "/checkpoint"
    phase = _phased(spark, data_dir, "quote_snapshots", landing)
    runs = run_order(read_landed(spark, data_dir, "run_log"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        d = one_row_per_asset(with_quote_time(batch), time_col=QUOTE_TIME)
        d = d.withColumn("last_updated", F.col(QUOTE_TIME)).withColumn("market_cap", normalize_int("market_cap"))
        replace_runs(spark, out, tier_summary_of(d), runs)

    for k in range(2):
        phase(k)
        drain(lambda: read_landing(spark, landing, schemas.QUOTE_SNAPSHOTS).writeStream.foreachBatch(per_batch)
              .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    return spark.read.parquet(out).select("run_id", "ranking", "rank_date", "total_market_cap")


def _fact_runs(landed: Landed) -> DataFrame:
    """Runs whose listings become facts: accepted FX batch and a rate loaded by
    a run at or before them."""
    batches = fx_batches(landed.fx)
    runs = landed.runs()
    events = rate_events(rate_rows(batches), runs)
    first = events.agg(F.min("run_key").alias("k")).first()["k"]
    acc = batches.filter("accepted").select("run_id").join(runs, "run_id")
    if first is None:
        return acc.limit(0).select("run_id", "logical_date")
    bound = F.struct(F.lit(first["logical_date"].isoformat()).cast("timestamp_ntz"), F.lit(first["run_id"]))
    return acc.filter(F.col("run_key") >= bound).select("run_id", "logical_date")


def update_price_moves(batch: DataFrame, batch_id: int, runs: DataFrame, out: str, state_dir: str) -> None:
    """Compare a micro-batch of listings with each asset's newest stored quote, and carry that on.

    An asset's listings of one batch are scanned in hourly parts that are put
    together afterwards (``operators.history.prior_best``), so an asset that
    fills the batch is spread over many tasks. Runs arrive in order. The state
    is one row per asset, its newest quote after the batch; the state before
    the batch is kept beside it, so a batch that runs again gives the same moves.
    """
    spark = runs.sparkSession
    quotes = history_listings(batch, runs).select(*_MOVE_INPUT, "run_key", "run_bucket").withColumn("fresh", F.lit(True))
    key = F.struct(*newest_quote_key(), F.struct(*_MOVE_INPUT).alias("quote"))
    if _has(spark, state_dir):
        held = spark.read.schema(_MOVE_STATE).parquet(state_dir).filter(F.col("slot") == (batch_id - 1) % 2).drop("slot")
        quotes = quotes.unionByName(
            held.withColumns({"run_key": F.struct("logical_date", "run_id"), "run_bucket": run_bucket("logical_date"), "fresh": F.lit(False)})
        )
    quotes = quotes.checkpoint(eager=True)
    replace_runs(spark, out, price_change_of(quotes).filter("fresh").select("run_id", "id", "last_updated", "current_price_usd", "baseline_price", "change", "change_pct"), runs)
    newest = quotes.groupBy("id").agg(F.max(key)["quote"].alias("q")).select("q.*", F.lit(batch_id % 2).alias("slot"))
    newest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(state_dir)


_MOVE_INPUT = ["id", "run_id", "logical_date", "last_updated", "current_price_usd"]
_MOVE_STATE = "id string, run_id string, logical_date timestamp_ntz, last_updated timestamp_ntz, current_price_usd decimal(38,18), slot int"


def stream_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's price move since its newest stored quote, carried from run to run as listings stream in."""
    configure(spark)
    landed = Landed.read(spark, data_dir)
    root = new_job_dir(spark, "stream-moves")
    landing, out, state_dir, ckpt = root + "/landing/quotes", root + "/moves", root + "/state", root + "/checkpoint"
    phase = _phased(spark, data_dir, "quote_snapshots", landing)
    eligible = _fact_runs(landed).checkpoint(eager=True).withColumn("run_key", F.struct("logical_date", "run_id"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        update_price_moves(batch, batch_id, eligible, out, state_dir)

    for k in range(2):
        phase(k)
        drain(lambda: read_landing(spark, landing, schemas.QUOTE_SNAPSHOTS).writeStream.foreachBatch(per_batch)
              .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    return spark.read.parquet(out).select(
        "run_id", "id", "last_updated", "current_price_usd", "baseline_price",
        F.col("change").alias("price_change_since_last_update"),
        F.col("change_pct").alias("price_change_percentage_since_last_update"),
    )


RATE_STATE = "rate_us long, ld timestamp_ntz, rid string, exchange_rate decimal(16,2), batch_id long"


def update_current_rates(batch: DataFrame, batch_id: int, runs: DataFrame, out: str, state_dir: str) -> None:
    """Store the rate in force at each run of a micro-batch of FX responses.

    State rows carry the batch that wrote them and only earlier batches' are
    read, so a batch that runs again after a stop gives the same rates.
    """
    spark = runs.sparkSession
    b = fx_batches(batch)
    probes = b.select("run_id").join(runs, "run_id").withColumn("run_bucket", run_bucket("logical_date"))
    ev = rate_events(rate_rows(b), runs)
    best = F.struct(F.col("rate_us"), F.col("run_key"), F.col("exchange_rate"))
    e = ev.select("run_id", "run_key", "run_bucket", best.alias("_v"), F.lit(False).alias("_probe"))
    p = probes.select("run_id", "run_key", "run_bucket", F.lit(None).cast(e.schema["_v"].dataType).alias("_v"),
                      F.lit(True).alias("_probe"))
    both = e.unionByName(p).withColumn("_k", F.lit(0)).withColumn("_ord", F.struct("run_key", F.col("_probe").cast("int")))
    scanned = prior_best(both, ["_k"], F.col("_v"), "_best", order="_ord", bucket="run_bucket")
    cur = scanned.filter("_probe").select("run_id", "_best")
    if _has(spark, state_dir):
        prev = spark.read.schema(RATE_STATE).parquet(state_dir).filter(F.col("batch_id") < batch_id).agg(
            F.max(F.struct("rate_us", "ld", "rid", "exchange_rate")).alias("p")).first()["p"]
        if prev is not None:
            rate = F.lit(None if prev["exchange_rate"] is None else str(prev["exchange_rate"])).cast(schemas.RATE)
            held = F.struct(
                F.lit(prev["rate_us"]).cast("long").alias("rate_us"),
                F.struct(F.lit(prev["ld"].isoformat()).cast("timestamp_ntz").alias("logical_date"),
                         F.lit(prev["rid"]).alias("run_id")).alias("run_key"),
                rate.alias("exchange_rate"),
            )
            cur = cur.withColumn("_best", F.coalesce(F.greatest("_best", held), held))
    cur = cur.checkpoint(eager=True)
    replace_runs(spark, out, cur.select("run_id", F.col("_best.exchange_rate").alias("current_rate"),
                 F.timestamp_micros(F.col("_best.rate_us")).cast("timestamp_ntz").alias("current_rate_date")), runs)
    top = cur.agg(F.max("_best").alias("b")).select(
        F.col("b.rate_us").alias("rate_us"), F.col("b.run_key.logical_date").alias("ld"),
        F.col("b.run_key.run_id").alias("rid"), F.col("b.exchange_rate").alias("exchange_rate")).filter("rate_us IS NOT NULL")
    top.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(state_dir)


def stream_latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The USD->ARS rate in force at each run, kept as FX responses stream in.

    The state between micro-batches is one row (the newest rate time, its run
    and value), stored per batch in the job folder.
    """
    configure(spark)
    root = new_job_dir(spark, "stream-rate")
    landing, out, state_dir, ckpt = root + "/landing/fx", root + "/current", root + "/state", root + "/checkpoint"
    phase = _phased(spark, data_dir, "fx_responses", landing)
    runs = run_order(read_landed(spark, data_dir, "run_log"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        update_current_rates(batch, batch_id, runs, out, state_dir)

    for k in range(2):
        phase(k)
        drain(lambda: read_landing(spark, landing, schemas.FX_RESPONSES).writeStream.foreachBatch(per_batch)
              .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    return spark.read.parquet(out).select("run_id", "current_rate", "current_rate_date")


def _has(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def stream_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily run-health counts maintained over four streams (scheduler log and
    both feeds); each micro-batch recomputes only the days it touched."""
    configure(spark)
    root = new_job_dir(spark, "stream-health")
    names = ["quote_snapshots", "quote_pages", "fx_responses", "run_log"]
    paths = {n: f"{root}/landing/{n}" for n in names}
    phases = {n: _phased(spark, data_dir, n, paths[n]) for n in names}
    out, ckpt = root + "/health", root + "/checkpoint"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        tables = [spark.read.schema(schemas.LANDED[n]).parquet(paths[n]) if _has(spark, paths[n])
                  else spark.createDataFrame([], schemas.LANDED[n]) for n in names]
        log = tables[3]
        days = batch.join(log, "run_id").select(F.to_date(F.col("logical_date").cast("timestamp_ntz")).alias("day")).distinct()
        h = health_of(*tables).join(days, "day", "left_semi")
        _overwrite_days(h, out)

    def start():
        streams = [read_landing(spark, paths[n], schemas.LANDED[n]).select("run_id") for n in names]
        u = streams[0]
        for s in streams[1:]:
            u = u.unionByName(s)
        return u.writeStream.foreachBatch(per_batch).option("checkpointLocation", ckpt).trigger(availableNow=True).start()

    for k in range(2):
        for n in names:
            phases[n](k)
        drain(start)
    return spark.read.parquet(out).select(
        "day", "runs", "with_quotes", "with_fx", "processed", "failed_pages", "fx_retries")


def collect_arrivals(wh: Warehouse, quotes_path: str, fx_path: str, run_log: DataFrame, checkpoint: str) -> None:
    """Process everything that has landed in the two folders since the last call with this ``checkpoint``.

    Both folders are read as streams. A run is processed as soon as its
    listings and its FX response have landed, in whatever order runs arrive; a
    batch that is repeated after a failure replaces what it wrote before.
    """
    spark = wh.spark

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Stored first: reading the batch twice would run its state function twice.
        ready = batch.select("run_id").distinct().checkpoint(eager=True)
        if ready.isEmpty():
            return
        quotes = spark.read.schema(schemas.QUOTE_SNAPSHOTS).parquet(quotes_path)
        fx = spark.read.schema(schemas.FX_RESPONSES).parquet(fx_path)
        process_arrivals(wh, Landed(quotes, fx, run_log), ready)

    streams = ready_runs(read_landing(spark, quotes_path, schemas.QUOTE_SNAPSHOTS), read_landing(spark, fx_path, schemas.FX_RESPONSES))
    drain(lambda: streams.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector as a stream over both feeds: each run is processed once its
    listings and its FX response have landed. Returns the quote facts after
    two phases of arrivals with a restart in between."""
    configure(spark)
    root = new_job_dir(spark, "stream-collector")
    paths = {name: f"{root}/landing/{name}" for name in ("quote_snapshots", "fx_responses")}
    phases = [_phased(spark, data_dir, name, path) for name, path in paths.items()]
    run_log = read_landed(spark, data_dir, "run_log")
    wh = Warehouse(spark, root + "/warehouse", run_order(run_log)).create_tables()
    for k in range(2):
        for phase in phases:
            phase(k)
        collect_arrivals(wh, *paths.values(), run_log, root + "/checkpoint")
    return wh.read("fact_quote").select(*schemas.FACT_QUOTE.fieldNames())
