"""Collector jobs over a folder of landed tables.

Each job builds its warehouse in a fresh folder under the session's work
folder (``quotelake.session.new_job_dir``) and returns what it reads back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators.fx import fx_batches
from quotelake.operators.listings import normalize_stage
from quotelake.operators.rates import rate_events
from quotelake.plans.collector import (
    DERIVED,
    Landed,
    asset_rows,
    currency_rows,
    deduped_staging,
    fact_rows,
    process_arrivals,
    process_runs,
    rate_rows,
    staging_rows,
    tier_rows,
)
from quotelake.plans.common import table
from quotelake.plans.landing import land_new_runs, read_landed_set
from quotelake.plans.warehouse import Warehouse
from quotelake.session import new_job_dir
from quotelake.sources.feeds import parse_market_pages
from quotelake.sources.tables import run_order


def _warehouse(spark: SparkSession, name: str, landed: Landed, create: bool = True) -> Warehouse:
    wh = Warehouse(spark, new_job_dir(spark, name), landed.runs())
    return wh.create_tables() if create else wh


def _all_runs(landed: Landed) -> DataFrame:
    return landed.run_log.select("run_id")


def _fact_columns(df: DataFrame) -> DataFrame:
    return df.select(*schemas.FACT_QUOTE.fieldNames())


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the six warehouse tables (empty, declared columns, run partitioning)
    if absent; creating them again leaves them as they are. Returns table_name,
    exists and row_count."""
    landed = Landed.read(spark, data_dir)
    wh = _warehouse(spark, "create", landed)
    wh.create_tables()
    return wh.row_counts()


def stage_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the normalised listings of every run with an accepted FX batch;
    other runs are skipped and reported (``_skipped_runs`` beside the tables)."""
    landed = Landed.read(spark, data_dir)
    wh = _warehouse(spark, "stage", landed, create=False)
    batches = fx_batches(landed.fx)
    accepted = batches.filter("accepted").select("run_id")
    wh.write_runs("stg_quotes", staging_rows(landed.snapshots, accepted))
    skipped = landed.snapshots.select("run_id").distinct().join(accepted, "run_id", "left_anti")
    skipped.withColumn("reason", F.lit("fx_rejected")).write.mode("append").parquet(wh.root + "/_skipped_runs")
    return wh.read("stg_quotes")


def load_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the currency dimension, then one rate row per run with an accepted
    batch; rejected batches are written to ``_rejected_batches``."""
    landed = Landed.read(spark, data_dir)
    wh = _warehouse(spark, "rates", landed, create=False)
    batches = fx_batches(landed.fx).checkpoint(eager=True)
    wh.append("dim_currency", currency_rows(batches))
    wh.write_runs("fact_rate", rate_rows(batches))
    batches.filter(~F.col("accepted")).select("run_id", "reason", "n_objects").write.mode("append").parquet(
        wh.root + "/_rejected_batches"
    )
    return wh.read("fact_rate")


def load_currency_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each currency code of an accepted batch once into the currency dimension."""
    landed = Landed.read(spark, data_dir)
    wh = _warehouse(spark, "currency", landed)
    batches = fx_batches(landed.fx)
    for _ in range(2):  # a second load finds every code present and adds nothing
        have = wh.read("dim_currency").select("currency_id")
        new = currency_rows(batches).join(have, "currency_id", "left_anti").checkpoint(eager=True)
        wh.append("dim_currency", new)
    return wh.read("dim_currency")


def _staged_listings(landed: Landed) -> DataFrame:
    batches = fx_batches(landed.fx)
    accepted = batches.filter("accepted").select("run_id")
    return deduped_staging(staging_rows(landed.snapshots, accepted), landed.runs())


def load_asset_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each asset of the staged runs once, with its identity from its earliest staged run."""
    landed = Landed.read(spark, data_dir)
    wh = _warehouse(spark, "assets", landed)
    rows = asset_rows(_staged_listings(landed))
    have = wh.read("dim_asset").select("id")
    wh.append("dim_asset", rows.join(have, "id", "left_anti").checkpoint(eager=True))
    return wh.read("dim_asset")


def build_quote_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote facts over all runs in one plan: deduplicated staged listings, their
    price change since the newest earlier fact, and the nearest loaded rate."""
    landed = Landed.read(spark, data_dir)
    wh = _warehouse(spark, "facts", landed, create=False)
    batches = fx_batches(landed.fx)
    events = rate_events(rate_rows(batches), landed.runs())
    facts = fact_rows(_staged_listings(landed), events, None)
    wh.write_runs("fact_quote", facts)
    return _fact_columns(wh.read("fact_quote"))


def build_tier_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier facts of every staged run (written even for runs without quote facts)."""
    landed = Landed.read(spark, data_dir)
    wh = _warehouse(spark, "tiers", landed, create=False)
    wh.write_runs("fact_tier", tier_rows(_staged_listings(landed)))
    return wh.read("fact_tier")


def backfill_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the whole history in one job; returns each table's row count.

    Skipped runs are written to ``_skipped_runs`` beside the tables.
    """
    landed = Landed.read(spark, data_dir)
    wh = _warehouse(spark, "backfill", landed)
    report = process_runs(wh, landed, _all_runs(landed))
    report.write.mode("append").parquet(wh.root + "/_skipped_runs")
    return wh.row_counts().select("table_name", "row_count")


def _runs_before(landed: Landed, key_col, bound) -> DataFrame:
    return landed.runs().filter(key_col < bound).select("run_id")


def _latest_staged_run(landed: Landed):
    accepted = fx_batches(landed.fx).filter("accepted").select("run_id")
    have = landed.snapshots.select("run_id").distinct().join(accepted, "run_id", "left_semi")
    top = have.join(landed.runs(), "run_id").agg(F.max("run_key").alias("k")).first()["k"]
    return top


def run_collector_once(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Process one run end to end after all earlier runs, twice; the second
    pass replaces the first's output. Returns the run's quote facts.

    With no ``run_id`` the latest run with listings and an accepted batch is taken.
    """
    landed = Landed.read(spark, data_dir)
    runs = landed.runs()
    if run_id is None:
        key = _latest_staged_run(landed)
    else:
        row = runs.filter(F.col("run_id") == run_id).select("run_key").first()
        key = row["run_key"] if row else None
    wh = _warehouse(spark, "once", landed)
    if key is None:
        return _fact_columns(wh.read("fact_quote")).limit(0)
    run_id = key["run_id"]
    bound = F.struct(F.lit(key["logical_date"].isoformat()).cast("timestamp_ntz"), F.lit(run_id))
    process_runs(wh, landed, runs.filter(F.col("run_key") < bound).select("run_id"))
    this = spark.createDataFrame([(run_id,)], "run_id string")
    for _ in range(2):
        process_runs(wh, landed, this).write.mode("append").parquet(wh.root + "/_skipped_runs")
    return _fact_columns(wh.read("fact_quote").filter(F.col("run_id") == run_id))


def catch_up_new_runs(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Bring a warehouse holding the runs before ``cutoff`` up to date by
    processing only the runs from ``cutoff`` on. Returns their quote facts.

    With no ``cutoff`` the midpoint of the logged runs' time span is used.
    """
    landed = Landed.read(spark, data_dir)
    runs = landed.runs()
    if cutoff is None:
        span = runs.agg(F.min("logical_date").alias("a"), F.max("logical_date").alias("b")).first()
        cutoff = span["a"] + (span["b"] - span["a"]) / 2
    c = F.lit(cutoff.isoformat() if hasattr(cutoff, "isoformat") else str(cutoff)).cast("timestamp_ntz")
    wh = _warehouse(spark, "catchup", landed)
    process_runs(wh, landed, runs.filter(F.col("logical_date") < c).select("run_id"))
    newer = runs.filter(F.col("logical_date") >= c).select("run_id")
    process_runs(wh, landed, newer).write.mode("append").parquet(wh.root + "/_skipped_runs")
    return _fact_columns(wh.read("fact_quote").join(newer, "run_id", "left_semi"))


#: A history is backfilled in up to this many chunks, unless it spans more years.
MOST_CHUNKS = 6


class _Stop(Exception):
    """Raised to interrupt a backfill part way, as a crash would."""


def chunk_unit(runs: DataFrame) -> str:
    """The shortest of week, month, quarter and year that cuts the runs into few chunks.

    Each chunk costs some time however few runs it has, so a long history must
    not be cut into weeks.
    """
    units = ("week", "month", "quarter", "year")
    chunks = runs.agg(*[F.count_distinct(F.date_trunc(u, "logical_date")).alias(u) for u in units]).first()
    return next((u for u in units if chunks[u] <= MOST_CHUNKS), units[-1])


def backfill_in_chunks(wh: Warehouse, landed: Landed, after_step=None, chunk: str | None = None) -> None:
    """Backfill one chunk of runs at a time (runs whose logical date falls in
    the same ``chunk``, a ``date_trunc`` unit; by default one that suits the
    history, see :func:`chunk_unit`), recording the runs of each
    finished chunk in ``_progress``. A restart processes only runs that are not
    recorded there, which replaces any partially written run."""
    spark = wh.spark
    progress_path = wh.root + "/_progress"
    p, fs = wh._fs_path(progress_path)
    runs = landed.runs()
    runs = runs.withColumn("chunk", F.to_date(F.date_trunc(chunk or chunk_unit(runs), "logical_date")))
    if fs.exists(p):
        runs = runs.join(spark.read.schema("run_id string").parquet(progress_path), "run_id", "left_anti")
    runs = runs.select("run_id", "chunk").checkpoint(eager=True)
    for (start,) in runs.select("chunk").distinct().orderBy("chunk").collect():
        sel = runs.filter(F.col("chunk") == F.lit(start)).select("run_id")
        process_runs(wh, landed, sel, after_step=after_step).write.mode("append").parquet(wh.root + "/_skipped_runs")
        sel.write.mode("append").parquet(progress_path)


def resume_backfill_after_stop(spark: SparkSession, data_dir: str, stop_day: int | None = None, stop_step: str = "facts") -> DataFrame:
    """Stop a chunked backfill in the middle of a chunk (after ``stop_step`` of
    chunk number ``stop_day``, default the middle one), restart it, and return
    the final quote facts, which equal an uninterrupted backfill's."""
    landed = Landed.read(spark, data_dir)
    wh = _warehouse(spark, "resume", landed)
    runs = landed.runs()
    n_chunks = runs.select(F.date_trunc(chunk_unit(runs), "logical_date")).distinct().count()
    target = n_chunks // 2 if stop_day is None else stop_day
    seen = {"days": 0, "stopped": False}

    def crash(step: str) -> None:
        if step == "purge":
            seen["days"] += 1
        if not seen["stopped"] and seen["days"] == target and step == stop_step:
            seen["stopped"] = True
            raise _Stop(step)

    try:
        backfill_in_chunks(wh, landed, after_step=crash)
    except _Stop:
        pass
    restarted = Warehouse(spark, wh.root, landed.runs()).adopt(wh)
    backfill_in_chunks(restarted, landed)
    return _fact_columns(restarted.read("fact_quote"))


def purge_staging_run(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Stage every run, then delete run ``run_id`` (default: the latest staged
    run) from staging twice; returns the staging rows left."""
    landed = Landed.read(spark, data_dir)
    wh = _warehouse(spark, "purge", landed, create=False)
    accepted = fx_batches(landed.fx).filter("accepted").select("run_id")
    wh.write_runs("stg_quotes", staging_rows(landed.snapshots, accepted))
    if run_id is None:
        key = _latest_staged_run(landed)
        run_id = key["run_id"] if key else ""
    for _ in range(2):
        wh.purge_run("stg_quotes", run_id)
    return wh.read("stg_quotes").select("run_id", "id", "current_price_usd", "market_cap", "last_updated")


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a full backfill, empty staging, assets, quote and tier facts and drop
    the two currency tables, twice. Returns table_name, exists, row_count."""
    landed = Landed.read(spark, data_dir)
    wh = _warehouse(spark, "reset", landed)
    process_runs(wh, landed, _all_runs(landed))
    for _ in range(2):
        for name in ("stg_quotes", "dim_asset", "fact_quote", "fact_tier"):
            wh.truncate(name)
        for name in ("dim_currency", "fact_rate"):
            wh.drop(name)
    return wh.row_counts()


def run_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed run: listings extracted, transformed, staged, and its quote and tier facts."""
    landed = Landed.read(spark, data_dir)
    batches = fx_batches(landed.fx)
    accepted = batches.filter("accepted").select("run_id", F.lit(True).alias("ok"))
    extracted = landed.snapshots.groupBy("run_id").agg(F.count(F.lit(1)).alias("extracted"))
    transformed = normalize_stage(landed.snapshots).groupBy("run_id").agg(F.count(F.lit(1)).alias("transformed"))
    staged = _staged_listings(landed)
    events = rate_events(rate_rows(batches), landed.runs())
    facts = fact_rows(staged, events, None).groupBy("run_id").agg(F.count(F.lit(1)).alias("facts"))
    tiers = tier_rows(staged).groupBy("run_id").agg(F.count(F.lit(1)).alias("tiers"))
    out = extracted.join(transformed, "run_id", "left").join(accepted, "run_id", "left")
    out = out.join(facts, "run_id", "left").join(tiers, "run_id", "left")
    return out.select(
        "run_id",
        "extracted",
        "transformed",
        F.when(F.col("ok"), F.col("extracted")).otherwise(F.lit(0)).cast("long").alias("loaded"),
        F.coalesce("facts", F.lit(0)).cast("long").alias("facts"),
        F.coalesce("tiers", F.lit(0)).cast("long").alias("tiers"),
    )


def recover_late_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the runs whose FX batch changed with a later try, and correct the facts that depend on them.

    The warehouse first holds what each run's first FX response gives. Returns
    every quote fact that the later tries changed: ``action`` is ``added``,
    ``removed`` or ``corrected``, with the values it has now.
    """
    landed = Landed.read(spark, data_dir)
    tries = Window.partitionBy("run_id").orderBy("requested_at")
    first_try = landed.fx.withColumn("try", F.row_number().over(tries)).filter("try = 1").drop("try")
    wh = _warehouse(spark, "recover", landed)
    process_runs(wh, replace(landed, fx=first_try), _all_runs(landed))
    before = fact_states(wh.read("fact_quote")).checkpoint(eager=True)

    outcome = lambda fx, name: fx_batches(fx).select("run_id", F.struct("accepted", "exchange_rate", "exchange_rate_date").alias(name))
    retried = landed.fx.groupBy("run_id").count().filter("count > 1").select("run_id")
    again = landed.fx.join(retried, "run_id", "left_semi")
    changed = outcome(first_try.join(retried, "run_id", "left_semi"), "was").join(outcome(again, "is"), "run_id")
    process_arrivals(wh, landed, changed.filter(~F.col("was").eqNullSafe(F.col("is"))).select("run_id"))
    return changed_facts(before, fact_states(wh.read("fact_quote")))


def fact_states(facts: DataFrame) -> DataFrame:
    """What tells whether a quote fact changed: its keys, derived values and a SHA-256 digest of all columns."""
    text = F.to_json(F.struct(*facts.columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return facts.select("run_id", "id", *DERIVED, F.unhex(F.sha2(text, 256)).alias("digest"))


def changed_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Quote facts that differ in any column between two :func:`fact_states` of the fact table, with their present values."""
    facts = lambda df, name: df.select("run_id", "id", F.struct("digest", *DERIVED).alias(name))
    both = facts(before, "was").join(facts(after, "is"), ["run_id", "id"], "full_outer")
    action = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").otherwise("corrected")
    differs = ~F.col("was.digest").eqNullSafe(F.col("is.digest"))
    return both.filter(differs).select("run_id", "id", action.alias("action"), *[F.col(f"is.{c}") for c in DERIVED])


def take_in_feeds(wh: Warehouse, pages: DataFrame, fx: DataFrame, run_log: DataFrame, landed_path: str) -> DataFrame:
    """Take newly fetched market pages and FX responses into the warehouse; returns the runs processed.

    Good pages are landed, each run once; bad ones go to ``_quarantine``
    beside the tables, skipped runs to ``_skipped_runs``. Every landed run that
    ``_processed_runs`` does not list yet, and every such run with an FX
    response, is then processed and listed there. A call that stopped half-way
    is finished by the next one, and a call without new runs changes nothing.
    """
    spark, runs = wh.spark, run_order(run_log)
    rows, bad = parse_market_pages(pages)
    land_new_runs(spark, rows.drop("page"), landed_path, schemas.QUOTE_SNAPSHOTS, runs)
    snapshots = read_landed_set(spark, landed_path, schemas.QUOTE_SNAPSHOTS)
    done = spark.createDataFrame([], "run_id string")
    path, fs = wh._fs_path(wh.root + "/_processed_runs")
    if fs.exists(path):
        done = spark.read.schema("run_id string").parquet(wh.root + "/_processed_runs")
    known = snapshots.select("run_id").unionByName(fx.select("run_id")).distinct()
    new = known.join(done, "run_id", "left_anti").checkpoint(eager=True)
    if not new.isEmpty():
        bad.join(new, "run_id", "left_semi").write.mode("append").parquet(wh.root + "/_quarantine")
        process_arrivals(wh, Landed(snapshots, fx, run_log), new).write.mode("append").parquet(wh.root + "/_skipped_runs")
        new.write.mode("append").parquet(wh.root + "/_processed_runs")
    return new


def process_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a warehouse of the landed snapshots up to date with the raw market pages fetched since.

    Returns the quote facts of the runs that only the pages hold.
    """
    landed = Landed.read(spark, data_dir)
    wh = _warehouse(spark, "feeds", landed)
    pages = table(spark, data_dir, "quote_pages")
    path = wh.root + "/_landed"
    land_new_runs(spark, landed.snapshots, path, schemas.QUOTE_SNAPSHOTS, landed.runs())
    first = landed.fx.join(landed.snapshots.select("run_id").distinct(), "run_id", "left_semi")
    take_in_feeds(wh, pages.limit(0), first, landed.run_log, path)
    take_in_feeds(wh, pages, landed.fx, landed.run_log, path)
    fetched = pages.select("run_id").distinct().join(landed.snapshots.select("run_id"), "run_id", "left_anti")
    return _fact_columns(wh.read("fact_quote").join(fetched, "run_id", "left_semi"))
