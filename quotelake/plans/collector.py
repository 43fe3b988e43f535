"""The collector: load rates, stage listings, maintain dimensions, build quote
and tier facts, purge staging -- for one run, a set of runs, or the whole
history in one job.

Every path goes through :func:`process_runs`, which processes a set N of runs
against what the warehouse already holds, with the semantics of processing
N's runs one at a time in run order:

* a run is staged only when its FX batch is accepted; its rate is loaded first;
* a listing's rate is the nearest among the rates loaded by runs up to its own
  (``operators.rates.available_nearest``); a run with no rate yet writes no
  facts, but its tiers are still written;
* a listing's baseline is the newest stored fact of the asset in earlier runs
  (``operators.summary.with_baseline``), never a fact of its own run; it comes
  from a table of newest quotes, not from all facts (``plans.latest_quotes``);
* an asset enters the asset dimension with its identity from its earliest
  staged run, and is never updated.

Reruns replace the affected runs' partitions, so processing a run twice, or
restarting a stopped backfill, leaves every table as a single pass would.

:func:`process_arrivals` does the same for runs that may come late: it also
corrects what later runs, processed before, took from the tables without them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions import currency_name, mul_price_rate, short_number
from quotelake.operators.fx import DEFAULT_PAIR, accepted_rates, fx_batches
from quotelake.operators.history import DEFAULT_BUCKET_SECONDS, run_bucket
from quotelake.operators.listings import normalize_stage, one_row_per_asset
from quotelake.operators.rates import available_nearest, rate_events
from quotelake.operators.summary import price_change_of, tier_summary_of
from quotelake.plans.latest_quotes import LatestQuotes, key_literal, key_range
from quotelake.plans.warehouse import PARTITION, Warehouse
from quotelake.session import configure
from quotelake.sources.tables import read_landed, run_order


#: Run ids that are joined without a shuffle: about 5 MB.
FEW_RUNS = 100_000


@dataclass
class Landed:
    """The collector's inputs: landed listings, FX responses and the run log."""

    snapshots: DataFrame
    fx: DataFrame
    run_log: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Landed":
        configure(spark)
        return cls(
            read_landed(spark, data_dir, "quote_snapshots"),
            read_landed(spark, data_dir, "fx_responses"),
            read_landed(spark, data_dir, "run_log"),
        )

    def runs(self) -> DataFrame:
        return run_order(self.run_log)


def _with_order(df: DataFrame, runs: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    return df.join(runs, "run_id", "inner").withColumn("run_bucket", run_bucket("logical_date", bucket_seconds))


def staging_rows(snapshots: DataFrame, accepted_runs: DataFrame) -> DataFrame:
    """stg_quotes rows: every listing of a run with an accepted FX batch,
    normalised, with the short market-cap label; the two since-last-update
    columns are null at this stage."""
    s = normalize_stage(snapshots).join(accepted_runs, "run_id", "left_semi")
    s = s.withColumns(
        {
            "market_cap_short_number": short_number("market_cap"),
            "price_change_since_last_update": F.lit(None).cast(schemas.PRICE),
            "price_change_percentage_since_last_update": F.lit(None).cast(schemas.PRICE),
            "load_date": F.localtimestamp(),
        }
    )
    return s.select(*schemas.STG_QUOTES.fieldNames())


def rate_rows(batches: DataFrame, pair=DEFAULT_PAIR) -> DataFrame:
    """fact_rate rows: one per run with an accepted FX batch."""
    return accepted_rates(batches, pair).withColumn("load_date", F.localtimestamp()).select(
        *schemas.FACT_RATE.fieldNames()
    )


def currency_rows(batches: DataFrame, pair=DEFAULT_PAIR) -> DataFrame:
    """dim_currency candidates: both codes of the pair, named, when any batch is accepted."""
    any_ok = batches.filter("accepted").select("run_id").limit(1)
    codes = F.array(*[F.struct(F.lit(c).alias("currency_id"), currency_name(F.lit(c)).alias("currency_name")) for c in pair])
    return any_ok.select(F.inline(codes)).withColumn("created_date", F.localtimestamp())


def deduped_staging(staged: DataFrame, runs: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Staged rows, one per asset and run, with run_key and run_bucket."""
    ordered = _with_order(staged, runs, bucket_seconds)
    return one_row_per_asset(ordered, time_col="last_updated", keys=("id", "run_bucket", "run_id"))


#: What a fact derives from other runs, and what that is found from.
DERIVED = ["price_change_since_last_update", "price_change_percentage_since_last_update", "current_price_other_currency"]
_QUOTE = ["run_id", "id", "run_key", "run_bucket", "last_updated", "current_price_usd"]


def fact_rows(new_listings: DataFrame, events: DataFrame, old_facts: DataFrame | None, pair=DEFAULT_PAIR) -> DataFrame:
    """fact_quote rows of the deduplicated staged listings in ``new_listings``, with their run_key.

    Only the few columns of :func:`fact_values` pass through its joins and
    windows; the listings themselves are joined once.
    """
    facts = new_listings.drop(*DERIVED).join(fact_values(new_listings, events, old_facts), ["run_id", "id"])
    return facts.withColumn("other_currency", F.lit(pair[1])).select(*schemas.FACT_QUOTE.fieldNames(), "run_key")


def fact_values(quotes: DataFrame, events: DataFrame, old_facts: DataFrame | None) -> DataFrame:
    """run_id, id and the ``DERIVED`` columns of every quote that has a rate.

    ``events`` are the loaded rates in run order (``rate_events``);
    ``old_facts`` are stored facts of other runs (with run_key and run_bucket),
    used as baselines together with the quotes themselves.
    """
    conv = available_nearest(quotes.select(_QUOTE), events)
    conv = conv.withColumn("_new", F.lit(True))
    hist = conv
    if old_facts is not None:
        old = old_facts.select(
            "run_id", "id", "run_key", "run_bucket", "last_updated", "current_price_usd", F.lit(False).alias("_new")
        )
        hist = conv.unionByName(old, allowMissingColumns=True)
    changed = price_change_of(hist).filter("_new")
    out = changed.withColumns(
        {
            "price_change_since_last_update": F.col("change"),
            "price_change_percentage_since_last_update": F.col("change_pct"),
            "current_price_other_currency": mul_price_rate("current_price_usd", "exchange_rate"),
        }
    )
    return out.select("run_id", "id", *DERIVED)


def tier_rows(new_listings: DataFrame) -> DataFrame:
    """fact_tier rows of the deduplicated staged listings."""
    return tier_summary_of(new_listings).withColumn("load_date", F.localtimestamp()).select(
        *schemas.FACT_TIER.fieldNames()
    )


def asset_rows(new_listings: DataFrame) -> DataFrame:
    """dim_asset candidates: identity of each asset in its earliest run here."""
    first = new_listings.groupBy("id").agg(F.min(F.struct("run_key", "symbol", "name", "image")).alias("f"))
    return first.select("id", "f.symbol", "f.name", "f.image")


def _materialize(df: DataFrame) -> DataFrame:
    """Cut lineage through the session's checkpoint folder, so a table can be
    rewritten from rows computed out of its own earlier contents."""
    return df.checkpoint(eager=True)


def _materialize_runs(run_ids: DataFrame) -> DataFrame:
    """Materialised run ids; few are sent to all tasks, so that no table is shuffled to find their rows."""
    run_ids = _materialize(run_ids)
    return F.broadcast(run_ids) if run_ids.count() <= FEW_RUNS else run_ids


def process_runs(wh: Warehouse, landed: Landed, selected: DataFrame, pair=DEFAULT_PAIR, after_step=None) -> DataFrame:
    """Process the runs listed in ``selected`` (a DataFrame with ``run_id``).

    ``after_step``, if given, is called with the name of each finished step
    (``rates``, ``staging``, ``assets``, ``facts``, ``tiers``, ``purge``); an
    exception it raises stops the processing there, as a crash would.

    What the selected runs wrote before is replaced, also where they now write nothing.

    Returns the report of selected runs that were skipped: run_id and reason
    (``fx_rejected``: no accepted FX batch; ``no_listings``: nothing landed).
    """
    step = after_step or (lambda name: None)
    spark = wh.spark
    wh.create_tables()
    runs = landed.runs()
    sel = selected.select("run_id").distinct()
    sel_ids = _materialize_runs(sel)

    batches = fx_batches(landed.fx.join(sel_ids, "run_id", "left_semi"), pair[0])
    batches = _materialize(batches)

    # 1. Rates first: currency dimension, then the rate facts of the selected runs.
    cur = currency_rows(batches, pair)
    have = wh.read("dim_currency").select("currency_id")
    new_cur = _materialize(cur.join(have, "currency_id", "left_anti"))
    wh.append("dim_currency", new_cur)
    wh.write_runs("fact_rate", rate_rows(batches, pair), sel_ids)
    step("rates")

    # 2. Staging.
    accepted = batches.filter("accepted").select("run_id")
    snaps = landed.snapshots.join(sel_ids, "run_id", "left_semi")
    wh.write_runs("stg_quotes", staging_rows(snaps, accepted), sel_ids)

    staged = wh.read("stg_quotes").join(sel_ids, "run_id", "left_semi")
    new_listings = _materialize(deduped_staging(staged, runs))
    step("staging")

    # 3. Asset dimension.
    known = wh.read("dim_asset").select("id")
    wh.append("dim_asset", _materialize(asset_rows(new_listings).join(known, "id", "left_anti")))
    step("assets")

    # 4. Quote facts: rates loaded so far, baselines from other runs' facts.
    span = key_range(runs.join(sel_ids, "run_id", "left_semi"))
    if span:
        events = rate_events(wh.read("fact_rate"), runs)
        latest = LatestQuotes(wh, runs)
        latest.forget_from(span[0])
        old, free_copy = latest.earlier(*span, sel_ids)
        old = _materialize(old)
        wh.write_runs("fact_quote", fact_rows(new_listings, events, old, pair), sel_ids)
        facts = wh._stored("fact_quote").filter(F.col(PARTITION).between(F.lit(span[0][0].date()), F.lit(span[1][0].date())))
        facts = facts.join(sel_ids, "run_id", "left_semi")
        latest.keep(free_copy, old.unionByName(_with_order(facts, runs).select(old.columns)), span[1])
    step("facts")

    # 5. Tier facts, written even for runs that wrote no quote facts.
    wh.write_runs("fact_tier", tier_rows(new_listings), sel_ids)
    step("tiers")

    # 6. Purge the selected runs from staging.
    wh.purge_runs("stg_quotes", sel_ids)
    step("purge")

    listed = snaps.select("run_id").distinct().withColumn("_listed", F.lit(True))
    report = (
        sel_ids.join(batches.select("run_id", "accepted"), "run_id", "left")
        .join(listed, "run_id", "left")
        .select(
            "run_id",
            F.when(~F.coalesce("accepted", F.lit(False)), F.lit("fx_rejected"))
            .when(F.col("_listed").isNull(), F.lit("no_listings"))
            .alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )
    return report


def process_arrivals(wh: Warehouse, landed: Landed, selected: DataFrame, pair=DEFAULT_PAIR) -> DataFrame:
    """Process the runs listed in ``selected``, some of which may come after later runs were processed.

    Afterwards all tables are as if every run had been processed in order. The
    report is that of :func:`process_runs`.
    """
    runs = landed.runs()
    wh.create_tables()
    sel_ids = _materialize_runs(selected.select("run_id").distinct())
    span = key_range(runs.join(sel_ids, "run_id", "left_semi"))
    later = runs.filter(F.col("run_key") > key_literal(span[0])).join(sel_ids, "run_id", "left_anti") if span else runs.limit(0)
    # Tiers are written for every staged run: those of them without facts had no rate yet, and may have one now.
    waiting = wh.read("fact_tier").join(later, "run_id", "left_semi").select("run_id").distinct()
    waiting = _materialize(waiting.join(wh.read("fact_quote").select("run_id").distinct(), "run_id", "left_anti"))
    report = process_runs(wh, landed, sel_ids.unionByName(waiting), pair)
    if span:
        correct_later_facts(wh, runs, span[0], sel_ids.unionByName(waiting))
        correct_assets(wh, landed, sel_ids)
    return report.join(sel_ids, "run_id", "left_semi")


def correct_later_facts(wh: Warehouse, runs: DataFrame, first: tuple, done: DataFrame) -> None:
    """Bring stored facts of runs after ``first`` in line with what is stored now.

    Their price change and rate are found again, from the facts' own prices and
    times. Only runs in which something differs are written. Runs in ``done``
    are up to date and left alone.
    """
    stored = wh._stored("fact_quote").filter(F.col(PARTITION) >= F.lit(first[0].date())).drop("run_date", "run_part")
    later = _with_order(stored.join(done, "run_id", "left_anti"), runs).filter(F.col("run_key") > key_literal(first))
    later = _materialize(later.select(*_QUOTE, *DERIVED))
    span = key_range(later)
    if span is None:
        return
    latest = LatestQuotes(wh, runs)
    old, _ = latest.earlier(first, span[1], later.select("run_id").distinct())
    fresh = _materialize(fact_values(later, rate_events(wh.read("fact_rate"), runs), old))

    values = lambda df, name: df.select("run_id", "id", F.struct(*DERIVED).alias(name))
    both = values(later, "was").join(values(fresh, "is"), ["run_id", "id"], "left")
    wrong = _materialize(both.filter(~F.col("was").eqNullSafe(F.col("is"))).select("run_id", F.col("is").isNull().alias("gone")))
    if wrong.isEmpty():
        return
    if not wrong.filter("gone").isEmpty():
        latest.forget_from(first)
    changed = wrong.select("run_id").distinct()
    wh.write_runs("fact_quote", stored.drop(*DERIVED).join(changed, "run_id", "left_semi").join(fresh, ["run_id", "id"]), changed)


def correct_assets(wh: Warehouse, landed: Landed, arrived: DataFrame) -> None:
    """Give the assets listed in the ``arrived`` runs their identity from their earliest staged run."""
    runs = landed.runs()
    staged = landed.snapshots.join(wh.read("fact_rate").select("run_id"), "run_id", "left_semi")
    touched = _materialize(landed.snapshots.join(arrived, "run_id", "left_semi").select("id").distinct())
    # The earliest runs are found on two columns; only their listings are read in full.
    first = staged.select("id", "run_id").join(touched, "id", "left_semi").join(runs, "run_id").groupBy("id").agg(F.min("run_key").alias("k"))
    listings = staged.join(first.select("id", F.col("k.run_id").alias("run_id")), ["id", "run_id"], "left_semi")
    right = asset_rows(deduped_staging(staging_rows(listings, runs), runs))
    known = wh.read("dim_asset")
    wrong = known.join(touched, "id", "left_semi")
    if right.exceptAll(wrong).isEmpty() and wrong.exceptAll(right).isEmpty():
        return
    wh.overwrite("dim_asset", _materialize(known.join(touched, "id", "left_anti").unionByName(right)))
