"""Listings: normalisation, one listing per asset and run, run order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.numbers import normalize_decimal, normalize_int
from quotelake.functions.time import parse_timestamp

# Helper column holding the parsed quote time while a listing is still raw.
QUOTE_TIME = "_quote_time"


def with_quote_time(listings: DataFrame, column: str = "last_updated") -> DataFrame:
    """Add the parsed quote time (UTC ``timestamp_ntz``) of raw text ``last_updated``."""
    return listings.withColumn(QUOTE_TIME, parse_timestamp(column))


def listing_preference(time_col: str, rank_col: str = "market_cap_rank"):
    """Sort order that puts the listing an asset keeps within a run first:
    newest quote time, then smallest rank, nulls last in both."""
    return [F.col(time_col).desc_nulls_last(), F.col(rank_col).asc_nulls_last()]


def one_row_per_asset(
    listings: DataFrame,
    time_col: str | None = None,
    keys=("run_id", "id"),
    extra_partition: tuple = (),
) -> DataFrame:
    """Collapse an asset listed more than once in a run to one listing.

    The kept listing has the newest quote time, then the smallest rank, nulls
    last; remaining ties keep any one. ``time_col`` must be a parsed time
    (raw listings get one from :func:`with_quote_time`). ``extra_partition``
    adds columns that are constant within a run (such as a time bucket) to the
    window's partitioning, so a later window over those columns reuses the
    same shuffle.
    """
    drop_time = False
    if time_col is None:
        listings = with_quote_time(listings)
        time_col = QUOTE_TIME
        drop_time = True
    w = Window.partitionBy(*keys, *extra_partition).orderBy(*listing_preference(time_col))
    out = listings.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")
    return out.drop(QUOTE_TIME) if drop_time else out


def normalize_stage(listings: DataFrame, time_cols_parsed: bool = False) -> DataFrame:
    """Raw listings -> the normalised stage columns (see ``schemas.STAGE``).

    Prices and percentages: half-even at 18 places of the double's shortest
    text. Market-cap changes: likewise, then half-up to 2 places. Sizes:
    truncated toward zero to whole numbers (market cap stored at 2 places).
    Times: parsed with their own offset as UTC. NaN and null give null; a whole
    number beyond the bigint range raises. Other columns pass through.
    """
    cols = {}
    for c in schemas.PRICE_COLUMNS:
        out = "current_price_usd" if c == "current_price" else c
        cols[out] = normalize_decimal(c, 18)
    for c in schemas.CAP_CHANGE_COLUMNS:
        cols[c] = normalize_decimal(c, 18).cast(schemas.MONEY_CAP)
    for c in schemas.SIZE_COLUMNS:
        v = normalize_int(c)
        cols[c] = v.cast(schemas.MONEY_CAP) if c == "market_cap" else v
    if not time_cols_parsed:
        for c in schemas.DATE_COLUMNS:
            cols[c] = parse_timestamp(c)
    return listings.withColumns(cols)


def stage_columns(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Select the stage columns in stored order, plus ``extra``."""
    return df.select(*schemas.STAGE.fieldNames(), *(extra or []))


def normalized_listings(snapshots: DataFrame) -> DataFrame:
    """Every landed listing, repeats kept, as normalised stage rows."""
    return stage_columns(normalize_stage(snapshots))


def with_run_order(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach ``logical_date`` and ``run_key`` of each listing's run.

    Runs come from ``sources.run_order``; an inner join, since every landed
    run is in the scheduler log. The planner broadcasts the runs when they
    are small and shuffles both sides on ``run_id`` otherwise.
    """
    return listings.join(runs, "run_id", "inner")


def history_listings(snapshots: DataFrame, runs: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Normalised listings, one per asset and run, with run order and time bucket.

    This is the common input of the per-asset history jobs: ``run_id``, the
    stage columns, ``logical_date``, ``run_key`` and ``run_bucket`` (the start
    of the run's time bucket; see ``operators.history``).
    """
    from quotelake.operators.history import DEFAULT_BUCKET_SECONDS, run_bucket

    width = bucket_seconds or DEFAULT_BUCKET_SECONDS
    staged = normalize_stage(snapshots)
    ordered = with_run_order(staged, runs).withColumn("run_bucket", run_bucket("logical_date", width))
    dedup = one_row_per_asset(ordered, time_col="last_updated", keys=("id", "run_bucket", "run_id"))
    return dedup.select(*schemas.STAGE.fieldNames(), "logical_date", "run_key", "run_bucket")
