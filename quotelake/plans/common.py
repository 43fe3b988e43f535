"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.fx import accepted_rates, fx_batches
from quotelake.operators.history import DEFAULT_BUCKET_SECONDS
from quotelake.operators.listings import history_listings
from quotelake.session import configure
from quotelake.sources.tables import read_landed, run_order


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_landed(spark, data_dir, name)


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """run_id, logical_date (UTC), run_key."""
    return run_order(table(spark, data_dir, "run_log"))


def listings(
    spark: SparkSession, data_dir: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, materialize: bool = False
) -> DataFrame:
    """Normalised listings of every landed run, one per asset and run, with
    run order (see ``operators.listings.history_listings``).

    The history scans read these rows in two branches (within-bucket scan and
    bucket totals) whose pruned columns differ, so Spark derives them twice.
    With ``materialize`` they are written once to the checkpoint folder
    instead -- worth it when the landed history is large; on small histories
    recomputing is faster.
    """
    h = history_listings(table(spark, data_dir, "quote_snapshots"), runs(spark, data_dir), bucket_seconds)
    return h.checkpoint(eager=True) if materialize else h


def batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's validated FX batch (``operators.fx.fx_batches``)."""
    return fx_batches(table(spark, data_dir, "fx_responses"))


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One USD->ARS rate row per run with an accepted FX batch."""
    return accepted_rates(batches(spark, data_dir))


def utc_day(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(col)
