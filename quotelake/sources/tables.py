"""Landed tables of the collector, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.time import utc_ntz


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table (``quote_snapshots``, ``quote_pages``, ``fx_responses``,
    ``run_log`` or ``events``) from ``{data_dir}/{name}.parquet``."""
    schema = schemas.LANDED[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def run_order(run_log: DataFrame) -> DataFrame:
    """Runs with their place in time: ``run_id``, ``logical_date`` (UTC, no zone)
    and ``run_key``, a struct that sorts runs by logical date, then run id.

    ``run_key`` is the single ordering used wherever "earlier run" or "later
    run" is meant; comparing structs keeps it a plain column, so no global
    sort or numbering of runs is needed.
    """
    return run_log.select(
        "run_id",
        utc_ntz("logical_date").alias("logical_date"),
    ).withColumn("run_key", F.struct("logical_date", "run_id"))
