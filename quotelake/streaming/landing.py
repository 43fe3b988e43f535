"""Landing folders that streams read, and running a stream to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def land(df: DataFrame, target: str) -> None:
    """Append rows to a landing folder. Rows are clustered by run first, so
    each run's rows sit in one file and arrive in one micro-batch."""
    df.repartition("run_id").write.mode("append").parquet(target)


def land_in_phases(df: DataFrame, run_order: DataFrame, target: str, phase: int, n_phases: int = 2) -> None:
    """Land the rows of the ``phase``-th of ``n_phases`` equal time slices of
    the runs (by logical date), so runs arrive in time order."""
    span = run_order.agg(F.min("logical_date").alias("a"), F.max("logical_date").alias("b")).first()
    if span["a"] is None:
        return
    a, b = span["a"], span["b"]
    step = (b - a) / n_phases
    lo = a + step * phase
    hi = a + step * (phase + 1)
    cond = F.col("logical_date") >= F.lit(lo.isoformat()).cast("timestamp_ntz")
    if phase < n_phases - 1:
        cond = cond & (F.col("logical_date") < F.lit(hi.isoformat()).cast("timestamp_ntz"))
    sel = run_order.filter(cond).select("run_id")
    land(df.join(sel, "run_id", "left_semi"), target)


def read_landing(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def drain(start: Callable[[], StreamingQuery]) -> None:
    """Start a stream with an available-now trigger and wait until it has
    processed everything present."""
    q = start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
