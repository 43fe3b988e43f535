"""Per-asset history scans that stay balanced when one asset is hot.

The questions "what was this asset's newest quote in earlier runs" or "its
rank in the latest earlier run" are running maxima per asset in run order.
A window partitioned by asset alone puts every listing of the flagship asset
(a tenth of all rows or more) into one task. Instead the history is cut into
time buckets of runs:

1. per (asset, bucket), a running maximum over the earlier runs of the same
   bucket -- a window whose partitions are bounded by the runs in a bucket;
2. per (asset, bucket), the bucket's maximum (a partial aggregation), then a
   running maximum over earlier buckets -- a window over one row per bucket;
3. the two are combined with ``greatest``.

Both windows are keyed by (asset, bucket), so the rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.time import micros

# Width of a history bucket in seconds. An hour holds about sixty runs at one
# run a minute, so the largest per-(asset, bucket) window partition stays small
# while an asset's bucket series (one row per hour) stays short.
DEFAULT_BUCKET_SECONDS = 3600


def run_bucket(logical_date, width_seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Number of the time bucket holding a (UTC ``timestamp_ntz``) time."""
    c = F.col(logical_date) if isinstance(logical_date, str) else logical_date
    return F.floor(micros(c) / F.lit(width_seconds * 1_000_000)).cast("long")


def prior_best(
    df: DataFrame,
    keys: list[str],
    value: Column,
    out: str,
    order: str = "run_key",
    bucket: str = "run_bucket",
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``keys`` with a
    smaller ``order`` (earlier runs). Null when there is none.

    ``df`` must hold at most one row per ``keys`` and run, and ``bucket`` must
    be constant within a run and grow with ``order``. ``value`` is usually a
    struct whose leading fields are the comparison key and whose last field
    is the payload.
    """
    df = df.withColumn("_v", value)
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_in_bucket", F.max("_v").over(in_bucket))

    # Aggregating the windowed rows reuses the window's partitioning: no second shuffle of df.
    per_bucket = df.groupBy(*keys, bucket).agg(F.max("_v").alias("_bucket_best"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*keys, bucket, F.max("_bucket_best").over(earlier).alias("_earlier"))

    joined = df.join(per_bucket, [*keys, bucket], "left")
    best = F.coalesce(
        F.greatest(F.col("_in_bucket"), F.col("_earlier")), F.col("_in_bucket"), F.col("_earlier")
    )
    return joined.withColumn(out, best).drop("_v", "_in_bucket", "_earlier")


def first_at_or_after(rows: DataFrame, probes: DataFrame, keys: list[str], time: str, payload: Column, out: str) -> DataFrame:
    """Add to each probe the ``payload`` of the first row of the same ``keys`` at or after the probe's ``time``.

    ``time`` holds microseconds in both; of rows at the same time the one with
    the greatest payload is taken. A null time, or no such row, gives null.
    This is :func:`prior_best` with time running backwards.
    """
    back = -F.col(time)
    hour = F.floor(back / F.lit(DEFAULT_BUCKET_SECONDS * 1_000_000)).cast("long")

    def placed(df, value, probe):
        return df.withColumns({"_value": value, "_order": F.struct(back.alias("t"), F.lit(probe).alias("p")), "_hour": hour})

    found = placed(rows, F.when(F.col(time).isNotNull(), F.struct(back.alias("t"), payload.alias("payload"))), 0).select(*keys, "_value", "_order", "_hour")
    asked = placed(probes, F.lit(None).cast(found.schema["_value"].dataType), 1)
    best = prior_best(asked.unionByName(found, allowMissingColumns=True), keys, F.col("_value"), "_best", order="_order", bucket="_hour")
    return best.filter("_order.p = 1").withColumn(out, F.col("_best.payload")).drop("_best", "_value", "_order", "_hour")


def running_sums(
    df: DataFrame,
    keys: list[str],
    time: str,
    span: int,
    value: str,
    width: int,
    row_keys=("run_id", "id"),
) -> DataFrame:
    """Trailing count, sum and sum of squares of ``value`` over the rows of the
    same ``keys`` whose ``time`` lies in (t - span, t], for every row.

    ``time`` and ``span`` are microseconds; ``width`` (also microseconds) is
    the bucket width. This is C(t) - C(t - span), with C the running sums in
    time order: a probe row is placed at t - span, and both real rows and
    probes read C from a within-bucket running window plus the totals of all
    earlier buckets, so no window spans a whole key. ``row_keys`` identify a
    row. Returns ``df`` with ``_n``, ``_s`` and ``_q``.
    """
    t = F.col(time)
    v = F.col(value)
    carry = [k for k in keys if k not in row_keys]
    real = df.select(
        *row_keys, *carry, t.alias("_pt"),
        F.when(v.isNotNull(), 1).otherwise(0).alias("_fn"),
        F.coalesce(v, F.lit(0.0)).alias("_fs"),
        F.coalesce(v * v, F.lit(0.0)).alias("_fq"),
        F.lit(False).alias("_probe"),
    )
    probes = df.select(
        *row_keys, *carry, (t - F.lit(span)).alias("_pt"),
        F.lit(0).alias("_fn"), F.lit(0.0).alias("_fs"), F.lit(0.0).alias("_fq"),
        F.lit(True).alias("_probe"),
    )
    both = real.unionByName(probes).withColumn("_pb", F.floor(F.col("_pt") / F.lit(width)).cast("long"))
    inb = Window.partitionBy(*keys, "_pb").orderBy("_pt").rangeBetween(Window.unboundedPreceding, 0)
    both = both.select(
        "*", *[F.sum(f).over(inb).alias(f"_c{f[-1]}") for f in ("_fn", "_fs", "_fq")]
    )
    per = both.groupBy(*keys, "_pb").agg(*[F.sum(f).alias(f"_b{f[-1]}") for f in ("_fn", "_fs", "_fq")])
    earlier = Window.partitionBy(*keys).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(*keys, "_pb", *[F.coalesce(F.sum(f"_b{x}").over(earlier), F.lit(0)).alias(f"_e{x}") for x in "nsq"])
    c = both.join(per, [*keys, "_pb"], "inner").select(
        *row_keys, *carry, "_probe", *[(F.col(f"_c{x}") + F.col(f"_e{x}")).alias(f"_C{x}") for x in "nsq"]
    )
    at_t = c.filter(~F.col("_probe")).drop("_probe")
    before = c.filter(F.col("_probe")).select(*row_keys, *[F.col(f"_C{x}").alias(f"_P{x}") for x in "nsq"])
    sums = at_t.join(before, list(row_keys), "inner").select(
        *row_keys, *[(F.col(f"_C{x}") - F.col(f"_P{x}")).alias(f"_{x}") for x in "nsq"]
    )
    return df.join(sums, list(row_keys), "inner")
