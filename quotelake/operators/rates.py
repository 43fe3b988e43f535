"""Nearest-in-time exchange rates.

A quote takes the rate whose time is nearest to its own, earlier or later,
with no distance limit; on a tie the earlier rate wins. Ranking every
(quote, rate) pair would grow as quotes x rates. Instead quotes are cut into
fixed-width time buckets. For each bucket that holds quotes, the rates inside
it and the nearest one on each side are turned into the intervals where each is
nearest, and quotes join them on their bucket with a range filter: every quote
matches exactly one interval, nothing grows quadratically, and a rate dated far
away costs no more than any other.

``available_nearest`` adds the rule of a run-by-run collector: a quote of run
r may only use rates loaded by runs up to r, with the value the latest of
those runs gave that rate time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.time import micros
from quotelake.session import checkpoint_dir
from quotelake.operators.history import prior_best, run_bucket

# Width of the join buckets (seconds).
JOIN_BUCKET_SECONDS = 600


def rate_events(rates: DataFrame, runs: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Accepted rate rows with a time, in run order: run_id, run_key,
    run_bucket, rate_us (rate time in microseconds), exchange_rate_date,
    exchange_rate."""
    from quotelake.operators.history import DEFAULT_BUCKET_SECONDS

    width = bucket_seconds or DEFAULT_BUCKET_SECONDS
    return (
        rates.filter(F.col("exchange_rate_date").isNotNull())
        .join(runs, "run_id", "inner")
        .select(
            "run_id",
            "run_key",
            run_bucket("logical_date", width).alias("run_bucket"),
            micros("exchange_rate_date").alias("rate_us"),
            "exchange_rate_date",
            "exchange_rate",
        )
    )


def rate_times(events: DataFrame) -> DataFrame:
    """Distinct rate times: rate_us, exchange_rate_date, exchange_rate (value of
    the latest run carrying the time), first_key (run key of the earliest)."""
    return events.groupBy("rate_us", "exchange_rate_date").agg(
        F.max(F.struct("run_key", "exchange_rate")).getField("exchange_rate").alias("exchange_rate"),
        F.min("run_key").alias("first_key"),
    )


def _stage(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result that several branches read, in the
    cluster's checkpoint folder, so it is computed once and survives the loss
    of an executor."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _nearest_intervals(buckets: DataFrame, times: DataFrame, width: int) -> DataFrame:
    """For each time bucket in ``buckets`` (``_jb``): the rates that can be
    nearest to a time inside it, and from when to when each is (_lo, _hi, rate_us)."""
    own = F.floor(F.col("rate_us") / width).cast("long")
    held = times.groupBy(own.alias("_jb")).agg(F.min("rate_us").alias("_first"), F.max("rate_us").alias("_last"))
    # One row per bucket that holds quotes or rates, at most one for every ten minutes: small enough for one window.
    marked = buckets.withColumn("_quoted", F.lit(True)).join(held, "_jb", "full_outer")
    earlier = Window.orderBy("_jb").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.desc("_jb")).rowsBetween(Window.unboundedPreceding, -1)
    sides = marked.withColumn("_before", F.max("_last").over(earlier)).withColumn("_after", F.min("_first").over(later)).filter("_quoted")
    outside = sides.select("_jb", F.explode(F.array("_before", "_after")).alias("rate_us")).filter(F.col("rate_us").isNotNull())
    inside = times.select(own.alias("_jb"), "rate_us").join(buckets, "_jb", "left_semi")
    order = Window.partitionBy("_jb").orderBy("rate_us")
    middle = lambda a, b: F.shiftright(F.col(a) + F.col(b), 1)
    near = outside.unionByName(inside).withColumn("_prev", F.lag("rate_us").over(order)).withColumn("_next", F.lead("rate_us").over(order))
    return near.select(
        "_jb",
        "rate_us",
        F.coalesce(middle("_prev", "rate_us") + 1, F.lit(-(2**63))).alias("_lo"),
        F.coalesce(middle("rate_us", "_next"), F.lit(2**63 - 1)).alias("_hi"),
    )


def nearest_time(
    listings: DataFrame, times: DataFrame, time_col: str, out_prefix: str = "_n", quoted: DataFrame | None = None
) -> DataFrame:
    """Attach to each listing the rate time nearest to ``time_col`` (UTC
    ``timestamp_ntz``); a null time takes the newest rate. Listings get
    ``{out_prefix}_us`` and every other column of ``times`` (prefixed).
    No rates: no rows.

    ``quoted`` may name a DataFrame that is cheaper to read and holds at least
    all values of ``time_col`` in ``listings``, such as the listings before
    they were deduplicated.
    """
    times = _stage(times)
    newest = times.agg(F.max("rate_us")).first()[0]
    width = JOIN_BUCKET_SECONDS * 1_000_000
    at = F.coalesce(micros(time_col), F.lit(newest or 0))
    bucket = F.floor(at / width).cast("long")
    probe = listings.withColumns({"_t_eff": at, "_jb": bucket})
    buckets = (listings if quoted is None else quoted).select(bucket.alias("_jb")).distinct()
    intervals = _nearest_intervals(_stage(buckets), times, width).join(times, "rate_us")
    renamed = intervals.select(
        "_jb",
        "_lo",
        "_hi",
        *[F.col(c).alias(f"{out_prefix}_us" if c == "rate_us" else f"{out_prefix}_{c}") for c in times.columns],
    )
    joined = probe.join(renamed, "_jb", "inner").filter(F.col("_t_eff").between(F.col("_lo"), F.col("_hi")))
    return joined.drop("_jb", "_lo", "_hi", "_t_eff")


def latest_as_of(events: DataFrame, probes: DataFrame, keys: list[str], payload: str, out: str) -> DataFrame:
    """For each probe row (keys, run_key, run_bucket), the ``payload`` of the
    latest event with the same keys in a run at or before the probe's run.

    Events and probes are stacked and scanned with ``prior_best``: within a
    run, events sort before probes, so a run sees its own events.
    """
    ev = events.select(
        *keys,
        "run_key",
        "run_bucket",
        F.struct("run_key", F.lit(0).alias("p")).alias("_ord"),
        F.struct("run_key", F.col(payload).alias("v")).alias("_val"),
        F.lit(False).alias("_probe"),
    )
    pr = probes.select(
        *keys,
        "run_key",
        "run_bucket",
        F.struct("run_key", F.lit(1).alias("p")).alias("_ord"),
        F.lit(None).cast(ev.schema["_val"].dataType).alias("_val"),
        F.lit(True).alias("_probe"),
    )
    both = ev.unionByName(pr)
    scanned = prior_best(both, keys, F.col("_val"), "_best", order="_ord", bucket="run_bucket")
    return scanned.filter("_probe").select(*keys, "run_key", F.col("_best").getField("v").alias(out))


def available_nearest(
    listings: DataFrame,
    events: DataFrame,
    time_col: str = "last_updated",
    listing_keys=("run_id", "id"),
) -> DataFrame:
    """Nearest rate among those loaded by runs up to each listing's run.

    ``listings`` need run_id, run_key, run_bucket, ``time_col`` and
    ``listing_keys``; ``events`` come from :func:`rate_events`. Adds
    ``exchange_rate`` and ``exchange_rate_date``; listings of a run with no
    rate loaded yet are dropped. The search runs on keys and times alone; the
    listings themselves are joined once, with the rates found.

    Let N be the nearest rate time over the whole history and M(r) the newest
    rate time loaded by run r. If N was loaded by r it is the answer (it is
    nearest in a superset). Otherwise, when the quote time is null or not
    before M(r), every loaded rate is at or before the quote and M(r) is the
    answer. What is left are quotes whose whole-history nearest rate was only
    loaded after r; these walk from N to the nearest loaded rate on each side.
    """
    keys = list(listing_keys)
    events = _stage(events)
    times = _stage(rate_times(events))
    quotes = _stage(listings.select(*dict.fromkeys([*keys, "run_id", "run_key", "run_bucket", time_col])))
    near = nearest_time(quotes, times.select("rate_us", "first_key"), time_col)

    runs = quotes.select("run_id", "run_key", "run_bucket").distinct()
    near = near.join(_running_max_time(events, runs), ["run_id", "run_key"], "inner").filter(F.col("_newest_us").isNotNull())
    t = micros(time_col)
    loaded = F.col("_n_first_key") <= F.col("run_key")
    pick = F.when(loaded, F.col("_n_us")).when(t.isNull() | (t >= F.col("_newest_us")), F.col("_newest_us"))
    near = _stage(near.withColumn("_pick", pick))

    rare = near.filter(F.col("_pick").isNull())
    if not rare.isEmpty():
        sides = _loaded_sides(rare.select("run_key", "_n_us").distinct(), times)
        # Ties go to the earlier rate; a side without a loaded rate is null.
        gap = lambda c: F.coalesce(F.abs(F.col(c) - t), F.lit(2**63 - 1))
        closer = F.when(gap("_older") <= gap("_newer"), F.col("_older")).otherwise(F.col("_newer"))
        found = rare.join(sides, ["run_key", "_n_us"]).withColumn("_pick", closer).drop("_older", "_newer")
        near = near.filter(F.col("_pick").isNotNull()).unionByName(found)

    picked = _stage(near.select(*dict.fromkeys([*keys, "run_key", "run_bucket"]), F.col("_pick").alias("rate_us")))
    valued = latest_as_of(events, picked.select("run_key", "run_bucket", "rate_us").distinct(), ["rate_us"], "exchange_rate", "exchange_rate")
    rates = picked.join(valued, ["rate_us", "run_key"], "inner").select(
        *keys, "exchange_rate", F.timestamp_micros("rate_us").cast("timestamp_ntz").alias("exchange_rate_date")
    )
    return listings.join(rates, keys, "inner")


def _loaded_sides(pairs: DataFrame, times: DataFrame) -> DataFrame:
    """For each run and rate time not loaded by it (run_key, _n_us): the nearest
    time before and after that was (_older, _newer; null if there is none).

    Each time knows the nearest one on either side that was loaded earlier than
    itself. All times passed over were loaded later still, so following these
    links from time to time skips nothing and takes few steps.
    """
    links = _stage(_earlier_loaded(times))
    out = pairs
    for side in ("_older", "_newer"):
        walk = pairs.withColumn("at", F.col("_n_us"))
        ended = None
        while not walk.isEmpty():
            step = links.select(F.col("rate_us").alias("at"), F.col(side).alias("to"))
            first = times.select(F.col("rate_us").alias("to"), "first_key")
            walk = _stage(walk.join(step, "at").drop("at").join(first, "to", "left"))
            stop = F.col("to").isNull() | (F.col("first_key") <= F.col("run_key"))
            done = walk.filter(stop).select("run_key", "_n_us", F.col("to").alias(side))
            ended = done if ended is None else ended.unionByName(done)
            walk = walk.filter(~stop).select("run_key", "_n_us", F.col("to").alias("at"))
        out = out.join(ended, ["run_key", "_n_us"])
    return out


def _earlier_loaded(times: DataFrame) -> DataFrame:
    """rate_us with _older and _newer: the nearest times before and after it that were loaded by an earlier run.

    One task scans the distinct rate times in order. There is one for each
    update of the source, 16 bytes each: at one a minute, 8 MB a year.
    """

    def run(batches):
        # Times still without a later neighbour that was loaded before them; loading order rises along the stack.
        waiting = []
        for batch in batches:
            done = []
            for time, *loaded in batch.itertuples(index=False):
                while waiting and waiting[-1][1] > loaded:
                    earlier, _, older = waiting.pop()
                    done.append((earlier, older, time))
                waiting.append((time, loaded, waiting[-1][0] if waiting else None))
            yield pd.DataFrame(done, columns=["rate_us", "_older", "_newer"], dtype="Int64")
        yield pd.DataFrame([(time, older, None) for time, _, older in waiting], columns=["rate_us", "_older", "_newer"], dtype="Int64")

    ordered = times.select("rate_us", micros("first_key.logical_date").alias("loaded"), "first_key.run_id").repartition(1).sortWithinPartitions("rate_us")
    return ordered.mapInPandas(run, "rate_us long, _older long, _newer long")


def _running_max_time(events: DataFrame, runs: DataFrame) -> DataFrame:
    """run_id, run_key, _newest_us: the newest rate time loaded by runs up to each run."""
    ev = events.select(
        "run_id", "run_key", "run_bucket",
        F.struct("run_key", F.lit(0).alias("p")).alias("_ord"),
        F.col("rate_us").alias("_val"), F.lit(False).alias("_probe"), F.lit(0).alias("_k"),
    )
    pr = runs.select(
        "run_id", "run_key", "run_bucket",
        F.struct("run_key", F.lit(1).alias("p")).alias("_ord"),
        F.lit(None).cast("long").alias("_val"), F.lit(True).alias("_probe"), F.lit(0).alias("_k"),
    )
    scanned = prior_best(ev.unionByName(pr), ["_k"], F.col("_val"), "_newest_us", order="_ord", bucket="run_bucket")
    return scanned.filter("_probe").select("run_id", "run_key", "_newest_us")
