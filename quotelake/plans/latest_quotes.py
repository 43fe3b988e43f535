"""The newest stored quote of every asset, kept beside the warehouse tables.

A collector run compares each listing with the asset's newest stored quote.
Finding that in the quote facts would read their whole history for every run.
Instead each processing step leaves a copy of the newest quotes up to its last
run: one row per asset. The next step reads that copy and only the facts
stored after it.

Two copies are kept, so that processing the latest runs again finds the state
before them. A step that processes earlier runs first empties the copies that
would miss their quotes. An empty copy stands for "nothing known yet": the
next step then reads the facts themselves, so a missing or emptied copy costs
time but never changes a result.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.history import run_bucket
from quotelake.operators.summary import newest_quote_key
from quotelake.plans.warehouse import PARTITION, Warehouse

RunKey = tuple[dt.datetime, str]
_QUOTE = ["id", "run_id", "logical_date", "last_updated", "current_price_usd"]
_SCHEMA = "through_date timestamp_ntz, through_run string, id string, run_id string, logical_date timestamp_ntz, last_updated timestamp_ntz, current_price_usd decimal(38,18), slot int"


def key_literal(key: RunKey):
    """A run key as a literal that compares with ``run_key`` columns."""
    return F.struct(F.lit(key[0].isoformat()).cast("timestamp_ntz").alias("logical_date"), F.lit(key[1]).alias("run_id"))


def key_range(df: DataFrame) -> tuple[RunKey, RunKey] | None:
    """Smallest and greatest ``run_key`` of ``df``, or None without rows."""
    low, high = df.agg(F.min("run_key"), F.max("run_key")).first()
    return None if low is None else (tuple(low), tuple(high))


class LatestQuotes:
    """The two copies of a warehouse's newest quotes."""

    def __init__(self, wh: Warehouse, runs: DataFrame):
        self.wh, self.runs = wh, runs
        self.path = wh.root + "/_latest_quotes"

    def _copies(self) -> DataFrame:
        path, fs = self.wh._fs_path(self.path)
        if not fs.exists(path):
            return self.wh.spark.createDataFrame([], _SCHEMA)
        return self.wh.spark.read.schema(_SCHEMA).parquet(self.path)

    def _write(self, slot: int, through: RunKey | None, quotes: DataFrame | None) -> None:
        # The row without an id states up to which run the copy reaches.
        mark = self.wh.spark.createDataFrame([(*(through or (None, None)), *[None] * 5, slot)], _SCHEMA)
        if quotes is not None:
            date, run = through
            rows = quotes.select(F.lit(date.isoformat()).cast("timestamp_ntz").alias("through_date"), F.lit(run).alias("through_run"), *_QUOTE, F.lit(slot).alias("slot"))
            mark = mark.unionByName(rows)
        mark.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(self.path)

    def _reach(self) -> dict[int, RunKey | None]:
        marks = self._copies().filter("id IS NULL").collect()
        return {r["slot"]: None if r["through_date"] is None else (r["through_date"], r["through_run"]) for r in marks}

    def forget_from(self, first: RunKey) -> None:
        """Empty the copies that reach to ``first`` or beyond, before facts of that run change."""
        for slot, through in self._reach().items():
            if through is not None and through >= first:
                self._write(slot, None, None)

    def earlier(self, first: RunKey, last: RunKey, replaced: DataFrame) -> tuple[DataFrame, int]:
        """Stored quotes that runs from ``first`` to ``last`` can be compared with.

        These are the newest quotes of a copy that ends before ``first``, and
        all quotes stored after it and before ``last``, but for the runs in
        ``replaced``. Returns them with run_key and run_bucket, and the number
        of the copy that the next :meth:`keep` may overwrite.
        """
        usable = {slot: through for slot, through in self._reach().items() if through is not None and through < first}
        slot = max(usable, key=usable.get, default=1)
        through = usable.get(slot)
        stored = self.wh._stored("fact_quote").filter(F.col(PARTITION) <= F.lit(last[0].date()))
        if through is not None:
            stored = stored.filter(F.col(PARTITION) >= F.lit(through[0].date()))
        since = stored.join(replaced.select("run_id"), "run_id", "left_anti").join(self.runs, "run_id").filter(F.col("run_key") < key_literal(last))
        parts = [since.select(_QUOTE)]
        if through is not None:
            parts = [since.filter(F.col("run_key") > key_literal(through)).select(_QUOTE), self._copies().filter((F.col("slot") == slot) & F.col("id").isNotNull()).select(_QUOTE)]
        quotes = reduce(DataFrame.unionByName, parts)
        return quotes.withColumn("run_key", F.struct("logical_date", "run_id")).withColumn("run_bucket", run_bucket("logical_date")), 1 - slot

    def keep(self, slot: int, quotes: DataFrame, last: RunKey) -> None:
        """Store the newest quote per asset of ``quotes``, which must hold all candidates up to run ``last``."""
        key = F.struct(*newest_quote_key(), F.struct(*_QUOTE).alias("quote"))
        newest = quotes.groupBy("id").agg(F.max(key).getField("quote").alias("q")).select("q.*")
        self._write(slot, last, newest)
