"""Which runs can be processed: state over the two landing streams of the collector."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout


def _ready(key, arrived, state):
    listed, rated = state.get if state.exists else (False, False)
    for part in arrived:
        listed |= bool((part["feed"] == "quotes").any())
        rated |= bool((part["feed"] == "fx").any())
    state.update((listed, rated))
    if rated:
        yield pd.DataFrame({"run_id": [key[0]], "listed": [listed]})


def ready_runs(quotes: DataFrame, fx: DataFrame) -> DataFrame:
    """Runs that can be processed, as a stream, from the streams of landed listings and FX responses.

    A run with listings waits until its FX response has landed. A run whose FX
    response lands first is given out at once, so that its rate is loaded, and
    again with ``listed`` true when its listings follow. Every later arrival
    for such a run, like the retry of a failed FX request, gives it out once
    more. The state is two flags per run; it is kept for good, because a feed
    may land any time later.
    """
    arrivals = quotes.select("run_id", F.lit("quotes").alias("feed")).unionByName(fx.select("run_id", F.lit("fx").alias("feed")))
    return arrivals.filter(F.col("run_id").isNotNull()).groupBy("run_id").applyInPandasWithState(
        _ready, "run_id string, listed boolean", "listed boolean, rated boolean", "append", GroupStateTimeout.NoTimeout
    )
