"""Nearest-rate lookups against trying every rate, on made-up times with far-off dates among them."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quotelake.operators.history import run_bucket
from quotelake.operators.rates import available_nearest, nearest_time
from quotelake.session import configure

START = dt.datetime(2025, 1, 1)
ODD_DATES = [dt.datetime(2099, 1, 1), dt.datetime(1960, 5, 5, 1, 2, 3, 7)]


def minutes(n):
    return START + dt.timedelta(minutes=n)


def keyed(df):
    key = F.struct("logical_date", "run_id")
    return df.withColumn("run_key", key).withColumn("run_bucket", run_bucket("logical_date"))


@pytest.fixture(scope="module")
def history(spark):
    """Runs with quotes and rates; some rates are loaded long after their time, and two carry odd dates."""
    configure(spark)
    rnd = random.Random(4)
    runs = [(f"r{i:03}", minutes(10 * i)) for i in range(60)]
    rates = []
    for i, (run, at) in enumerate(runs[2:]):
        time = ODD_DATES[i % 2] if i in (3, 8, 30) else minutes(10 * i + rnd.choice([-400, -55, -7, -7, 3, 40]))
        rates.append((run, at, time, i))
    quotes = [(run, at, f"a{k}", rnd.choice([None, minutes(10 * i - rnd.randint(-90, 600)), dt.datetime(2050, 1, 1)])) for i, (run, at) in enumerate(runs) for k in range(6)]
    events = keyed(spark.createDataFrame(rates, "run_id string, logical_date timestamp_ntz, exchange_rate_date timestamp_ntz, exchange_rate int"))
    events = events.withColumn("rate_us", F.expr("unix_micros(CAST(exchange_rate_date AS timestamp))"))
    return quotes, rates, keyed(spark.createDataFrame(quotes, "run_id string, logical_date timestamp_ntz, id string, last_updated timestamp_ntz")), events


def nearest(time, rates):
    """The rate nearest to ``time`` among (time, value); later entries replace the value of a repeated time."""
    known = dict(rates)
    best = max(known) if time is None else min(known, key=lambda t: (abs(t - time), t))
    return best, known[best]


def test_nearest_of_all_rates(history):
    quotes, rates, listings, events = history
    times = events.groupBy("rate_us").agg(F.max_by("exchange_rate", "run_key").alias("v"), F.max("exchange_rate_date").alias("t"))
    found = {(r["run_id"], r["id"]): (r["_n_t"], r["_n_v"]) for r in nearest_time(listings, times, "last_updated").collect()}
    assert found == {(run, a): nearest(t, [(x[2], x[3]) for x in rates]) for run, _, a, t in quotes}
    assert nearest_time(listings, times.limit(0), "last_updated").count() == 0


def test_only_rates_loaded_so_far(history):
    quotes, rates, listings, events = history
    found = {(r["run_id"], r["id"]): (r["exchange_rate_date"], r["exchange_rate"]) for r in available_nearest(listings, events).collect()}
    loaded = lambda run: [(x[2], x[3]) for x in rates if x[0] <= run]
    assert found == {(run, a): nearest(t, loaded(run)) for run, _, a, t in quotes if loaded(run)}
