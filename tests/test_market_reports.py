"""Market and rate reports against plain Python loops over the same listings."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from quotelake import schemas
from quotelake.plans import fx_reports, market_reports
from quotelake.plans.common import listings, rates

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def rows(spark, sf001):
    """All listings in run order."""
    columns = ["run_id", "id", "run_key", "last_updated", "current_price_usd", "market_cap_rank"]
    return sorted(listings(spark, sf001).select(columns).collect(), key=lambda r: tuple(r["run_key"]))


def test_candles(spark, sf001, rows):
    hours = defaultdict(list)
    for i, r in enumerate(rows):
        if r["last_updated"] and r["current_price_usd"] and r["current_price_usd"] > 0:
            hours[r["id"], r["last_updated"].replace(minute=0, second=0, microsecond=0)].append((r["last_updated"], i, r["current_price_usd"]))
    expected = {}
    for key, quotes in hours.items():
        prices = [q[2] for q in quotes]
        expected[key] = (min(quotes)[2], max(prices), min(prices), max(quotes)[2], len(quotes))
    last_hour = {}
    for asset, hour in hours:
        last_hour[asset] = max(hour, last_hour.get(asset, hour))
    for asset, hour in hours:
        for k in range(1, 25):
            empty = hour + k * dt.timedelta(hours=1)
            if (asset, empty) in hours or empty > last_hour[asset]:
                break
            expected[asset, empty] = (*[expected[asset, hour][3]] * 4, 0)
    assert {(r["id"], r["hour"]): tuple(r)[2:] for r in market_reports.hourly_price_candles(spark, sf001).collect()} == expected


def test_index_is_chained_run_by_run(spark, tmp_path):
    """Made-up snapshots of five assets, of which the index follows the three largest."""
    nan = float("nan")
    snapshots = {
        "r1": {"a": (1, 5.0, 10.0), "b": (2, 3.0, 1.0), "c": (3, 2.0, 4.0), "d": (4, 1.0, 1.0)},
        "r2": {"a": (1, 5.0, 11.0), "b": (5, 3.0, 2.0)},  # ranks 2 and 3 are missing
        "r3": {"a": (2, 6.0, 12.0), "b": (4, 1.0, 0.5), "d": (1, 9.0, 3.0), "e": (3, nan, 1.0)},
        "r4": {"b": (1, 1.0, 1.0), "c": (2, 1.0, 1.0), "e": (3, 1.0, 1.0)},  # no member with a value in both
        "r5": {"b": (1, 1.0, 2.0), "c": (2, 1.0, 0.0), "e": (3, 2.0, nan)},
    }
    start = dt.datetime(2025, 1, 1, 10, 59, tzinfo=dt.timezone.utc)
    log, quotes = [], []
    for i, (run, assets) in enumerate(snapshots.items()):
        log.append((i, run, "scheduled", *[start + i * dt.timedelta(minutes=40)] * 3, "success", 1))
        for asset, (rank, cap, price) in assets.items():
            row = dict.fromkeys(schemas.LISTING_FIELDS.fieldNames())
            quotes.append(row | {"run_id": run, "id": asset, "market_cap_rank": rank, "market_cap": cap, "current_price": price})
    spark.createDataFrame(log, schemas.RUN_LOG).write.parquet(f"{tmp_path}/run_log.parquet")
    spark.createDataFrame(quotes, schemas.QUOTE_SNAPSHOTS).write.parquet(f"{tmp_path}/quote_snapshots.parquet")
    found = {r["run_id"]: (r["n_members"], round(r["index_value"], 9)) for r in market_reports.top100_index(spark, str(tmp_path), size=3).collect()}

    expected, value, before = {}, 1000.0, None
    for run, assets in snapshots.items():
        if not {1, 2, 3} <= {rank for rank, _, _ in assets.values()}:
            continue
        n = None
        if before:
            pairs = [(cap, price, assets[a][2]) for a, (rank, cap, price) in before.items() if rank <= 3 and a in assets]
            pairs = [p for p in pairs if all(x > 0 for x in p)]
            n = len(pairs)
            if n:
                value *= sum(w * now / then for w, then, now in pairs) / sum(w for w, _, _ in pairs)
        expected[run], before = (n, round(value, 9)), assets
    assert found == expected and [v[0] for v in expected.values()] == [None, 2, 0, 1]


def test_rate_gaps(spark, sf001):
    def trading(start, end):
        """Overlap with the trading hours of each day, in microseconds."""
        total, day = dt.timedelta(), start.replace(hour=0, minute=0, second=0, microsecond=0)
        while day < end:
            if day.weekday() < 5:
                total += max(dt.timedelta(), min(end, day + dt.timedelta(hours=21)) - max(start, day + dt.timedelta(hours=13)))
            day += DAY
        return total // dt.timedelta(microseconds=1)

    times = sorted({r["exchange_rate_date"] for r in rates(spark, sf001).collect() if r["exchange_rate_date"]})
    expected = {a: (b, trading(a, b)) for a, b in zip(times, times[1:])}
    found = {r["gap_start"]: (r["gap_end"], r["trading_us"]) for r in fx_reports.rate_gaps(spark, sf001, minutes=-1).collect()}
    newest = found.pop(times[-1])
    assert found == expected and newest[0] is None and newest[1] >= 0
    assert {r["gap_start"] for r in fx_reports.rate_gaps(spark, sf001).filter("gap_end IS NOT NULL").collect()} == {a for a, (_, us) in expected.items() if us > 30 * 60_000_000}
