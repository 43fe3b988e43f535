"""The live markets source against an invented in-memory feed (made up for the test)."""

import json
import time

import pytest

from quotelake.sources.live import MarketPagesReader, register


def fake_feed(n_assets: int, failing: set[int] = frozenset()):
    assets = [{"id": f"coin-{i}", "symbol": f"c{i}", "name": f"Coin {i}", "current_price": float(i),
               "market_cap_rank": i, "extra_field": "ignored"} for i in range(1, n_assets + 1)]

    def fetch(page, per_page):
        if page in failing:
            return 503, "<html>busy</html>"
        chunk = assets[(page - 1) * per_page: page * per_page]
        return 200, json.dumps(chunk)

    return fetch


def test_one_partition_per_page(spark):
    register(spark, fake_feed(7))
    df = spark.read.format("market_pages").option("total", 7).option("per_page", 3).option("throttle_seconds", 0).load()
    assert df.rdd.getNumPartitions() == 3
    rows = df.collect()
    assert sorted(r.id for r in rows) == sorted(f"coin-{i}" for i in range(1, 8))
    assert {r.page for r in rows} == {1, 2, 3}


def test_failed_page_raises_unless_skipped(spark):
    register(spark, fake_feed(6, failing={2}))
    df = spark.read.format("market_pages").option("total", 6).option("per_page", 3).option("throttle_seconds", 0).load()
    with pytest.raises(Exception):
        df.collect()
    ok = (spark.read.format("market_pages").option("total", 6).option("per_page", 3)
          .option("throttle_seconds", 0).option("skip_failed_pages", "true").load())
    assert ok.count() == 3


def test_pages_are_fetched_in_turns():
    reader = MarketPagesReader({"total": "7", "per_page": "1", "throttle_every": "3", "throttle_seconds": "0.5"}, fake_feed(7))
    pages = reader.partitions()
    start = pages[0].not_before
    assert [round(p.not_before - start, 3) for p in pages] == [0, 0, 0, 0.5, 0.5, 0.5, 1.0]
    assert [row[1] for row in reader.read(pages[6])] == ["coin-7"]
    assert time.time() >= start + 1.0
