"""The collector over an invented four-run history: ties, late quotes, a zero
price, a null rank and a tiny price."""

import tempfile
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotelake.plans import collector_jobs
from quotelake.plans.collector import Landed, process_runs
from quotelake.plans.warehouse import Warehouse
from quotelake.session import new_job_dir
from tests import scenario


@pytest.fixture(scope="module")
def folder(spark):
    return scenario.write(spark, tempfile.mkdtemp(prefix="quotelake-scenario-"))


EXPECTED = {
    ("r1", "aaa"): (Decimal("140000"), None, None, "2.00T"),
    ("r1", "bbb"): (Decimal("0"), None, None, "1000.00K"),
    ("r2", "aaa"): (Decimal("159560.5"), Decimal("10"), Decimal("10"), "2.20T"),
    ("r2", "bbb"): (Decimal("2821"), Decimal("2"), None, "1.12K"),
    ("r2", "ccc"): (Decimal("0.0179080232229"), None, None, "-"),
    ("r3", "aaa"): (Decimal("139639.5"), Decimal("-11"), Decimal("-10"), "1.98T"),
    ("r4", "aaa"): (Decimal("175516.55"), Decimal("11"), Decimal("10"), "2.42T"),
}


def _facts(df):
    return {
        (r.run_id, r.id): (r.current_price_other_currency, r.price_change_since_last_update,
                           r.price_change_percentage_since_last_update, r.market_cap_short_number)
        for r in df.collect()
    }


def test_quote_facts(spark, folder):
    got = _facts(collector_jobs.build_quote_facts(spark, folder))
    assert got == EXPECTED


def test_tier_facts_of_run_two(spark, folder):
    tiers = {(r.ranking): (str(r.rank_date), r.total_market_cap)
             for r in collector_jobs.build_tier_facts(spark, folder).collect() if r.run_id == "r2"}
    assert tiers == {"TOP 10": ("2024-01-01 10:26:00", Decimal("2200000001125.00")),
                     "TOP +100": ("2024-01-01 10:40:00", None)}


def test_backfill_table_counts(spark, folder):
    counts = {r.table_name: r.row_count for r in collector_jobs.backfill_all_runs(spark, folder).collect()}
    assert counts["stg_quotes"] == 0
    assert counts["dim_asset"] == 3
    assert counts["fact_quote"] == 7
    assert counts["fact_rate"] == 7
    assert counts["dim_currency"] == 2


def test_run_once_equals_batch(spark, folder):
    for run in ("r2", "r4"):
        got = _facts(collector_jobs.run_collector_once(spark, folder, run))
        assert got == {k: v for k, v in EXPECTED.items() if k[0] == run}


def test_resume_and_catch_up_equal_batch(spark, folder):
    assert _facts(collector_jobs.resume_backfill_after_stop(spark, folder, stop_day=0)) == EXPECTED
    import datetime as dt

    got = _facts(collector_jobs.catch_up_new_runs(spark, folder, dt.datetime(2024, 1, 1, 10, 30)))
    assert got == {k: v for k, v in EXPECTED.items() if k[0] in ("r2", "r3", "r4")}


def test_rerun_with_rejected_rates_leaves_nothing_of_the_run(spark, folder):
    landed = Landed.read(spark, folder)
    wh = Warehouse(spark, new_job_dir(spark, "rerun"), landed.runs())
    process_runs(wh, landed, landed.run_log.select("run_id"))
    tables = ("fact_rate", "fact_quote", "fact_tier")
    rows = lambda name: sorted(map(str, wh.read(name).collect()))
    others = {name: [r for r in rows(name) if "run_id='r4'" not in r] for name in tables}
    assert all(len(others[name]) < len(rows(name)) for name in tables)

    # Made up for this test: a failed response.
    failed = landed.fx.withColumn("http_status", F.when(F.col("run_id") == "r4", 500).otherwise(F.col("http_status")))
    report = process_runs(wh, replace(landed, fx=failed), spark.createDataFrame([("r4",)], "run_id string"))
    assert [tuple(r) for r in report.collect()] == [("r4", "fx_rejected")]
    assert {name: rows(name) for name in tables} == others
