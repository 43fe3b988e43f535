"""Runs that arrive late, are processed again or lose their rate, against one backfill of the same data."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.plans.collector import Landed, process_arrivals, process_runs
from quotelake.plans.collector_jobs import process_raw_feeds, recover_late_runs, take_in_feeds
from quotelake.plans.warehouse import Warehouse
from quotelake.session import new_job_dir
from quotelake.streaming.jobs import collect_arrivals
from quotelake.streaming.landing import land
from tests import scenario

TABLES = ["stg_quotes", "dim_asset", "fact_quote", "fact_tier", "fact_rate", "dim_currency"]


@pytest.fixture(scope="module")
def landed(spark):
    """A made-up history of ten runs with ties, late quotes, renamed assets and changing rates."""
    rnd = random.Random(9)
    runs = {f"r{i}": f"10:{2 * i:02}" for i in range(10)}
    log = [(i, r, "scheduled", *[scenario._ts(t)] * 3, "success", 1) for i, (r, t) in enumerate(runs.items())]
    fx = [(r, scenario._ts(t), 200, scenario._fx(1000.0 + i // 2, f"09:{3 * (i // 2):02}")) for i, (r, t) in enumerate(runs.items())]
    rows = []
    for i, run in enumerate(runs):
        for asset in ("aaa", "bbb", "ccc")[: 1 + i % 3]:
            row = scenario._listing(run, asset, rnd.choice([1.0, 2.5, 3.0]), 1e9, 5, f"09:{rnd.randint(0, 19):02}")
            rows.append(row | {"name": f"{asset} {i // 4}"})
    frame = spark.createDataFrame
    return Landed(frame(rows, schemas.QUOTE_SNAPSHOTS), frame(fx, schemas.FX_RESPONSES), frame(log, schemas.RUN_LOG))


def contents(wh):
    plain = lambda name: wh.read(name).drop("load_date", "created_date")
    return {name: sorted(map(str, plain(name).collect())) for name in TABLES}


def warehouse(spark, landed):
    return Warehouse(spark, new_job_dir(spark, "late"), landed.runs())


def ids(spark, *runs):
    return spark.createDataFrame([(r,) for r in runs], "run_id string")


@pytest.fixture(scope="module")
def expected(spark, landed):
    wh = warehouse(spark, landed)
    process_runs(wh, landed, landed.run_log)
    return contents(wh)


@pytest.mark.parametrize("order", [[("r3", "r4", "r9"), ("r5",), ("r0", "r1", "r2", "r6", "r7", "r8")], [tuple(f"r{i}" for i in range(9)), ("r9",), ("r9",)]])
def test_any_order_gives_the_same_tables(spark, landed, expected, order):
    wh = warehouse(spark, landed)
    for arrived in order:
        process_arrivals(wh, landed, ids(spark, *arrived))
    assert contents(wh) == expected


def test_a_run_that_loses_its_rate(spark, landed):
    failed = landed.fx.withColumn("http_status", F.when(F.col("run_id").isin("r0", "r5"), 500).otherwise(200))
    without = replace(landed, fx=failed)
    wh = warehouse(spark, landed)
    process_runs(wh, without, landed.run_log)
    other = warehouse(spark, landed)
    process_arrivals(other, landed, landed.run_log)
    process_arrivals(other, without, ids(spark, "r0", "r5"))
    assert contents(other) == contents(wh)


def test_a_stop_after_staging_leaves_nothing_of_a_rejected_run(spark, landed):
    class Stop(Exception):
        pass

    def stop(step):
        if step == "staging":
            raise Stop

    wh = warehouse(spark, landed)
    with pytest.raises(Stop):
        process_runs(wh, landed, ids(spark, "r1"), after_step=stop)
    process_runs(wh, replace(landed, fx=landed.fx.withColumn("http_status", F.lit(500))), ids(spark, "r1"))
    assert all(not contents(wh)[name] for name in ("stg_quotes", "fact_quote", "fact_tier", "fact_rate"))


def test_streams_wait_for_both_feeds(spark, landed, expected, tmp_path):
    """The FX responses of two runs land after those of later runs, one of them after a failed try."""
    quotes, fx, checkpoint = (str(tmp_path / name) for name in ("quotes", "fx", "checkpoint"))
    wh = warehouse(spark, landed).create_tables()
    late = F.col("run_id").isin("r2", "r5")
    failed = landed.fx.filter("run_id = 'r5'").withColumn("http_status", F.lit(503)).withColumn("requested_at", F.expr("requested_at - INTERVAL 1 SECOND"))
    arrivals = [
        (landed.snapshots.filter("run_id < 'r6'"), landed.fx.filter("run_id < 'r6'").filter(~late).unionByName(failed)),
        (landed.snapshots.filter("run_id = 'r7'"), landed.fx.filter("run_id > 'r5'")),
        (landed.snapshots.filter("run_id IN ('r6', 'r8', 'r9')"), landed.fx.filter(late)),
    ]
    seen = []
    for listings, responses in arrivals:
        land(listings, quotes)
        land(responses, fx)
        collect_arrivals(wh, quotes, fx, landed.run_log, checkpoint)
        seen.append({r["run_id"] for r in wh.read("fact_quote").select("run_id").distinct().collect()})
    assert seen[0] == {"r0", "r1", "r3", "r4"} and seen[1] == seen[0] | {"r7"}
    assert contents(wh) == expected


def test_recovered_runs_are_reported(spark, landed, tmp_path):
    first = landed.fx.filter("run_id IN ('r0', 'r4', 'r7')").withColumn("requested_at", F.expr("requested_at - INTERVAL 1 SECOND"))
    fx = landed.fx.unionByName(first.withColumn("http_status", F.lit(503)))
    for name, df in (("quote_snapshots", landed.snapshots), ("fx_responses", fx), ("run_log", landed.run_log)):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    found = {(r["run_id"], r["id"]): tuple(r)[2:] for r in recover_late_runs(spark, str(tmp_path)).collect()}

    states = []
    for responses in (landed.fx.filter("run_id NOT IN ('r0', 'r4', 'r7')"), landed.fx):
        wh = warehouse(spark, landed)
        process_runs(wh, replace(landed, fx=responses), landed.run_log)
        states.append({(r["run_id"], r["id"]): r for r in wh.read("fact_quote").collect()})
    before, after = states
    values = ("price_change_since_last_update", "price_change_percentage_since_last_update", "current_price_other_currency")
    action = lambda k: "added" if k not in before else "corrected"
    assert found == {k: (action(k), *(r[v] for v in values)) for k, r in after.items() if before.get(k) != r}
    assert {v[0] for v in found.values()} == {"added", "corrected"}


def test_raw_feeds_are_taken_in_once(spark, landed, expected, tmp_path):
    """The last three runs come as raw pages, one of them with a second page cut short (made up for the test)."""
    pages = landed.snapshots.filter("run_id > 'r6'").groupBy("run_id").agg(F.to_json(F.collect_list(F.struct(*schemas.LISTING_FIELDS.fieldNames()))).alias("body"))
    page = lambda df, number: df.select("run_id", F.lit(number).alias("page"), F.lit(50).alias("per_page"), F.current_timestamp().alias("requested_at"), F.lit(200).alias("http_status"), "body")
    pages = page(pages, 1).unionByName(page(pages.filter("run_id = 'r8'").withColumn("body", F.lit('[{"id": "aa')), 2))
    tables = {"quote_snapshots": landed.snapshots.filter("run_id < 'r7'"), "quote_pages": pages, "fx_responses": landed.fx, "run_log": landed.run_log}
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert sorted(map(str, process_raw_feeds(spark, str(tmp_path)).collect())) == [r for r in expected["fact_quote"] if any(f"run_id='r{i}'" in r for i in (7, 8, 9))]

    wh, path = warehouse(spark, landed).create_tables(), str(tmp_path / "landed")
    assert take_in_feeds(wh, pages, landed.fx, landed.run_log, path).count() == 10
    before = contents(wh)
    assert take_in_feeds(wh, pages, landed.fx, landed.run_log, path).count() == 0
    assert contents(wh) == before and spark.read.parquet(wh.root + "/_quarantine").count() == 1
