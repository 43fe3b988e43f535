"""Streams, drained across a restart from their checkpoint, equal the batch jobs."""

from pyspark.sql import functions as F

from quotelake.plans import collector_jobs, fx_reports, listing_reports
from quotelake.plans.common import runs
from quotelake.sources.tables import read_landed, run_order
from quotelake.streaming import jobs as streams


def _rows(df, cols):
    return sorted(tuple(str(getattr(r, c)) for c in cols) for r in df.collect())


def test_tier_totals(spark, sf0001):
    cols = ["run_id", "ranking", "rank_date", "total_market_cap"]
    assert _rows(streams.stream_tier_totals(spark, sf0001), cols) == _rows(listing_reports.tier_summary(spark, sf0001), cols)


def test_price_moves_and_collector(spark, sf0001):
    facts = collector_jobs.build_quote_facts(spark, sf0001)
    cols = ["run_id", "id", "last_updated", "current_price_usd", "price_change_since_last_update",
            "price_change_percentage_since_last_update"]
    assert _rows(streams.stream_price_moves(spark, sf0001), cols) == _rows(facts, cols)
    assert _rows(streams.stream_collector(spark, sf0001), facts.columns) == _rows(facts, facts.columns)


def test_latest_rate(spark, sf0001):
    got = {r.run_id: (r.current_rate, r.current_rate_date) for r in streams.stream_latest_rate(spark, sf0001).collect()}
    order = {r.run_id: (r.logical_date, r.run_id) for r in runs(spark, sf0001).collect()}
    rates = [(order[r.run_id], r.exchange_rate_date, r.exchange_rate)
             for r in fx_reports.fx_rate_rows(spark, sf0001).collect() if r.exchange_rate_date is not None]
    batches = [r.run_id for r in fx_reports.validate_fx_batch(spark, sf0001).collect()]
    for run in batches:
        seen = [x for x in rates if x[0] <= order[run]]
        if not seen:
            assert got[run] == (None, None)
            continue
        best = max(seen, key=lambda x: (x[1], x[0]))
        assert got[run] == (best[2], best[1]), run


def test_latest_rate_of_a_batch_that_runs_twice(spark, sf0001, tmp_path):
    """A stop after a batch's writes and before its commit makes the stream run it again."""
    order = run_order(read_landed(spark, sf0001, "run_log"))
    fx = read_landed(spark, sf0001, "fx_responses").join(order.select("run_id", "logical_date"), "run_id")
    middle = fx.selectExpr("percentile_approx(unix_seconds(cast(logical_date as timestamp)), 0.5)").first()[0]
    early = F.unix_seconds(F.col("logical_date").cast("timestamp")) <= middle
    halves = [fx.filter(early).drop("logical_date"), fx.filter(~early).drop("logical_date")]
    out, state = f"{tmp_path}/current", f"{tmp_path}/state"
    read = lambda: _rows(spark.read.parquet(out), ["run_id", "current_rate", "current_rate_date"])
    for batch_id, half in enumerate(halves):
        streams.update_current_rates(half, batch_id, order, out, state)
    once = read()
    streams.update_current_rates(halves[1], 1, order, out, state)
    assert read() == once
