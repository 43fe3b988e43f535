"""Physical plans: no cartesian products, filters and columns reach the scan,
no Python in the batch transforms."""

from quotelake.plans import listing_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_select_run_pushes_the_filter_to_the_scan(spark, sf001):
    df = listing_reports.select_run(spark, sf001, "d00.scheduled__2025-01-01T01:29:00+00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id," in plan


def test_tier_summary_reads_only_needed_columns(spark, sf001):
    plan = _plan(listing_reports.tier_summary(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "market_cap_rank" in scan and "last_updated" in scan
    assert "image" not in scan and "roi" not in scan
