"""Jobs against independent DuckDB statements of what they return, on sf0.01."""

import pytest

from quotelake.plans import fx_reports, sql


def test_rate_history_upsert_equals_one_pass(spark, sf001):
    one_pass = sorted(map(tuple, fx_reports.rate_history(spark, sf001).collect()))
    upserted = sorted(map(tuple, fx_reports.rate_history_upserted(spark, sf001).collect()))
    assert upserted == one_pass
