"""History reports against direct pandas computations on the same listings."""

import math

import numpy as np
import pandas as pd
import pytest

from quotelake.plans import listing_reports
from quotelake.plans.common import listings


@pytest.fixture(scope="module")
def hist(spark, sf001):
    h = listings(spark, sf001).select(
        "run_id", "id", "last_updated", "current_price_usd", "logical_date", "price_change_percentage_24h"
    )
    pdf = h.toPandas()
    pdf["p"] = pdf["current_price_usd"].map(lambda d: None if d is None else float(d))
    return pdf


def test_top_movers(spark, sf001):
    got = sorted((str(r.day), r.side, r.position, r.id) for r in listing_reports.top_movers(spark, sf001, 3).collect())
    d = listings(spark, sf001).select("run_id", "id", "logical_date", "price_change_percentage_24h").toPandas()
    d["day"] = d["logical_date"].dt.date.astype(str)
    d = d.sort_values(["logical_date", "run_id"]).groupby(["day", "id"]).tail(1)
    d = d[d["price_change_percentage_24h"].notna()]
    exp = []
    for day, g in d.groupby("day"):
        gain = g.sort_values(["price_change_percentage_24h", "id"], ascending=[False, True]).head(3)
        lose = g.sort_values(["price_change_percentage_24h", "id"], ascending=[True, True]).head(3)
        exp += [(day, "gainers", i + 1, x) for i, x in enumerate(gain["id"])]
        exp += [(day, "losers", i + 1, x) for i, x in enumerate(lose["id"])]
    assert got == sorted(exp)


def test_approx_change_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {str(r.day): r for r in listing_reports.approx_change_quantiles(spark, sf001).collect()}
    d = listing_reports._listing_day(spark, sf001).select("day", "price_change_percentage_24h").toPandas()
    d = d[d["price_change_percentage_24h"].notna()]
    d["day"] = d["day"].astype(str)
    for day, g in d.groupby("day"):
        x = np.sort(g["price_change_percentage_24h"].to_numpy())
        r = got[day]
        assert r.n == len(x)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = np.nonzero(x == v)[0]
            assert len(ranks) > 0
            assert min(abs(k + 1 - q * len(x)) for k in ranks) <= max(1.0, 0.01 * len(x))
