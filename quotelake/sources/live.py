"""A live markets-feed source: one input partition per page, fetched on the executors.

The feed serves pages of at most ``per_page`` assets ordered by market cap.
Each partition fetches one page and yields its listings with the declared
listing schema. At most ``throttle_every`` pages are fetched in any one turn of
``throttle_seconds``, however many partitions run side by side: every page has a
time before which it is not fetched. Fetching is a function of (page, per_page)
returning (status, body), so any HTTP client -- or a recorded feed -- can be
plugged in.
"""

from __future__ import annotations

import json
import math
import time
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from quotelake import schemas


def http_fetch(endpoint: str, vs_currency: str = "usd", timeout: float = 30.0):
    """A fetch function calling the markets endpoint with urllib."""

    def fetch(page: int, per_page: int):
        url = f"{endpoint}?vs_currency={vs_currency}&order=market_cap_desc&per_page={per_page}&page={page}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except Exception as e:
            return getattr(e, "code", 599), None

    return fetch


class _Page(InputPartition):
    def __init__(self, page: int, not_before: float):
        self.page = page
        self.not_before = not_before


def _typed(obj: dict, field) -> object:
    v = obj.get(field.name)
    if v is None:
        return None
    t = field.dataType.typeName()
    if t == "string":
        return v if isinstance(v, str) else json.dumps(v)
    if t == "double":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if t == "integer":
        return int(v) if isinstance(v, int) and not isinstance(v, bool) else None
    if t == "struct":
        return tuple(_typed(v, f) for f in field.dataType.fields) if isinstance(v, dict) else None
    return None


class MarketPagesReader(DataSourceReader):
    def __init__(self, options: dict, fetch):
        self.total = int(options.get("total", "100"))
        self.per_page = min(int(options.get("per_page", "250")), 250)
        self.throttle_every = int(options.get("throttle_every", "5"))
        self.throttle_seconds = float(options.get("throttle_seconds", "65"))
        self.skip_failed = options.get("skip_failed_pages", "false").lower() == "true"
        self.fetch = fetch

    def partitions(self):
        # Round the page count up; the listings are trimmed to ``total`` by rank downstream.
        pages, now = math.ceil(self.total / self.per_page), time.time()
        turn = lambda p: (p - 1) // self.throttle_every if self.throttle_every else 0
        return [_Page(p, now + turn(p) * self.throttle_seconds) for p in range(1, pages + 1)]

    def read(self, partition: _Page):
        time.sleep(max(0.0, partition.not_before - time.time()))
        status, body = self.fetch(partition.page, self.per_page)
        if status != 200 or body is None:
            if self.skip_failed:
                return
            raise IOError(f"markets feed page {partition.page}: status {status}")
        data = json.loads(body)
        for obj in data if isinstance(data, list) else []:
            if isinstance(obj, dict):
                yield (partition.page, *(_typed(obj, f) for f in schemas.LISTING_FIELDS.fields))


class MarketPagesSource(DataSource):
    """``spark.read.format("market_pages")``: options ``total``, ``per_page``,
    ``throttle_every``, ``throttle_seconds``, ``skip_failed_pages``.

    Register with :func:`register`, which binds the fetch function.
    """

    fetch = None

    @classmethod
    def name(cls):
        return "market_pages"

    def schema(self):
        return schemas.StructType([schemas.StructField("page", schemas.IntegerType())] + list(schemas.LISTING_FIELDS.fields))

    def reader(self, schema):
        return MarketPagesReader(self.options, type(self).fetch)


def register(spark, fetch) -> None:
    """Register the ``market_pages`` source with a fetch function (page, per_page) -> (status, body)."""
    source = type("BoundMarketPagesSource", (MarketPagesSource,), {"fetch": staticmethod(fetch)})
    spark.dataSource.register(source)
