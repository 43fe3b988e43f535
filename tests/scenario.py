"""A small invented history of four collector runs (made up for the tests),
written as landed tables to a folder."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from quotelake import schemas


def _ts(hh_mm: str) -> dt.datetime:
    h, m = map(int, hh_mm.split(":"))
    return dt.datetime(2024, 1, 1, h, m, tzinfo=dt.timezone.utc)


def _fx(venta, when: str) -> str:
    return json.dumps({"moneda": "USD", "casa": "bolsa", "nombre": "Bolsa", "compra": 1.0, "venta": venta,
                       "fechaActualizacion": f"2024-01-01T{when}:00.000Z"})


def _listing(run, asset, price, cap, rank, when):
    row = {f: None for f in schemas.LISTING_FIELDS.fieldNames()}
    row.update(id=asset, symbol=asset[:3], name=asset.title(), image=f"https://img.test/{asset}.png",
               current_price=price, market_cap=cap, market_cap_rank=rank,
               last_updated=f"2024-01-01T{when}:00.000Z")
    row["run_id"] = run
    return row


# run id -> logical time; the three r0 runs only load rates.
RUNS = {"r0a": "09:00", "r0b": "09:01", "r0c": "09:02", "r1": "10:06", "r2": "10:41", "r3": "10:42", "r4": "10:46"}
RATES = {"r0a": (1400.00, "10:00"), "r0b": (1410.50, "10:10"), "r0c": (1450.55, "10:30"),
         "r1": (1450.55, "10:30"), "r2": (1450.55, "10:30"), "r3": (1450.55, "10:30"), "r4": (1450.55, "10:30")}
LISTINGS = [
    ("r1", "aaa", 100.0, 2e12, 1, "10:02"),
    ("r1", "bbb", 0.0, 999999.0, 11, "10:05"),
    ("r2", "aaa", 110.0, 2.2e12, 1, "10:26"),
    ("r2", "bbb", 2.0, 1125.0, 10, "10:12"),
    ("r2", "ccc", 0.000012345678, None, None, "10:40"),
    ("r3", "aaa", 99.0, 1.98e12, 1, "10:09"),
    ("r4", "aaa", 121.0, 2.42e12, 1, "10:45"),
]


def write(spark: SparkSession, folder: str) -> str:
    log = [(i, r, "scheduled", _ts(t), _ts(t), _ts(t), "success", 1) for i, (r, t) in enumerate(RUNS.items())]
    spark.createDataFrame(log, schemas.RUN_LOG).write.parquet(f"{folder}/run_log.parquet")
    fx = [(r, _ts(RUNS[r]), 200, _fx(v, w)) for r, (v, w) in RATES.items()]
    spark.createDataFrame(fx, schemas.FX_RESPONSES).write.parquet(f"{folder}/fx_responses.parquet")
    rows = [_listing(*x) for x in LISTINGS]
    spark.createDataFrame(rows, schemas.QUOTE_SNAPSHOTS).write.parquet(f"{folder}/quote_snapshots.parquet")
    spark.createDataFrame([], schemas.QUOTE_PAGES).write.parquet(f"{folder}/quote_pages.parquet")
    return folder
