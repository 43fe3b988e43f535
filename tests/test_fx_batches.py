"""FX batch validation and landing on invented responses (made up for the test)."""

import datetime as dt
from decimal import Decimal

from quotelake import schemas
from quotelake.operators.fx import fx_batches, landed_fx_rows
from quotelake.session import configure

T0 = dt.datetime(2025, 1, 2, 10, 0, tzinfo=dt.timezone.utc)
GOOD = '{"moneda": "USD", "casa": "bolsa", "nombre": "Bolsa", "compra": 1142.02, "venta": %s, "fechaActualizacion": "%s"}'

ROWS = [
    ("ok", 0, 200, GOOD % ("1147.73", "2025-01-02T09:55:00.000Z")),
    ("retried", 0, 503, None),
    ("retried", 1, 200, GOOD % ("1150.005", "2025-01-02T10:00:00-03:00")),
    ("failed", 0, 502, "upstream timeout"),
    ("empty", 0, 200, "{}"),
    ("lower", 0, 200, GOOD.replace('"USD"', '"usd"') % ("1147.73", "2025-01-02T09:55:00.000Z")),
    ("two", 0, 200, "[" + GOOD % ("1", "2025-01-02T09:55:00.000Z") + ", " + GOOD % ("2", "2025-01-02T09:55:00.000Z") + "]"),
    ("comma", 0, 200, GOOD % ('"1172,90"', "2025-01-02T09:55:00.000Z")),
    ("null_venta", 0, 200, GOOD % ("null", "2025-01-02T09:55:00.000Z")),
    ("listed", 0, 200, "[" + GOOD % ("1147.73", "2025-01-02T09:55:00.000Z") + "]"),
    ("and_number", 0, 200, "[" + GOOD % ("1", "2025-01-02T09:55:00.000Z") + ", 5]"),
    ("and_empty", 0, 200, "[{}, " + GOOD % ("1", "2025-01-02T09:55:00.000Z") + "]"),
    ("listed_empty", 0, 200, "[{}]"),
    ("number", 0, 200, "5"),
    ("cut", 0, 200, '{"moneda": "USD", "casa": "bo'),
]


def frame(spark):
    data = [(r, T0 + dt.timedelta(seconds=s), st, b) for r, s, st, b in ROWS]
    return spark.createDataFrame(data, schemas.FX_RESPONSES)


def test_verdicts(spark):
    configure(spark)
    got = {r.run_id: (r.accepted, r.reason, r.n_objects, r.exchange_rate, None if r.exchange_rate_date is None
                      else str(r.exchange_rate_date)) for r in fx_batches(frame(spark)).collect()}
    assert got == {
        "ok": (True, None, 1, Decimal("1147.73"), "2025-01-02 09:55:00"),
        "retried": (True, None, 1, Decimal("1150.01"), "2025-01-02 13:00:00"),
        "failed": (False, "http_status", 0, None, None),
        "empty": (False, "row_count", 0, None, None),
        "lower": (False, "currency", 1, Decimal("1147.73"), "2025-01-02 09:55:00"),
        "two": (False, "row_count", 2, None, None),
        "comma": (True, None, 1, None, "2025-01-02 09:55:00"),
        "null_venta": (True, None, 1, None, "2025-01-02 09:55:00"),
        "listed": (True, None, 1, Decimal("1147.73"), "2025-01-02 09:55:00"),
        "and_number": (False, "row_count", 1, None, None),
        "and_empty": (False, "row_count", 1, None, None),
        "listed_empty": (False, "row_count", 0, None, None),
        "number": (False, "row_count", 0, None, None),
        "cut": (False, "not_json", 0, None, None),
    }


def test_landed_rows(spark):
    configure(spark)
    rows = landed_fx_rows(frame(spark)).collect()
    per_run = {}
    for r in rows:
        per_run.setdefault(r.run_id, []).append(r)
    assert set(per_run) == {"ok", "retried", "lower", "two", "comma", "null_venta", "listed", "and_number", "and_empty"}
    assert len(per_run["two"]) == 2
    assert per_run["comma"][0].venta is None and per_run["comma"][0].compra == 1142.02
    assert per_run["lower"][0].moneda == "usd"
    assert per_run["retried"][0].fecha_actualizacion == "2025-01-02T10:00:00-03:00"
