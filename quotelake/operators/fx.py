"""FX responses: final attempts, batch validation and rate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numbers import to_money
from quotelake.functions.time import utc_ntz

DEFAULT_PAIR = ("USD", "ARS")

_NUMERIC_VARIANT = "(schema_of_variant({x}) IN ('BIGINT', 'DOUBLE', 'FLOAT', 'INT', 'SMALLINT', 'TINYINT') OR schema_of_variant({x}) LIKE 'DECIMAL%')"


def _variant_kind(v: str) -> Column:
    """'object', 'array', 'scalar' or null (not JSON) of a parsed body."""
    return F.expr(
        f"CASE WHEN {v} IS NULL THEN NULL "
        f"WHEN schema_of_variant({v}) LIKE 'OBJECT%' THEN 'object' "
        f"WHEN schema_of_variant({v}) LIKE 'ARRAY%' THEN 'array' ELSE 'scalar' END"
    )


def final_attempts(fx: DataFrame) -> DataFrame:
    """Each run's FX row with the latest ``requested_at``; an earlier failed try
    is replaced by its retry."""
    w = Window.partitionBy("run_id").orderBy(F.col("requested_at").desc())
    return fx.withColumn("_try", F.row_number().over(w)).filter("_try = 1").drop("_try")


def parse_body(fx: DataFrame) -> DataFrame:
    """Add ``_body`` (the body as a variant, null when it is not JSON) and
    ``_kind`` ('object', 'array', 'scalar')."""
    return fx.withColumn("_body", F.expr("try_parse_json(body)")).withColumn("_kind", _variant_kind("_body"))


def _text(obj: str, field: str) -> Column:
    return F.expr(f"try_variant_get({obj}, '$.{field}', 'string')")


def _number(obj: str, field: str) -> Column:
    """A JSON number as double; a string, null or missing value gives null."""
    x = f"variant_get({obj}, '$.{field}')"
    return F.expr(f"CASE WHEN {_NUMERIC_VARIANT.format(x=x)} THEN try_variant_get({obj}, '$.{field}', 'double') END")


def fx_batches(fx: DataFrame, source_currency: str = DEFAULT_PAIR[0]) -> DataFrame:
    """Validate each run's FX batch (its final attempt).

    A batch is accepted when the status is 200 and the body is exactly one JSON
    object, bare or as the only element of an array, whose ``moneda`` equals
    ``source_currency`` (case matters). The first failing check is the reason:
    ``http_status`` (not 200 or no body), ``not_json``, ``row_count`` (not
    exactly one object and nothing else: ``{}`` has none, an array of two has
    two) or ``currency``. A null sell price does not reject.

    Columns: run_id, requested_at (UTC), http_status, accepted, reason,
    n_objects, moneda, venta_text, exchange_rate (sell price half-up to two
    places, null if not a number), exchange_rate_date (update time with its
    offset, as UTC; null if absent or unparsable).
    """
    final = parse_body(final_attempts(fx))
    elements = F.expr("CASE WHEN _kind = 'object' THEN array(_body) WHEN _kind = 'array' THEN variant_get(_body, '$', 'array<variant>') END")
    objects = F.expr("filter(_elements, x -> schema_of_variant(x) LIKE 'OBJECT%' AND schema_of_variant(x) <> 'OBJECT<>')")
    final = final.withColumn("_elements", elements).withColumn("_objects", objects)
    final = final.withColumn("n_objects", F.coalesce(F.size("_objects"), F.lit(0)).cast("int"))
    single = (F.col("n_objects") == 1) & (F.size("_elements") == 1)
    final = final.withColumn("_obj", F.when(single, F.get("_objects", F.lit(0))))
    moneda = _text("_obj", "moneda")
    reason = (
        F.when((F.col("http_status") != 200) | F.col("body").isNull(), F.lit("http_status"))
        .when(F.col("_body").isNull(), F.lit("not_json"))
        .when(~single, F.lit("row_count"))
        .when(~F.coalesce(moneda == F.lit(source_currency), F.lit(False)), F.lit("currency"))
    )
    venta_text = _text("_obj", "venta")
    fecha = _text("_obj", "fechaActualizacion")
    return final.select(
        "run_id",
        utc_ntz("requested_at").alias("requested_at"),
        "http_status",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        "n_objects",
        moneda.alias("moneda"),
        venta_text.alias("venta_text"),
        to_money(venta_text).alias("exchange_rate"),
        F.nullif(fecha, F.lit("")).try_cast("timestamp").cast("timestamp_ntz").alias("exchange_rate_date"),
    )


def accepted_rates(batches: DataFrame, pair=DEFAULT_PAIR) -> DataFrame:
    """One rate row per run with an accepted batch: source and target currency,
    exchange_rate, exchange_rate_date, run_id."""
    src, tgt = pair
    return batches.filter("accepted").select(
        F.lit(src).alias("source_currency_id"),
        F.lit(tgt).alias("target_currency_id"),
        "exchange_rate",
        "exchange_rate_date",
        "run_id",
    )


def object_rows(fx: DataFrame) -> DataFrame:
    """FX rows whose body parses as one JSON object (not an array), with the
    object's fields as text: run_id, requested_at (UTC), moneda, venta_text."""
    parsed = parse_body(fx).filter(F.col("_kind") == "object")
    return parsed.select(
        "run_id",
        utc_ntz("requested_at").alias("requested_at"),
        _text("_body", "moneda").alias("moneda"),
        _text("_body", "venta").alias("venta_text"),
    )


def landed_fx_rows(fx: DataFrame) -> DataFrame:
    """Typed rows of each run's final attempt: one per JSON object of a 200
    body (a single object gives one, an array one per object, ``{}`` none).

    Text fields are kept as sent; ``compra`` and ``venta`` are doubles when the
    body has a JSON number there and null otherwise.
    """
    final = parse_body(final_attempts(fx)).filter((F.col("http_status") == 200) & F.col("_body").isNotNull())
    objs = final.withColumn(
        "_objs",
        F.expr(
            "CASE WHEN _kind = 'object' THEN IF(schema_of_variant(_body) = 'OBJECT<>', array(), array(_body)) "
            "WHEN _kind = 'array' THEN filter(variant_get(_body, '$', 'array<variant>'), "
            "x -> schema_of_variant(x) LIKE 'OBJECT%' AND schema_of_variant(x) <> 'OBJECT<>') "
            "ELSE array() END"
        ),
    )
    rows = objs.select("run_id", "requested_at", F.explode("_objs").alias("_o"))
    return rows.select(
        "run_id",
        utc_ntz("requested_at").alias("requested_at"),
        _text("_o", "moneda").alias("moneda"),
        _text("_o", "casa").alias("casa"),
        _text("_o", "nombre").alias("nombre"),
        _number("_o", "compra").alias("compra"),
        _number("_o", "venta").alias("venta"),
        _text("_o", "fechaActualizacion").alias("fecha_actualizacion"),
    )
