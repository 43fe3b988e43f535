"""Declared schemas of the landed tables, the feed payloads and the warehouse.

Every read declares its schema: nothing is inferred, so a run id that looks
like a number stays a string and a column missing from one file reads as null.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

PRICE = DecimalType(38, 18)
MONEY_CAP = DecimalType(38, 2)
RATE = DecimalType(16, 2)

ROI = StructType(
    [
        StructField("times", DoubleType()),
        StructField("currency", StringType()),
        StructField("percentage", DoubleType()),
    ]
)

# Fields of one asset listing as the markets feed sends it, in feed order.
LISTING_FIELDS = StructType(
    [
        StructField("id", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("image", StringType()),
        StructField("current_price", DoubleType()),
        StructField("market_cap", DoubleType()),
        StructField("market_cap_rank", IntegerType()),
        StructField("fully_diluted_valuation", DoubleType()),
        StructField("total_volume", DoubleType()),
        StructField("high_24h", DoubleType()),
        StructField("low_24h", DoubleType()),
        StructField("price_change_24h", DoubleType()),
        StructField("price_change_percentage_24h", DoubleType()),
        StructField("market_cap_change_24h", DoubleType()),
        StructField("market_cap_change_percentage_24h", DoubleType()),
        StructField("circulating_supply", DoubleType()),
        StructField("total_supply", DoubleType()),
        StructField("max_supply", DoubleType()),
        StructField("ath", DoubleType()),
        StructField("ath_change_percentage", DoubleType()),
        StructField("ath_date", StringType()),
        StructField("atl", DoubleType()),
        StructField("atl_change_percentage", DoubleType()),
        StructField("atl_date", StringType()),
        StructField("roi", ROI),
        StructField("last_updated", StringType()),
        StructField("price_change_percentage_1h_in_currency", DoubleType()),
        StructField("price_change_percentage_24h_in_currency", DoubleType()),
        StructField("price_change_percentage_7d_in_currency", DoubleType()),
    ]
)

QUOTE_SNAPSHOTS = StructType(LISTING_FIELDS.fields + [StructField("run_id", StringType())])

QUOTE_PAGES = StructType(
    [
        StructField("run_id", StringType()),
        StructField("page", IntegerType()),
        StructField("per_page", IntegerType()),
        StructField("requested_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

FX_RESPONSES = StructType(
    [
        StructField("run_id", StringType()),
        StructField("requested_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

RUN_LOG = StructType(
    [
        StructField("run_pk", LongType()),
        StructField("run_id", StringType()),
        StructField("run_type", StringType()),
        StructField("logical_date", TimestampType()),
        StructField("start_date", TimestampType()),
        StructField("end_date", TimestampType()),
        StructField("state", StringType()),
        StructField("try_number", IntegerType()),
    ]
)

EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("value", DoubleType()),
        StructField("props", StringType()),
    ]
)

LANDED = {
    "quote_snapshots": QUOTE_SNAPSHOTS,
    "quote_pages": QUOTE_PAGES,
    "fx_responses": FX_RESPONSES,
    "run_log": RUN_LOG,
    "events": EVENTS,
}

# Price and percentage columns kept at 18 decimal places (half-even).
PRICE_COLUMNS = [
    "current_price",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
    "ath",
    "ath_change_percentage",
    "atl",
    "atl_change_percentage",
]
# Market-cap change columns: 18 places half-even, then stored at 2 places.
CAP_CHANGE_COLUMNS = ["market_cap_change_24h", "market_cap_change_percentage_24h"]
# Size columns truncated toward zero to whole numbers.
SIZE_COLUMNS = [
    "market_cap",
    "fully_diluted_valuation",
    "total_volume",
    "circulating_supply",
    "total_supply",
    "max_supply",
]
DATE_COLUMNS = ["ath_date", "atl_date", "last_updated"]

# Normalised listing stage, in stored column order.
STAGE = StructType(
    [
        StructField("run_id", StringType()),
        StructField("id", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("image", StringType()),
        StructField("current_price_usd", PRICE),
        StructField("market_cap", MONEY_CAP),
        StructField("market_cap_rank", IntegerType()),
        StructField("fully_diluted_valuation", LongType()),
        StructField("total_volume", LongType()),
        StructField("high_24h", PRICE),
        StructField("low_24h", PRICE),
        StructField("price_change_24h", PRICE),
        StructField("price_change_percentage_24h", PRICE),
        StructField("market_cap_change_24h", MONEY_CAP),
        StructField("market_cap_change_percentage_24h", MONEY_CAP),
        StructField("circulating_supply", LongType()),
        StructField("total_supply", LongType()),
        StructField("max_supply", LongType()),
        StructField("ath", PRICE),
        StructField("ath_change_percentage", PRICE),
        StructField("ath_date", TimestampNTZType()),
        StructField("atl", PRICE),
        StructField("atl_change_percentage", PRICE),
        StructField("atl_date", TimestampNTZType()),
        StructField("last_updated", TimestampNTZType()),
    ]
)

_STAGE_BY_NAME = {f.name: f for f in STAGE.fields}

STG_QUOTES = StructType(
    [_STAGE_BY_NAME[n] for n in STAGE.fieldNames() if n != "run_id"]
    + [
        StructField("market_cap_short_number", StringType()),
        StructField("price_change_since_last_update", PRICE),
        StructField("price_change_percentage_since_last_update", PRICE),
        StructField("load_date", TimestampNTZType()),
        StructField("run_id", StringType()),
    ]
)

FACT_QUOTE = StructType(
    [
        f
        for f in STG_QUOTES.fields
        if f.name not in ("symbol", "name", "image", "load_date", "run_id")
    ]
    + [
        StructField("current_price_other_currency", PRICE),
        StructField("other_currency", StringType()),
        StructField("run_id", StringType()),
    ]
)

DIM_ASSET = StructType(
    [
        StructField("id", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("image", StringType()),
    ]
)

DIM_CURRENCY = StructType(
    [
        StructField("currency_id", StringType()),
        StructField("currency_name", StringType()),
        StructField("created_date", TimestampNTZType()),
    ]
)

FACT_RATE = StructType(
    [
        StructField("source_currency_id", StringType()),
        StructField("target_currency_id", StringType()),
        StructField("exchange_rate", RATE),
        StructField("exchange_rate_date", TimestampNTZType()),
        StructField("load_date", TimestampNTZType()),
        StructField("run_id", StringType()),
    ]
)

FACT_TIER = StructType(
    [
        StructField("run_id", StringType()),
        StructField("ranking", StringType()),
        StructField("rank_date", TimestampNTZType()),
        StructField("total_market_cap", MONEY_CAP),
        StructField("load_date", TimestampNTZType()),
    ]
)

# The six warehouse tables: schema and the partition column (None: unpartitioned).
WAREHOUSE = {
    "stg_quotes": (STG_QUOTES, "run_id"),
    "dim_asset": (DIM_ASSET, None),
    "fact_quote": (FACT_QUOTE, "run_id"),
    "dim_currency": (DIM_CURRENCY, None),
    "fact_rate": (FACT_RATE, "run_id"),
    "fact_tier": (FACT_TIER, "run_id"),
}

FX_BATCH_VERDICT = StructType(
    [
        StructField("run_id", StringType()),
        StructField("accepted", BooleanType()),
        StructField("reason", StringType()),
        StructField("n_objects", IntegerType()),
    ]
)
