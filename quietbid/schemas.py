"""Explicit schemas for the input tables and load audit tables. Schemas are never inferred from data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
BOOLEAN = BooleanType()
LONG = LongType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(18, 4)
AMOUNT = DecimalType(38, 0)
SCORE = DecimalType(5, 2)

TICKER_DAY = ["ticker", "trade_date"]


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` applies only if the source lacks the column; it never replaces a null."""

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = False
    default: bool | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its columns, in file order, and its expected unique key."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


_TICKER = Field("ticker", TEXT, max_length=10, required=True)
_TRADE_DATE = Field("trade_date", DATE, required=True)
_BAR_FIELDS = (
    Field("open_price", PRICE),
    Field("high_price", PRICE),
    Field("low_price", PRICE),
    Field("close_price", PRICE),
    Field("volume_shares", AMOUNT),
)

MARKET_DATA = TableSpec(
    "market_data",
    key=("ticker", "trade_date"),
    fields=(_TICKER, _TRADE_DATE, *_BAR_FIELDS, Field("value_idr", AMOUNT)),
)

EXPERT_SCORES = TableSpec(
    "expert_scores",
    key=("ticker", "trade_date"),
    fields=(
        _TICKER,
        _TRADE_DATE,
        Field("accumulation_score", SCORE),
        Field("distribution_score", SCORE),
        Field("volume_score", SCORE),
        Field("liquidity_score", SCORE),
        Field("volatility_score", SCORE),
    ),
)

STOCK_SCORES = TableSpec(
    "stock_scores",
    key=("ticker", "trade_date"),
    fields=(
        _TICKER,
        _TRADE_DATE,
        Field("final_score", SCORE),
        Field("final_signal", TEXT, max_length=20),
        Field("src_bandar_score", SCORE),
        Field("src_bandar_signal", TEXT, max_length=50),
        Field("src_smart_money_label", TEXT, max_length=20),
    ),
)

ISSUERS = TableSpec(
    "issuers",
    key=("ticker",),
    fields=(
        _TICKER,
        Field("company_name", TEXT, max_length=300),
        Field("sector", TEXT, max_length=100),
        Field("sub_sector", TEXT, max_length=100),
        Field("listed_shares", AMOUNT),
        Field("free_float_pct", DecimalType(9, 4)),
        Field("is_lq45", BOOLEAN, default=False),
        Field("is_active", BOOLEAN, default=True),
    ),
)

INDEX_DAILY = TableSpec(
    "index_daily",
    key=("index_code", "trade_date"),
    fields=(
        Field("index_code", TEXT, max_length=20, required=True),
        _TRADE_DATE,
        Field("close_level", PRICE),
        Field("volume_shares", AMOUNT),
        Field("value_idr", AMOUNT),
    ),
)

STOCKS = TableSpec(
    "stocks",
    key=("ticker",),
    fields=(
        _TICKER,
        Field("stock_name", TEXT),
        Field("sector", TEXT),
        Field("industry", TEXT),
        Field("is_active", IntegerType()),
    ),
)

PRICE_FEED = TableSpec(
    "price_feed",
    key=("update_id",),
    fields=(
        Field("update_id", LONG, required=True),
        _TICKER,
        _TRADE_DATE,
        *_BAR_FIELDS,
        Field("stored_value", AMOUNT),
        Field("collected_at", TIMESTAMP, required=True),
    ),
)

BROKER_SUMMARY = TableSpec(
    "broker_summary",
    key=("ticker", "trade_date", "broker_code"),
    fields=(
        Field("ticker", TEXT),
        Field("trade_date", DATE),
        Field("broker_code", TEXT),
        Field("buy_lot", LONG),
        Field("buy_value", LONG),
        Field("sell_lot", LONG),
        Field("sell_value", LONG),
    ),
)

BROKERS = TableSpec(
    "brokers",
    key=("broker_code",),
    fields=(
        Field("broker_code", TEXT, required=True),
        Field("broker_name", TEXT),
        Field("is_foreign", BOOLEAN),
        Field("broker_tier", TEXT),
    ),
)

STAGED_LINES = TableSpec(
    "staged_lines",
    key=("file_path", "line_no"),
    fields=(
        Field("file_path", TEXT, required=True),
        Field("line_no", LONG, required=True),
        Field("line_text", TEXT, required=True),
    ),
)

TICKER_REQUESTS = TableSpec(
    "ticker_requests",
    key=("request_id",),
    fields=(
        Field("request_id", LONG, required=True),
        Field("asked_at", TIMESTAMP, required=True),
        Field("ticker_text", TEXT),
    ),
)

CORPORATE_ACTIONS = TableSpec(
    "corporate_actions",
    key=("ticker", "ex_date"),
    fields=(
        Field("ticker", TEXT, required=True),
        Field("ex_date", DATE, required=True),
        Field("split_ratio", DecimalType(9, 4)),
    ),
)

LOAD_REJECTS = TableSpec(
    "load_rejects",
    key=(),
    fields=(
        Field("file_path", TEXT),
        Field("tbl", TEXT),
        Field("line_text", TEXT),
        Field("reject_reason", TEXT),
    ),
)

LOAD_HISTORY = TableSpec(
    "load_history",
    key=("file_path",),
    fields=(
        Field("file_path", TEXT),
        Field("tbl", TEXT),
        Field("fingerprint", LONG),
        Field("n_records", LONG),
        Field("n_loaded", LONG),
        Field("n_rejected", LONG),
    ),
)

KEY_CONFLICTS = TableSpec(
    "key_conflicts",
    key=("tbl", "ticker", "trade_date"),
    fields=(
        Field("tbl", TEXT),
        Field("ticker", TEXT),
        Field("trade_date", DATE),
        Field("n_rows", LONG),
    ),
)

# Tables that arrive as CSV files in the landing area, for the signal mart and the broker mart respectively.
STAGED_TABLES = (MARKET_DATA, EXPERT_SCORES, STOCK_SCORES, ISSUERS)
BROKER_TABLES = (BROKER_SUMMARY, BROKERS)

OTHER_INPUTS = (
    INDEX_DAILY,
    STOCKS,
    PRICE_FEED,
    STAGED_LINES,
    TICKER_REQUESTS,
    CORPORATE_ACTIONS,
)

TABLES = {spec.name: spec for spec in STAGED_TABLES + BROKER_TABLES + OTHER_INPUTS}
