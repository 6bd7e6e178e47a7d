"""Declared schemas and readers for the landed tables.

Every reader passes an explicit schema so a scan never infers types, and so
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed bar feed: one row per delivery of one daily bar.
DAILY_BARS_SCHEMA = (
    "symbol STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT, fetched_at TIMESTAMP, source STRING, fetch_id BIGINT"
)

# Raw provider responses: one row per fetch attempt.
QUOTE_PAYLOADS_SCHEMA = (
    "payload_id BIGINT, symbol STRING, requested_at TIMESTAMP, output_size STRING, "
    "attempt INT, http_status INT, payload STRING"
)

# Symbol universe.
TICKERS_SCHEMA = (
    "symbol STRING, company_name STRING, exchange STRING, currency STRING, sector STRING, "
    "listed_on DATE, delisted_on DATE, tracked BOOLEAN"
)

# Requests made to the reporting service.
REPORT_REQUESTS_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP, session_id BIGINT, section STRING, "
    "symbol STRING, start_date DATE, end_date DATE, timeframe STRING, "
    "target_mult DOUBLE, stop_mult DOUBLE, lookback_days INT"
)

# Canonical bar table: one current row per (symbol, trade_date).
CANONICAL_BARS_SCHEMA = (
    "symbol STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT, fetched_at TIMESTAMP, source STRING"
)

# Typed bar table produced by ingest.
BARS_SCHEMA = (
    "symbol STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT"
)

# Share split notices: the latest notice per (symbol, ex_date) is current.
SPLITS_SCHEMA = (
    "split_id BIGINT, symbol STRING, ex_date DATE, ratio DOUBLE, announced_at TIMESTAMP"
)

SCHEMAS = {
    "daily_bars": DAILY_BARS_SCHEMA,
    "quote_payloads": QUOTE_PAYLOADS_SCHEMA,
    "tickers": TICKERS_SCHEMA,
    "report_requests": REPORT_REQUESTS_SCHEMA,
    "splits": SPLITS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


def read_quote_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_payloads")


def read_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickers")


def read_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_requests")
