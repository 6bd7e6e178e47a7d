"""Jobs over the canonical bars: the indicator columns and the analysis table.

Each job reads the landed feed, reduces it to canonical bars (one shuffle on
the session key, map-side combined) and runs the per-symbol windows (one
shuffle on symbol). Filters on symbol placed after these jobs pass through the
windows into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.canonical import canonical_bars
from barflow.operators.indicators import indicator_columns, pct_return as add_pct_return
from barflow.operators.signals import analyze, classify
from barflow.sources.tables import read_daily_bars

KEY = ["symbol", "trade_date"]


def canonical_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_bars(read_daily_bars(spark, data_dir))


def analysis_from(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The analysis table computed from the landed feed."""
    return analyze(canonical_from(spark, data_dir), **params)


def analysis_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis rows plus the report return; both over whole histories."""
    return add_pct_return(analysis_from(spark, data_dir))


def sma_21_80(spark: SparkSession, data_dir: str) -> DataFrame:
    ind = indicator_columns(canonical_from(spark, data_dir))
    return ind.select(*KEY, "close", "sma_21", "sma_80")


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    ind = indicator_columns(canonical_from(spark, data_dir))
    return ind.select(*KEY, "close", "daily_return")


def atr_14(spark: SparkSession, data_dir: str) -> DataFrame:
    ind = indicator_columns(canonical_from(spark, data_dir))
    return ind.select(*KEY, "true_range", "atr")


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    ind = indicator_columns(canonical_from(spark, data_dir))
    return ind.select(*KEY, "avg_gain", "avg_loss", "rsi")


def volume_average_10(spark: SparkSession, data_dir: str) -> DataFrame:
    ind = indicator_columns(canonical_from(spark, data_dir))
    return ind.select(*KEY, "volume", "volume_avg_10")


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify(canonical_from(spark, data_dir)).select(*KEY, "signal")


def signals_text_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify(canonical_from(spark, data_dir), text_compare=True).select(*KEY, "signal")


def atr_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_from(spark, data_dir).select(*KEY, "close", "atr", "target", "stop_loss")


def setup_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_from(spark, data_dir).select(*KEY, "signal", "setup_return")


def pct_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_pct_return(canonical_from(spark, data_dir)).select(*KEY, "close", "pct_return")


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's last analysis row: close, signal, RSI, ATR and levels."""
    last = F.max_by(
        F.struct("trade_date", "close", "signal", "rsi", "atr", "target", "stop_loss"),
        "trade_date",
    )
    return analysis_from(spark, data_dir).groupBy("symbol").agg(last.alias("r")).select(
        "symbol", "r.*"
    )
