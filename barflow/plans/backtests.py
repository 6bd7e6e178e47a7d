"""Backtest jobs: entries, first-touch exits, trades, ledger and metrics.

The backtest runs on analysis rows restricted to a date range after every
indicator has been computed over the whole history, so a range never changes
an indicator. All symbols run at once; each symbol is one series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions import percent_text
from barflow.operators import backtest as bt
from barflow.plans.analysis import analysis_from
from barflow.sources.tables import read_tickers

TRADE_COLUMNS = ["symbol", "entry_date", "entry_price", "target", "stop", "exit_date",
                 "outcome", "trade_return"]


def run_backtest(spark: SparkSession, data_dir: str, tm: float = 10.0, sm: float = 5.0,
                 symbol: str | None = None, start=None, end=None,
                 basis: str = "ledger") -> dict[str, DataFrame]:
    """The backtest of one symbol (or all) over [start, end] with target and
    stop multipliers ``tm`` and ``sm``; the jobs below accept the same
    keyword parameters."""
    rows = bt.in_range(analysis_from(spark, data_dir), start, end, symbol)
    return bt.backtest(rows, tm, sm, basis=basis)


def backtest_entries(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    ent = run_backtest(spark, data_dir, **params)["entries"]
    return ent.select("symbol", F.col("trade_date").alias("entry_date"), "entry_price",
                      "target", "stop")


def first_touch_exits(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    r = run_backtest(spark, data_dir, **params)
    exits = bt.first_touch_exits(r["numbered"], r["entries"])
    ent = r["entries"].select("symbol", F.col("idx").alias("entry_idx"),
                              F.col("trade_date").alias("entry_date"))
    return exits.join(ent, ["symbol", "entry_idx"]).select(
        "symbol", "entry_date", "exit_date", F.col("outcome").cast("int").alias("outcome"))


def backtest_trades(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return run_backtest(spark, data_dir, **params)["trades"].select(*TRADE_COLUMNS)


def backtest_trades_tight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tight levels (one ATR target, half an ATR stop), where single bars
    reach both levels and the target wins."""
    return run_backtest(spark, data_dir, tm=1.0, sm=0.5)["trades"].select(*TRADE_COLUMNS)


def backtest_ledger(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return run_backtest(spark, data_dir, **params)["ledger"]


def backtest_metrics(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return run_backtest(spark, data_dir, **params)["metrics"]


def backtest_metrics_by_trade(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return run_backtest(spark, data_dir, basis="trades", **params)["metrics"]


def report_text(metrics: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Display texts of backtest metrics: counts as digits, percentages with
    two decimals, ``N/A`` where a value is undefined."""
    return metrics.select(
        *(keys or ["symbol"]),
        F.col("total_trades").cast("string").alias("total_trades_text"),
        percent_text("win_rate", fraction=False).alias("win_rate_text"),
        percent_text("avg_trade_return").alias("avg_trade_return_text"),
        percent_text("avg_win").alias("avg_win_text"),
        percent_text("avg_loss").alias("avg_loss_text"),
        percent_text("total_return").alias("total_return_text"),
    )


def backtest_report_text(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return report_text(backtest_metrics(spark, data_dir, **params))


def backtest_universe_metrics(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Metrics pooled over every symbol's ledger rows."""
    led = backtest_ledger(spark, data_dir, **params)
    agg = led.agg(F.count_distinct("symbol").alias("symbols"), *bt.metric_aggs())
    return bt.finish_metrics(agg, ["symbols"])


def backtest_by_sector(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Metrics pooled over the ledger rows of each sector's symbols; symbols
    without a known sector form a group of their own."""
    sectors = read_tickers(spark, data_dir).select("symbol", "sector")
    led = backtest_ledger(spark, data_dir, **params).join(sectors, "symbol", "left")
    agg = led.groupBy("sector").agg(F.count_distinct("symbol").alias("symbols"), *bt.metric_aggs())
    return bt.finish_metrics(agg, ["sector", "symbols"])
