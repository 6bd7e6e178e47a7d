"""Recent Buy entries and batches of stored report requests.

The look-back cutoff keeps the time of day: a bar counts when its date, taken
as midnight UTC, is at or after ``as_of`` minus the look-back. There is no
upper bound. Times are compared as epoch microseconds, independent of the
session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions import date_epoch_micros
from barflow.operators.range_backtests import range_backtests
from barflow.plans.analysis import analysis_from
from barflow.plans.backtests import report_text
from barflow.plans.history import TIMEFRAMES, same_params
from barflow.sources.payloads import requested_symbol
from barflow.sources.tables import read_daily_bars, read_report_requests

def recent_order() -> list[Column]:
    """Newest first, then symbol."""
    return [F.desc("trade_date"), F.asc("symbol")]


def cutoff_micros(as_of: Column, days: Column) -> Column:
    return F.unix_micros(as_of) - days.cast("long") * F.lit(86_400_000_000)


def recent_buys(analysis: DataFrame, as_of: Column, days: int | Column = 15,
                k: int | None = 10) -> DataFrame:
    """Buy rows at or after ``as_of`` minus ``days``, newest first, the first
    ``k`` of them (all when ``k`` is None)."""
    d = F.lit(days) if isinstance(days, int) else days
    rows = analysis.where((F.col("signal") == "Buy")
                          & (date_epoch_micros("trade_date") >= cutoff_micros(as_of, d)))
    out = rows.select("trade_date", "symbol", "close").orderBy(*recent_order())
    return out.limit(k) if k is not None else out


def default_as_of(bars: DataFrame) -> Column:
    """12:00 UTC on the day after the newest session of ``bars``, as a scalar
    subquery over one column."""
    newest = bars.agg(F.max("trade_date").alias("d"))
    micros = date_epoch_micros(F.date_add("d", 1)) + F.lit(12 * 3_600_000_000)
    return newest.select(F.timestamp_micros(micros)).scalar()


def recent_entries(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                   days: int = 15, k: int | None = 10) -> DataFrame:
    """The newest ``k`` Buy rows of the ``days`` before ``as_of``."""
    moment = F.lit(as_of) if as_of is not None else default_as_of(read_daily_bars(spark, data_dir))
    return recent_buys(analysis_from(spark, data_dir), moment, days, k)


def recent_entries_all(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                       days: int = 15) -> DataFrame:
    return recent_entries(spark, data_dir, as_of, days, k=None)


def serve_recent_requests(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Every stored recent-entries request answered in one batch.

    Results are ordered newest first with no upper bound, so a request's rows
    are always a prefix of the global order: the first ``k`` Buy rows overall
    (a top-k of bounded size) filtered by each request's own cutoff.
    """
    reqs = read_report_requests(spark, data_dir).where(F.col("section") == "recent_entries")
    reqs = reqs.select("request_id", cutoff_micros(
        F.col("requested_at"), F.coalesce(F.col("lookback_days"), F.lit(15))).alias("cutoff"))
    buys = analysis_from(spark, data_dir).where(F.col("signal") == "Buy").select(
        "trade_date", "symbol", "close")
    top = buys.orderBy(*recent_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*recent_order())).cast("int"))
    joined = reqs.join(F.broadcast(ranked), date_epoch_micros("trade_date") >= F.col("cutoff"))
    return joined.select("request_id", "rank", "trade_date", "symbol", "close")


def backtest_requests(requests: DataFrame) -> DataFrame:
    """Valid backtest requests with their multipliers (NULL means 10 and 5)."""
    r = requests.where(F.col("section") == "backtest").select(
        "request_id", requested_symbol("symbol").alias("symbol"), "start_date", "end_date",
        F.coalesce(F.col("target_mult"), F.lit(10.0)).alias("tm"),
        F.coalesce(F.col("stop_mult"), F.lit(5.0)).alias("sm"))
    ok = (F.col("start_date").isNull() | F.col("end_date").isNull()
          | (F.col("start_date") <= F.col("end_date")))
    return r.where(F.col("symbol").isNotNull() & ok)


def _answered_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics, dates and signal counts for every stored backtest request. Requests
    with the same symbol, range and multipliers are one range."""
    params = ["symbol", "start_date", "end_date", "tm", "sm"]
    reqs = backtest_requests(read_report_requests(spark, data_dir))
    distinct = reqs.groupBy(*params).agg(F.min("request_id").alias("range_id"))
    ids = reqs.alias("r").join(distinct.alias("d"), same_params(params)).select("r.request_id", "d.range_id")
    return ids.join(range_backtests(analysis_from(spark, data_dir), distinct), "range_id")


def serve_backtest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored backtest request run in one batch."""
    return _answered_backtests(spark, data_dir).select(
        "request_id", "symbol", "total_trades", "win_trades", "loss_trades", "win_rate",
        "avg_win", "avg_loss", "profit_factor", "total_return", "avg_trade_return")


def serve_backtest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole page of every stored backtest request: the dates and signal shares
    of its range, and the display texts of its metrics."""
    share = lambda n: F.col(n) * F.lit(100.0) / F.col("bars")
    holds = F.col("bars") - F.col("buys") - F.col("sells")
    pages = _answered_backtests(spark, data_dir).withColumns({
        "buy_pct": share("buys"), "sell_pct": share("sells"), "hold_pct": holds * F.lit(100.0) / F.col("bars")})
    return report_text(pages, ["request_id", "symbol", "first_date", "last_date", "buy_pct", "sell_pct", "hold_pct"])


def request_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history and backtest requests that give no rows, with the first
    reason that applies.

    Whether a range holds a bar is answered by the first session at or after its
    start. That session is looked up once per symbol and start date, whose number
    the calendar bounds, so a popular symbol never meets all of its requests.
    """
    start = F.coalesce("start_date", F.lit("0001-01-01").cast("date"))
    reqs = read_report_requests(spark, data_dir).where(F.col("section").isin("history", "backtest")).select(
        "request_id", "section", requested_symbol("symbol").alias("symbol"), start.alias("start"),
        "start_date", "end_date", F.coalesce(F.lower("timeframe"), F.lit("daily")).alias("timeframe"))
    bars = read_daily_bars(spark, data_dir).select("symbol", F.col("trade_date").alias("start"), F.lit(1).alias("bar")).distinct()
    asked = reqs.where(F.col("symbol").isNotNull()).select("symbol", "start", F.lit(0).alias("bar")).distinct()
    ahead = Window.partitionBy("symbol").orderBy(F.desc("start"), F.desc("bar")).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("symbol")
    first = bars.unionByName(asked).select(
        "symbol", "start", "bar", F.min(F.when(F.col("bar") == 1, F.col("start"))).over(ahead).alias("next"),
        F.max("bar").over(whole).alias("known")).where("bar = 0").drop("bar")
    reason = (
        F.when(F.coalesce("known", F.lit(0)) == 0, "unknown_symbol")
        .when(F.col("start_date") > F.col("end_date"), "start_after_end")
        .when((F.col("section") == "history") & ~F.col("timeframe").isin(*TIMEFRAMES), "unknown_timeframe")
        .when(F.col("next").isNull() | (F.col("next") > F.col("end_date")), "no_bars_in_range")
    )
    return reqs.join(first, ["symbol", "start"], "left").select(
        "request_id", "section", "symbol", reason.alias("reason")).where("reason is not null")
