"""Runs of equal signal (gaps and islands) and signal statistics.

A run starts on a series' first row and wherever the signal differs from the
previous row; its number is the running count of starts. Everything is one
window layer per step over the same (series, trade_date) ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def signal_blocks(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add signal_change, block_num, buy_price and sell_price.

    buy_price is the close of the first row with a non-NULL close in a Buy
    run, repeated on the run; sell_price the last such close in a Sell run.
    """
    keys = keys or ["symbol"]
    w = Window.partitionBy(*keys).orderBy("trade_date")
    change = ~F.col("signal").eqNullSafe(F.lag("signal").over(w))
    flagged = rows.withColumn("signal_change", F.coalesce(change, F.lit(True)))
    numbered = flagged.withColumn(
        "block_num",
        F.sum(F.col("signal_change").cast("long")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    run = Window.partitionBy(*keys, "block_num").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    buy = F.first(F.when(F.col("signal") == "Buy", F.col("close")), ignorenulls=True).over(run)
    sell = F.last(F.when(F.col("signal") == "Sell", F.col("close")), ignorenulls=True).over(run)
    return numbered.withColumns({"buy_price": buy, "sell_price": sell})


def signal_share(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Percentage of each signal among a series' rows."""
    keys = keys or ["symbol"]
    counts = rows.groupBy(*keys, "signal").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*keys))
    return counts.select(*keys, "signal", (F.col("n") * F.lit(100.0) / total).alias("share_pct"))


def signal_transitions(rows: DataFrame) -> DataFrame:
    """How often each signal follows each signal on the next bar of a symbol."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    pairs = rows.select(F.lag("signal").over(w).alias("from_signal"),
                        F.col("signal").alias("to_signal"),
                        F.lag(F.lit(1)).over(w).alias("_has_prev"))
    return pairs.where(F.col("_has_prev").isNotNull()).groupBy("from_signal", "to_signal").agg(
        F.count(F.lit(1)).alias("transitions"))


def signal_run_lengths(rows: DataFrame) -> DataFrame:
    """Distribution of run lengths per signal across all symbols."""
    blocks = signal_blocks(rows.select("symbol", "trade_date", "signal", "close"))
    runs = blocks.groupBy("symbol", "block_num").agg(
        F.first("signal").alias("signal"), F.count(F.lit(1)).alias("run_length"))
    return runs.groupBy("signal", "run_length").agg(F.count(F.lit(1)).alias("runs"))
