"""The backtest under other moving-average widths and RSI limits.

All averages come from one window layer. A bar carries one bit per setting under
which it is a Buy, so the exit search runs once, over the bars that are an entry
under any setting: where a trade exits depends on its own levels alone.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import backtest as bt
from barflow.operators.indicators import indicator_columns, trailing
from barflow.plans.analysis import canonical_from
from barflow.sources.storage import cut_lineage

FAST_WIDTHS, SLOW_WIDTHS, RSI_LIMITS = (10, 21, 50), (80, 200), (60, 70, 80)


def above(a: Column | str, b: Column | str) -> Column:
    """a > b by more than rounding; false when either is NULL."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return F.coalesce(a - b > F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def compare_settings(bars: DataFrame, fast: tuple[int, ...] = FAST_WIDTHS, slow: tuple[int, ...] = SLOW_WIDTHS,
                     limits: tuple[int, ...] = RSI_LIMITS, tm: float = 10.0, sm: float = 5.0) -> DataFrame:
    """One row per setting, over all symbols and whole histories: ``fast, slow,
    rsi_limit``, the Buy and Sell rows and the pooled backtest metrics. At most 62
    settings. A setting without trades has zeros."""
    settings = list(product(fast, slow, limits))
    ind = indicator_columns(bars, fast[0], slow[0]).withColumns(
        {f"sma_{n}": F.avg("close").over(trailing(n)) for n in dict.fromkeys([*fast[1:], *slow[1:]])})
    sma = lambda n: F.col(f"sma_{n}")
    common = above("volume", "volume_avg_10") & above("close", "prev_close")
    buy = lambda f, s, limit: common & above(sma(f), sma(s)) & above("close", sma(f)) & above(F.lit(float(limit)), "rsi")
    bits = lambda flags: sum((F.when(flag, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, flag in enumerate(flags)), F.lit(0).cast("long"))
    rows = ind.select(
        "symbol", "trade_date", "high", "low", "close", "atr", bits([buy(*x) for x in settings]).alias("buys"),
        bits([above(sma(s), sma(f)) for f, s, _ in settings]).alias("falls"))
    numbered = cut_lineage(bt.number_bars(rows.withColumn("signal", F.when(F.col("buys") != 0, "Buy").otherwise("Hold"))))

    has = lambda c, i: F.shiftright(c, i).bitwiseAND(F.lit(1)) == 1
    counted = numbered.agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(*[F.struct(
            F.lit(i).alias("setting"), *[F.lit(v).alias(n) for n, v in zip(("fast", "slow", "rsi_limit"), x, strict=True)],
            F.count_if(has("buys", i)).alias("buy_rows"), F.count_if(has("falls", i)).alias("sell_rows"),
        ) for i, x in enumerate(settings)]).alias("all"))
    counted = counted.select("rows", F.inline("all"))

    entries = bt.entries(numbered, tm, sm)
    trades = bt.trades(numbered, entries).join(entries.select("symbol", F.col("idx").alias("entry_idx"), "buys"), ["symbol", "entry_idx"])
    each = trades.withColumn("setting", F.explode(F.filter(F.sequence(F.lit(0), F.lit(len(settings) - 1)), lambda i: F.call_function(
        "getbit", F.col("buys"), i) == 1)))
    # Of a setting's trades that exit on one bar, the latest entry counts.
    ledger = each.groupBy("symbol", "setting", "exit_date").agg(
        F.max_by("outcome", "entry_idx").alias("outcome"), F.max_by("trade_return", "entry_idx").alias("trade_return"))
    sums = ledger.groupBy("setting").agg(*bt.metric_aggs()).drop("open_trades")
    zero = {c: F.coalesce(c, F.lit(0)) for c in ("total_trades", "win_trades", "loss_trades", "total_return")}
    every = counted.join(sums, "setting", "left").withColumns(zero).withColumn("open_trades", F.col("rows") - F.col("total_trades"))
    return bt.finish_metrics(every, ["fast", "slow", "rsi_limit", "buy_rows", "sell_rows"])


def signal_setting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the backtest hangs on the default widths and RSI limit."""
    return compare_settings(canonical_from(spark, data_dir))
