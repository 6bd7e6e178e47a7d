"""Multiplier grid search: per symbol, the target and stop ATR multipliers on
the report's slider grid (target 1.0-10.0, stop 0.5-5.0, steps of 0.1) with the
highest ledger-basis total return.

Running 4,186 separate backtests would repeat the first-touch search for every
pair, and a row per entry and pair would outgrow any disk. Instead each symbol's
bars, which its windows have already brought together, are searched where they
are: an entry meets each of the 91 target and 46 stop levels once, and only the
best setting leaves the task (see ``operators.multipliers``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import backtest as bt
from barflow.operators.multipliers import backtest_settings
from barflow.plans.analysis import analysis_from


def slider_grid(lo_tenths: int, hi_tenths: int) -> Column:
    """Decimal multipliers from lo/10 to hi/10 in steps of 0.1, as an array."""
    return F.transform(F.sequence(F.lit(lo_tenths), F.lit(hi_tenths)),
                       lambda k: k / F.lit(10.0))


def grid_values(spark: SparkSession, target_grid: Column | None, stop_grid: Column | None) -> tuple[np.ndarray, np.ndarray]:
    """The multipliers of two constant arrays (default: the report's slider grids)."""
    target_grid = target_grid if target_grid is not None else slider_grid(10, 100)
    stop_grid = stop_grid if stop_grid is not None else slider_grid(5, 50)
    found = spark.range(1).select(target_grid.alias("t"), stop_grid.alias("s")).first()
    return np.array(found.t), np.array(found.s)


def entry_bars(rows: DataFrame) -> DataFrame:
    """Numbered bars with the columns that the search reads."""
    return bt.number_bars(rows).select(
        "symbol", "idx", F.year("trade_date").alias("year"), "high", "low", "close", "atr",
        (F.col("signal").eqNullSafe("Buy") & (F.col("idx") < F.col("n"))).alias("is_entry"))


def grid_search(rows: DataFrame, target_grid: Column | None = None,
                stop_grid: Column | None = None) -> DataFrame:
    """Best (target, stop) multipliers per symbol over two grids given as
    arrays in increasing order (default: the report's slider grids). Ties go
    to the smaller target multiplier, then the smaller stop multiplier; a
    symbol without trades gets the first of each grid."""
    targets, stops = grid_values(rows.sparkSession, target_grid, stop_grid)

    def best(bars: pa.Table) -> pa.Table:
        found = backtest_settings(bars.sort_by("idx"), targets, stops, np.array([len(bars) - 1]))
        # Sums of the same trades can differ in their last bits, so totals are
        # compared rounded. The first of equal ones has the smallest multipliers.
        at = np.argmax(np.round(found.total_return, 10))
        total, trades, wins = (float(x.flat[at]) for x in found)
        t, s = divmod(int(at), len(stops))
        return pa.table({
            "symbol": bars["symbol"][:1], "best_target_mult": targets[t : t + 1], "best_stop_mult": stops[s : s + 1],
            "total_return": [total], "win_rate": [wins / trades * 100.0 if trades else 0.0]})

    return entry_bars(rows).groupBy("symbol").applyInArrow(
        best, "symbol string, best_target_mult double, best_stop_mult double, total_return double, win_rate double")


def multiplier_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_search(analysis_from(spark, data_dir))
