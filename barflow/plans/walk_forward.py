"""Whether tuned multipliers hold up: chosen on all past years, tested on the next.

A training range grows by a year at a time, but no backtest is repeated for it. Each
entry meets each level once. Results that close before a range's last bar are the
same in every later range, so they are carried on as running totals. Only the last
bar of each year is settled anew, where open trades are marked at the close. All of
this happens where a symbol's bars lie, and only the chosen settings leave the task.
The test years go through the batch of range backtests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.multipliers import backtest_settings
from barflow.operators.range_backtests import range_backtests
from barflow.plans.analysis import analysis_from
from barflow.plans.grid import entry_bars, grid_values
from barflow.sources.storage import cut_lineage

TIE = 1e-9


def best_settings(rows: DataFrame, target_grid: Column | None = None, stop_grid: Column | None = None) -> DataFrame:
    """``symbol, year, target_mult, stop_mult, train_return`` for each year of a
    symbol that has an earlier one: the setting with the largest total return over all
    years before. Totals within ``TIE`` of the largest tie; the smallest target
    multiplier wins, then the smallest stop multiplier."""
    targets, stops = grid_values(rows.sparkSession, target_grid, stop_grid)

    def best(bars: pa.Table) -> pa.Table:
        bars = bars.sort_by("idx")
        years = bars["year"].to_numpy()
        ends = np.flatnonzero(np.diff(years))
        totals = backtest_settings(bars, targets, stops, ends).total_return.reshape(len(ends), len(targets) * len(stops))
        at = np.argmax(totals >= totals.max(1, keepdims=True) - TIE, axis=1)
        return pa.table({
            "symbol": bars["symbol"][: len(ends)], "year": years[ends + 1], "target_mult": targets[at // len(stops)],
            "stop_mult": stops[at % len(stops)], "train_return": totals[np.arange(len(ends)), at]})

    return entry_bars(rows).groupBy("symbol").applyInArrow(
        best, "symbol string, year int, target_mult double, stop_mult double, train_return double")


def walk_forward(rows: DataFrame, target_grid: Column | None = None, stop_grid: Column | None = None) -> DataFrame:
    """``best_settings`` with what each gives in the year after its training range,
    beside the default multipliers. ``rows`` are analysis rows of whole histories."""
    best = cut_lineage(best_settings(rows, target_grid, stop_grid))
    settings = F.array(
        F.struct(F.lit("tuned").alias("kind"), F.col("target_mult").alias("tm"), F.col("stop_mult").alias("sm")),
        F.struct(F.lit("default").alias("kind"), F.lit(10.0).alias("tm"), F.lit(5.0).alias("sm")))
    ranges = best.select("symbol", "year", F.inline(settings)).select(
        F.concat_ws("/", "kind", "year", "symbol").alias("range_id"), "symbol", "tm", "sm",
        F.make_date("year", F.lit(1), F.lit(1)).alias("start_date"), F.make_date("year", F.lit(12), F.lit(31)).alias("end_date"))
    tested = range_backtests(rows, ranges).groupBy("symbol", F.year("last_date").alias("year")).agg(*[
        F.max(F.when(F.col("range_id").startswith(kind), F.col(c))).alias(name) for kind, c, name in (
            ("tuned", "total_trades", "test_trades"), ("tuned", "win_rate", "test_win_rate"),
            ("tuned", "total_return", "test_return"), ("default", "total_return", "default_return"))])
    return best.join(tested, ["symbol", "year"])


def walk_forward_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The walk-forward test of every symbol on the report's slider grid."""
    return walk_forward(analysis_from(spark, data_dir))
