"""Many backtests over ranges of the same histories, without a copy of the bars
for each.

Where a trade exits does not depend on the range it is looked at in: it is the first
bar that touches its levels, or the trade is still open when the range ends. So the
search runs once over whole histories, for each symbol's entries and the multipliers
asked of that symbol, targets and stops apart. A range then takes the trades that
open and close inside it.

Of the trades that exit on one bar the latest entry counts. That entry is the same
for every range that holds it, and a range that lacks it holds none of the others.
Only on a range's last bar do open trades compete too, so that bar is settled for
each range by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators import backtest as bt
from barflow.sources.storage import cut_lineage

SETTING = ["symbol", "tm", "sm"]


def _running_bars(rows: DataFrame) -> DataFrame:
    """Each bar's position in its symbol's history and the signals up to it."""
    so_far = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = bt.number_bars(rows.select("symbol", "trade_date", "high", "low", "close", "atr", "signal"))
    return counted.withColumns({
        "next_date": F.lead("trade_date").over(Window.partitionBy("symbol").orderBy("trade_date")),
        "buys": F.count_if(F.col("signal") == "Buy").over(so_far),
        "sells": F.count_if(F.col("signal") == "Sell").over(so_far),
    })


def _last_bar_by(bars: DataFrame, days: DataFrame) -> DataFrame:
    """For each ``symbol, day`` the last bar up to that day, ``at``, and the date of the
    next one. Days meet the bars in one sorted pass per symbol; their number is
    bounded by the calendar, not by the requests."""
    at = F.struct("idx", "trade_date", "next_date", "close", "buys", "sells")
    known = bars.select("symbol", F.col("trade_date").alias("day"), F.lit(0).alias("asked"), at.alias("at"))
    asked = days.distinct().select("symbol", "day", F.lit(1).alias("asked"), F.lit(None).cast(known.schema["at"].dataType).alias("at"))
    w = Window.partitionBy("symbol").orderBy("day", "asked")
    met = known.unionByName(asked).select(
        "symbol", "day", "asked", F.last("at", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("at"),
        F.min("at.trade_date").over(Window.partitionBy("symbol")).alias("listed"),
    )
    return met.where("asked = 1").select("symbol", "day", "at", F.when(F.col("at").isNull(), F.col("listed")).otherwise(F.col("at.next_date")).alias("next_date"))


def _bounds(ranges: DataFrame, bars: DataFrame) -> DataFrame:
    """Each range's first and last bar; ranges without bars are absent."""
    dated = ranges.withColumns({
        "before_day": F.coalesce(F.date_sub("start_date", 1), F.lit("0001-01-01").cast("date")),
        "end_day": F.coalesce("end_date", F.lit("9999-12-31").cast("date")),
    })
    days = dated.select("symbol", F.explode(F.array("before_day", "end_day")).alias("day"))
    found = cut_lineage(_last_bar_by(bars, days))
    before = found.select("symbol", F.col("day").alias("before_day"), F.col("at").alias("before"), F.col("next_date").alias("first_date"))
    last = found.select("symbol", F.col("day").alias("end_day"), F.col("at").alias("last"))
    since = lambda c: F.col(f"last.{c}") - F.coalesce(F.col(f"before.{c}"), F.lit(0))
    return dated.join(before, ["symbol", "before_day"]).join(last, ["symbol", "end_day"]).select(
        "range_id", *SETTING, F.coalesce("before.idx", F.lit(0)).alias("before"), F.col("last.idx").alias("last"), F.col("last.close").alias("last_close"),
        "first_date", F.col("last.trade_date").alias("last_date"), since("idx").alias("bars"), since("buys").alias("buys"), since("sells").alias("sells"),
    ).where("bars > 0")


def _settled_trades(bars: DataFrame, ranges: DataFrame, block_size: int) -> DataFrame:
    """Every entry under every setting asked of its symbol, with its first exit and
    whether it is the latest entry that exits there."""
    base = bars.where((F.col("signal") == "Buy") & (F.col("idx") < F.col("n"))).select(
        "symbol", F.col("idx").alias("entry_idx"), F.col("close").alias("e"), "atr")
    found = bt._search_structures(bars, base, ["symbol"], block_size)
    found = found._replace(within=cut_lineage(found.within), own=cut_lineage(found.own), later=cut_lineage(found.later))

    def exits(mult: str, side: str, level: Column, sign: int, name: str) -> DataFrame:
        probes = base.join(ranges.select("symbol", mult).distinct(), "symbol")
        ids = ["symbol", mult, "entry_idx"]
        return bt._first_reach(probes, found, ["symbol"], ids, side, level * F.lit(sign)).select(*ids, F.col("exit_idx").alias(name))

    target, stop = bt.entry_levels(F.col("e"), F.col("atr"), F.col("tm"), F.col("sm"))
    trades = (
        base.join(ranges.select(*SETTING).distinct(), "symbol")
        .join(exits("tm", "up", target, 1, "t"), ["symbol", "tm", "entry_idx"], "left")
        .join(exits("sm", "dn", stop, -1, "s"), ["symbol", "sm", "entry_idx"], "left")
    )
    win = F.col("t").isNotNull() & (F.col("s").isNull() | (F.col("t") <= F.col("s")))
    settled = trades.select(
        *SETTING, "entry_idx", "e", F.when(win, F.col("t")).otherwise(F.col("s")).alias("exit_idx"),
        F.when(win, 1).when(F.col("s").isNotNull(), -1).otherwise(0).alias("outcome"),
        F.try_divide(F.when(win, target).otherwise(stop) - F.col("e"), F.col("e")).alias("trade_return"),
    )
    # Dealt by setting once, for the window and for the join with the ranges.
    latest = F.max("entry_idx").over(Window.partitionBy(*SETTING, "exit_idx"))
    return settled.repartition(*SETTING).withColumn("counts", F.col("entry_idx") == latest)


def range_backtests(rows: DataFrame, ranges: DataFrame, block_size: int = bt.DEFAULT_BLOCK) -> DataFrame:
    """Backtest metrics, as ``backtest`` gives them from its ledger, for each of
    ``ranges``: ``range_id`` (unique), ``symbol``, ``start_date`` and ``end_date``
    (inclusive, NULL is open), ``tm`` and ``sm``.

    ``rows`` are analysis rows of whole histories. Also returns ``first_date``,
    ``last_date``, ``bars``, ``buys`` and ``sells`` of each range. Ranges without bars
    are absent; those without trades have zeros.
    """
    ranges = cut_lineage(ranges.select("range_id", *SETTING, "start_date", "end_date"))
    bars = cut_lineage(_running_bars(rows.join(ranges.select("symbol").distinct(), "symbol", "left_semi")))
    bounds = cut_lineage(_bounds(ranges, bars))
    inside = _settled_trades(bars, bounds, block_size).join(bounds.select("range_id", *SETTING, "before", "last", "last_close"), SETTING).where(
        (F.col("entry_idx") > F.col("before")) & (F.col("entry_idx") < F.col("last")))

    closed = F.col("exit_idx") < F.col("last")
    counted = lambda outcome: F.coalesce(closed & F.col("counts"), F.lit(False)) & (F.col("outcome") == outcome)
    at_last = F.when(closed, None).otherwise(F.col("entry_idx"))
    touched = F.col("exit_idx") == F.col("last")
    marked = F.try_divide(F.col("last_close") - F.col("e"), F.col("e"))
    sums = inside.groupBy("range_id").agg(
        *[F.count_if(counted(o)).alias(f"{n}_trades") for n, o in (("win", 1), ("loss", -1))],
        *[F.sum(F.when(counted(o), F.col("trade_return"))).alias(f"{n}_sum") for n, o in (("win", 1), ("loss", -1))],
        *[F.count(F.when(counted(o), F.col("trade_return"))).alias(f"{n}_n") for n, o in (("win", 1), ("loss", -1))],
        F.max_by(F.when(touched, F.col("outcome")).otherwise(0), at_last).alias("final"),
        F.max_by(F.when(touched, F.col("trade_return")).otherwise(marked), at_last).alias("final_return"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    ending = lambda o: F.when(F.col("final") == o, F.col("final_return"))
    trades = lambda n, o: zero(F.col(f"{n}_trades")) + F.when(F.col("final") == o, 1).otherwise(0)
    mean = lambda n, o: F.try_divide(zero(F.col(f"{n}_sum")) + zero(ending(o)), zero(F.col(f"{n}_n")) + F.when(ending(o).isNotNull(), 1).otherwise(0))
    kept = ["range_id", "symbol", "first_date", "last_date", "bars", "buys", "sells"]
    every = bounds.join(sums, "range_id", "left").select(
        *kept, trades("win", 1).alias("win_trades"), trades("loss", -1).alias("loss_trades"), mean("win", 1).alias("avg_win"), mean("loss", -1).alias("avg_loss"),
        (zero(F.col("win_sum")) + zero(F.col("loss_sum")) + zero(F.col("final_return"))).cast("double").alias("total_return"),
    ).withColumn("total_trades", F.col("win_trades") + F.col("loss_trades"))
    return bt.finish_metrics(every.withColumn("open_trades", F.col("bars") - F.col("total_trades")), kept)
