"""Validation and coverage of canonical bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions import utc_date

PRICES = ["open", "high", "low", "close"]

# Rule names, in the order they are tested; a bar is reported under the first.
RULES = ["missing_price", "non_positive_price", "high_below_low", "outside_range",
         "missing_volume", "negative_volume", "weekend", "future_date"]


def first_broken_rule() -> F.Column:
    o, h, l, c, v = (F.col(x) for x in ["open", "high", "low", "close", "volume"])
    any_null = o.isNull() | h.isNull() | l.isNull() | c.isNull()
    non_pos = (o <= 0) | (h <= 0) | (l <= 0) | (c <= 0)
    outside = (o > h) | (o < l) | (c > h) | (c < l)
    weekend = F.dayofweek("trade_date").isin(1, 7)
    future = F.col("trade_date") > utc_date("fetched_at")
    return (F.when(any_null, F.lit(RULES[0]))
            .when(non_pos, F.lit(RULES[1]))
            .when(h < l, F.lit(RULES[2]))
            .when(outside, F.lit(RULES[3]))
            .when(v.isNull(), F.lit(RULES[4]))
            .when(v < 0, F.lit(RULES[5]))
            .when(weekend, F.lit(RULES[6]))
            .when(future, F.lit(RULES[7])))


def validate(bars: DataFrame) -> DataFrame:
    """Canonical bars with ``rule``: the first rule broken, NULL when clean."""
    return bars.withColumn("rule", first_broken_rule())


def universe_coverage(tickers: DataFrame, bars: DataFrame) -> DataFrame:
    """Tracked symbols and symbols with bars: the tracked flag, bar counts and
    date spans. Both sides are one row per symbol before the join."""
    held = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"))
    universe = tickers.select("symbol", "tracked")
    joined = universe.join(held, "symbol", "full_outer")
    return joined.where(F.col("tracked") | F.col("bars").isNotNull()).select(
        "symbol", "tracked", F.coalesce(F.col("bars"), F.lit(0)).cast("long").alias("bars"),
        "first_date", "last_date")


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Weekdays strictly inside each symbol's history without a bar.

    Only the gap after each bar is expanded (via ``lead``), so the work is
    proportional to the missing days. A gap day is market-wide when no symbol
    has a bar that day; the set of trading days is one row per calendar day.
    """
    weekday = bars.where(~F.dayofweek("trade_date").isin(1, 7)).select("symbol", "trade_date")
    w = Window.partitionBy("symbol").orderBy("trade_date")
    nxt = F.lead("trade_date").over(w)
    gaps = weekday.withColumn("_next", nxt).where(
        F.datediff(F.col("_next"), F.col("trade_date")) > 1)
    days = gaps.select("symbol", F.explode(F.sequence(
        F.date_add("trade_date", 1), F.date_sub("_next", 1))).alias("missing_date"))
    missing = days.where(~F.dayofweek("missing_date").isin(1, 7))
    traded = weekday.select(F.col("trade_date").alias("missing_date")).distinct().withColumn(
        "_traded", F.lit(True))
    return missing.join(traded, "missing_date", "left").select(
        "symbol", "missing_date", F.col("_traded").isNull().alias("market_wide"))
