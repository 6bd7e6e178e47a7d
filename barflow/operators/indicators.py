"""Per-symbol window indicators: moving averages, returns, ATR, RSI, volume.

All windows are ``ROWS`` frames over one symbol ordered by trade_date, so
weekends and holidays never shorten them. Every window here shares one
partitioning and ordering, so the whole analysis costs one shuffle on
``symbol`` and one sort; the columns are added in dependency layers
(previous close first, then the trailing means) so Spark fuses each layer
into a single Window operator. A symbol's history is bounded by the trading
calendar, so one symbol's rows always fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def by_symbol(keys: list[str] | None = None, order: str = "trade_date") -> WindowSpec:
    """Rows of one series (default: one symbol), ordered by date."""
    return Window.partitionBy(*(keys or ["symbol"])).orderBy(order)


def trailing(n: int, keys: list[str] | None = None) -> WindowSpec:
    """The current row and up to ``n - 1`` previous rows."""
    return by_symbol(keys).rowsBetween(-(n - 1), Window.currentRow)


def previous(c: str, keys: list[str] | None = None) -> Column:
    return F.lag(c).over(by_symbol(keys))


def sma(df: DataFrame, col: str = "close", n: int = 21, name: str | None = None) -> DataFrame:
    """Trailing mean of the non-NULL values of ``col`` over ``n`` rows."""
    return df.withColumn(name or f"sma_{n}", F.avg(col).over(trailing(n)))


def moving_averages(df: DataFrame, fast: int = 21, slow: int = 80) -> DataFrame:
    """``sma_<fast>`` and ``sma_<slow>`` of the close; no warm-up NULLs."""
    return df.withColumns({
        f"sma_{fast}": F.avg("close").over(trailing(fast)),
        f"sma_{slow}": F.avg("close").over(trailing(slow)),
    })


def with_previous_close(df: DataFrame) -> DataFrame:
    return df.withColumn("prev_close", previous("close"))


def daily_return_expr() -> Column:
    """close / previous close - 1; NULL on the first row, for NULL closes and
    after a zero close."""
    return F.try_divide(F.col("close"), F.col("prev_close")) - F.lit(1.0)


def true_range_expr() -> Column:
    """Largest of high - low, |high - prev close|, |low - prev close| over the
    non-NULL terms."""
    return F.greatest(
        F.col("high") - F.col("low"),
        F.abs(F.col("high") - F.col("prev_close")),
        F.abs(F.col("low") - F.col("prev_close")),
    )


def gain_loss_exprs() -> dict[str, Column]:
    change = F.col("close") - F.col("prev_close")
    return {
        "gain": F.when(change > 0, change).otherwise(F.lit(0.0)),
        "loss": F.when(change < 0, -change).otherwise(F.lit(0.0)),
    }


def rsi_expr(avg_gain: str = "avg_gain", avg_loss: str = "avg_loss") -> Column:
    """100 - 100 / (1 + avg_gain / avg_loss); NULL when avg_loss is 0."""
    rs = F.try_divide(F.col(avg_gain), F.col(avg_loss))
    return F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs)


def indicator_columns(
    bars: DataFrame,
    fast: int = 21,
    slow: int = 80,
    atr_n: int = 14,
    rsi_n: int = 14,
    volume_n: int = 10,
) -> DataFrame:
    """Add every indicator the signal needs, in two fused window layers.

    Adds prev_close, daily_return, true_range, gain, loss, sma_<fast>,
    sma_<slow>, atr, avg_gain, avg_loss, rsi and volume_avg_<volume_n>.
    """
    layer1 = with_previous_close(bars)
    layer1 = layer1.withColumns({
        "daily_return": daily_return_expr(),
        "true_range": true_range_expr(),
        **gain_loss_exprs(),
    })
    layer2 = layer1.withColumns({
        f"sma_{fast}": F.avg("close").over(trailing(fast)),
        f"sma_{slow}": F.avg("close").over(trailing(slow)),
        "atr": F.avg("true_range").over(trailing(atr_n)),
        "avg_gain": F.avg("gain").over(trailing(rsi_n)),
        "avg_loss": F.avg("loss").over(trailing(rsi_n)),
        f"volume_avg_{volume_n}": F.avg("volume").over(trailing(volume_n)),
    })
    return layer2.withColumn("rsi", rsi_expr())


def pct_return(bars: DataFrame) -> DataFrame:
    """Report return: change of the forward-filled close from the previous row.

    ``filled_close`` is the latest non-NULL close at or before the row; both it
    and the previous row's value come from running frames of one window layer.
    """
    w = by_symbol()
    filled = F.last("close", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev_filled = F.last("close", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    return bars.withColumn("pct_return", F.try_divide(filled, prev_filled) - F.lit(1.0))
