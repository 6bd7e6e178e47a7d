"""Buy/Sell/Hold classification, ATR price levels and the setup return.

Signals are states, not crossovers: every bar is classified. A comparison
with a NULL side does not hold, so a bar with missing inputs falls through to
Sell or Hold and the signal is never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions import fixed4
from barflow.operators.indicators import indicator_columns, previous

ANALYSIS_COLUMNS = [
    "symbol", "trade_date", "low", "high", "open", "close", "sma_21", "sma_80", "signal",
    "daily_return", "atr", "rsi", "target", "stop_loss", "setup_return",
]


def rising_numeric() -> Column:
    return F.col("close") > F.col("prev_close")


def rising_as_text() -> Column:
    """close > previous close compared as four-decimal text, code point by code
    point, the way prices stored as text compare (``'100.5000' < '99.5000'``)."""
    return fixed4("close") > fixed4("prev_close")


def signal_expr(
    fast: int = 21, slow: int = 80, volume_n: int = 10, rsi_max: float = 70.0,
    text_compare: bool = False,
) -> Column:
    f, s = F.col(f"sma_{fast}"), F.col(f"sma_{slow}")
    buy = (
        (f > s)
        & (F.col("close") > f)
        & (F.col("volume") > F.col(f"volume_avg_{volume_n}"))
        & (rising_as_text() if text_compare else rising_numeric())
        & (F.col("rsi") < F.lit(rsi_max))
    )
    return F.when(buy, F.lit("Buy")).when(f < s, F.lit("Sell")).otherwise(F.lit("Hold"))


def atr_level_exprs(target_mult: float = 2.0, stop_mult: float = 1.5) -> dict[str, Column]:
    """Stored price levels on every bar: close +/- a multiple of the ATR."""
    return {
        "target": F.col("close") + F.lit(float(target_mult)) * F.col("atr"),
        "stop_loss": F.col("close") - F.lit(float(stop_mult)) * F.col("atr"),
    }


def setup_return_expr() -> Column:
    """One-day return on a Sell bar directly after a Buy bar; NULL elsewhere."""
    after_buy = (F.col("signal") == "Sell") & (previous("signal") == "Buy")
    return F.when(after_buy, F.try_divide(F.col("close"), F.col("prev_close")) - F.lit(1.0))


def classify(
    bars: DataFrame,
    fast: int = 21,
    slow: int = 80,
    atr_n: int = 14,
    rsi_n: int = 14,
    volume_n: int = 10,
    rsi_max: float = 70.0,
    text_compare: bool = False,
) -> DataFrame:
    """Indicators plus ``signal`` for every bar."""
    ind = indicator_columns(bars, fast, slow, atr_n, rsi_n, volume_n)
    return ind.withColumn("signal", signal_expr(fast, slow, volume_n, rsi_max, text_compare))


def analyze(
    bars: DataFrame,
    fast: int = 21,
    slow: int = 80,
    atr_n: int = 14,
    rsi_n: int = 14,
    volume_n: int = 10,
    rsi_max: float = 70.0,
    target: float = 2.0,
    stop: float = 1.5,
    text_compare: bool = False,
    keep_all: bool = False,
) -> DataFrame:
    """The analysis table: one row per bar with moving averages, daily return,
    ATR, RSI, signal, ATR price levels and setup return.

    Every indicator sees the symbol's whole history; a symbol's rows depend
    only on its own earlier rows. ``keep_all`` keeps the helper columns
    (prev_close, true_range, gains, volume mean) for callers that need them.
    """
    classified = classify(bars, fast, slow, atr_n, rsi_n, volume_n, rsi_max, text_compare)
    out = classified.withColumns(atr_level_exprs(target, stop)).withColumn(
        "setup_return", setup_return_expr()
    )
    if keep_all:
        return out
    cols = [c for c in ANALYSIS_COLUMNS]
    cols[6], cols[7] = f"sma_{fast}", f"sma_{slow}"
    return out.select(*cols)
