"""Canonical bars from the landed feed, and audits of the feed itself.

The feed holds many deliveries per (symbol, trade_date): intraday snapshots,
the post-close bar, late backfills and revisions. The current version is the
delivery with the latest ``fetched_at``. Deduplication groups on the full key
(symbol, trade_date), so even a symbol that is polled all day spreads over
many tasks, and the partial aggregate collapses repeated polls map-side before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions import date_epoch_micros, nan_to_null

KEY = ["symbol", "trade_date"]
PRICES = ["open", "high", "low", "close"]
BAR_VALUES = PRICES + ["volume"]


def canonical_bars(feed: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date): the latest delivery, NaN prices as NULL.

    Rows tied on (symbol, trade_date, fetched_at) are identical copies, so
    taking each column from the latest delivery separately gives one
    consistent row; separate aggregates also let Catalyst drop the columns a
    caller does not use, down to the Parquet scan, and keep the aggregate on
    the hash-based path when no text column is needed. The result does not
    depend on row order or partitioning, and merging it again changes nothing.
    """
    latest = [F.max_by(c, "fetched_at").alias(c) for c in BAR_VALUES + ["source"]]
    return feed.groupBy(*KEY).agg(*latest, F.max("fetched_at").alias("fetched_at")).select(
        *KEY,
        *[nan_to_null(F.col(c)).alias(c) for c in PRICES],
        "volume", "fetched_at", "source",
    )


def bar_revisions(feed: DataFrame) -> DataFrame:
    """Sessions delivered with differing values: how many distinct versions
    arrived, how many deliveries, and whether close or volume changed between
    the earliest and the latest delivery (NULL-safe, NaN equal to NaN)."""
    per_version = feed.groupBy(*KEY, *BAR_VALUES).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("fetched_at").alias("lo"),
        F.max("fetched_at").alias("hi"),
        F.min_by(F.struct("close", "volume"), "fetched_at").alias("f"),
        F.max_by(F.struct("close", "volume"), "fetched_at").alias("l"),
    )
    per_key = per_version.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").cast("long").alias("deliveries"),
        F.min("lo").alias("first_fetched_at"),
        F.max("hi").alias("last_fetched_at"),
        F.min_by("f", "lo").alias("first"),
        F.max_by("l", "hi").alias("last"),
    )
    return per_key.where(F.col("versions") > 1).select(
        *KEY, "versions", "deliveries", "first_fetched_at", "last_fetched_at",
        (~F.col("first.close").eqNullSafe(F.col("last.close"))).alias("close_changed"),
        (~F.col("first.volume").eqNullSafe(F.col("last.volume"))).alias("volume_changed"),
    )


def late_bars(feed: DataFrame, threshold_days: float = 3.0, close_hour_utc: int = 21) -> DataFrame:
    """Deliveries that landed more than ``threshold_days`` after their session
    closed (``close_hour_utc`` on trade_date), once per distinct delivery, with
    whether each is the current version of its session. One pass: copies
    collapse map-side, then a window over each session marks the latest."""
    close_micros = date_epoch_micros("trade_date") + F.lit(close_hour_utc * 3_600_000_000)
    lateness = (F.unix_micros("fetched_at") - close_micros) / F.lit(86_400_000_000.0)
    deliveries = feed.groupBy(*KEY, "fetched_at").agg(F.first("source").alias("source"))
    latest = F.max("fetched_at").over(Window.partitionBy(*KEY))
    flagged = deliveries.withColumn("current", F.col("fetched_at") == latest)
    return flagged.withColumn("lateness_days", lateness).where(
        F.col("lateness_days") > F.lit(threshold_days)).select(
        *KEY, "fetched_at", "source", "lateness_days", "current")


def merge_payload_bars(feed: DataFrame, parsed: DataFrame) -> DataFrame:
    """One current bar per (symbol, trade_date) from the landed feed and the
    bars parsed from quote responses: latest delivery wins; on a tie the feed
    wins, then the larger payload_id."""
    feed_side = feed.select(
        *KEY, *BAR_VALUES, F.col("fetched_at").alias("delivered_at"),
        F.lit("feed").alias("origin"), F.lit(1).alias("origin_rank"),
        F.lit(None).cast("long").alias("payload_id"),
    )
    payload_side = parsed.where(F.col("trade_date").isNotNull()).select(
        *KEY, *BAR_VALUES, F.col("requested_at").alias("delivered_at"),
        F.lit("payload").alias("origin"), F.lit(0).alias("origin_rank"), "payload_id",
    )
    candidates = feed_side.unionByName(payload_side)
    latest = F.max_by(
        F.struct(*BAR_VALUES, "delivered_at", "origin"),
        F.struct("delivered_at", "origin_rank", "payload_id"),
    )
    return candidates.groupBy(*KEY).agg(latest.alias("b")).select(
        *KEY,
        *[nan_to_null(F.col(f"b.{c}")).alias(c) for c in PRICES],
        F.col("b.volume").alias("volume"),
        F.col("b.delivered_at").alias("delivered_at"),
        F.col("b.origin").alias("origin"),
    )


def in_universe(df: DataFrame, universe) -> DataFrame:
    """Rows whose symbol is in the universe: a list of symbols (an ``IN``
    filter that reaches the scan) or a DataFrame with a ``symbol`` column (a
    left-semi join, so the universe may be any size)."""
    if isinstance(universe, DataFrame):
        return df.join(universe.select("symbol"), "symbol", "left_semi")
    return df.where(F.col("symbol").isin(list(universe)))


def combine(*frames: DataFrame) -> DataFrame:
    """Union per-source frames by column name, keeping duplicates; a column
    missing from a frame is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
