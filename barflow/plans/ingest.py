"""Ingest jobs: quote responses to typed bars, quarantines and fetch audits.

Bodies are decoded on the executors (see ``barflow.sources.payloads``). The
bar table and the quarantines are published as separate tables in the shared
folder; the bar table is replaced only when at least one bar results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions import relative_differs
from barflow.operators.canonical import merge_payload_bars as merge_sources
from barflow.plans.analysis import canonical_from
from barflow.sources import payloads as pl
from barflow.sources.storage import (
    file_fingerprint,
    fingerprint,
    has_version,
    publish,
    publish_unless_empty,
    read_published,
    shared_dir,
)
from barflow.sources.tables import (
    BARS_SCHEMA,
    read_daily_bars,
    read_quote_payloads,
    read_tickers,
    table_path,
)


def _work_root(spark: SparkSession, job: str, data_dir: str) -> str:
    return f"{shared_dir(spark)}/barflow/{job}/{fingerprint(data_dir)}"


def parse_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.parse_daily_series(read_quote_payloads(spark, data_dir))


def write_bars(bars: DataFrame, root: str, tag: str) -> bool:
    """Publish the bar table unless ingest produced no bar at all, in which
    case the stored table is left as it was. Returns whether it was written.
    Bars are computed and written once."""
    return publish_unless_empty(bars, root, tag)


def ingest_payloads(spark: SparkSession, data_dir: str,
                    symbols: list[str] | None = None) -> DataFrame:
    """Typed bar table from the landed responses, of all symbols or of those
    given. Failed attempts go to their own quarantine table; the bar table is
    published only when it has rows."""
    source = table_path(data_dir, "quote_payloads")
    tag = file_fingerprint(spark, source)
    payloads = read_quote_payloads(spark, data_dir)
    root = _work_root(spark, "ingest", data_dir)
    if symbols is not None:
        wanted = sorted({s.strip().upper() for s in symbols})
        payloads = payloads.where(pl.requested_symbol("symbol").isin(wanted))
        root, tag = f"{root}/{fingerprint(*wanted)}", fingerprint(tag, *wanted)
    if has_version(spark, f"{root}/bars", tag):
        return read_published(spark, f"{root}/bars", BARS_SCHEMA)
    publish(pl.payload_failures(payloads), f"{root}/failures", tag)
    bars = pl.ingest_payloads(payloads)
    if not write_bars(bars, f"{root}/bars", tag):
        return bars
    return read_published(spark, f"{root}/bars", BARS_SCHEMA)


def payload_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of fetch attempts that yield no bars, stored apart from bars."""
    source = table_path(data_dir, "quote_payloads")
    root = f"{_work_root(spark, 'ingest', data_dir)}/failures"
    publish(pl.payload_failures(read_quote_payloads(spark, data_dir)), root,
            file_fingerprint(spark, source))
    return read_published(spark, root)


def quote_value_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable values inside good responses, stored apart from the bar table."""
    source = table_path(data_dir, "quote_payloads")
    root = f"{_work_root(spark, 'ingest', data_dir)}/value_errors"
    publish(pl.quote_value_errors(read_quote_payloads(spark, data_dir)), root,
            file_fingerprint(spark, source))
    return read_published(spark, root)


def latest_payload_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.latest_payload_per_symbol(read_quote_payloads(spark, data_dir))


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.fetch_outcomes(read_quote_payloads(spark, data_dir))


def merge_payload_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars from responses and from the landed feed, one current row per session."""
    parsed = pl.typed_entries(pl.series_entries(pl.classify_payloads(
        read_quote_payloads(spark, data_dir))))
    return merge_sources(read_daily_bars(spark, data_dir), parsed)


def payload_bar_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions present in both the ingested responses and the canonical feed
    whose close or volume disagree."""
    payload_side = pl.ingest_payloads(read_quote_payloads(spark, data_dir)).select(
        "symbol", "trade_date", F.col("close").alias("payload_close"),
        F.col("volume").alias("payload_volume"))
    feed_side = canonical_from(spark, data_dir).select(
        "symbol", "trade_date", F.col("close").alias("feed_close"),
        F.col("volume").alias("feed_volume"))
    both = payload_side.join(feed_side, ["symbol", "trade_date"], "inner")
    volume_differs = ~F.col("payload_volume").eqNullSafe(F.col("feed_volume"))
    return both.where(relative_differs("payload_close", "feed_close") | volume_differs).select(
        "symbol", "trade_date", "payload_close", "feed_close", "payload_volume", "feed_volume")


#: A compact response covers this many sessions.
COMPACT_SESSIONS = 100


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the next ingest should ask for each tracked symbol: its full history,
    a compact response or nothing, by the sessions missing since its last bar.

    The calendar bounds the number of sessions, so they are broadcast.
    """
    held = ingest_payloads(spark, data_dir).groupBy("symbol").agg(F.max("trade_date").alias("last_date"))
    sessions = read_daily_bars(spark, data_dir).where(F.weekday("trade_date") < 5).select(
        F.col("trade_date").alias("session")).distinct()
    missing = (
        F.when(F.col("last_date").isNull(), F.col("session") >= F.col("listed_on"))
        .otherwise(F.col("session") > F.col("last_date"))
        & (F.col("delisted_on").isNull() | (F.col("session") <= F.col("delisted_on"))))
    tracked = read_tickers(spark, data_dir).where("tracked").select("symbol", "listed_on", "delisted_on")
    behind = tracked.join(held, "symbol", "left").join(F.broadcast(sessions), missing, "left").groupBy(
        "symbol", "last_date").agg(F.count("session").alias("sessions_behind"))
    size = (
        F.when(F.col("sessions_behind") == 0, "none")
        .when(F.col("last_date").isNotNull() & (F.col("sessions_behind") <= COMPACT_SESSIONS), "compact")
        .otherwise("full"))
    return behind.withColumn("output_size", size)
