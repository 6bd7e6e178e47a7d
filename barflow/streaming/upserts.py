"""Streaming upserts without streaming state.

Each micro-batch of deliveries is reduced to one row per session (symbol,
trade_date), the latest by ``fetched_at``, and written as one folder per batch
id, overwritten on replay, so a restart after a failure repeats nothing and
loses nothing. The current table is the latest delivery per session over all
folders, whatever order they arrived in; nothing is kept in memory between
batches.

After each bar batch the analysis rows it affects are recomputed from the whole
history of its symbols: a bar moves its own row and the ``REACH`` rows after it.
Buy alerts are raised or retracted from those rows. A batch therefore costs a
read of the bars of its symbols, which many files per batch share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions import nan_to_null
from barflow.operators.signals import ANALYSIS_COLUMNS, analyze
from barflow.sources import payloads as pl
from barflow.sources.storage import spread
from barflow.sources.tables import DAILY_BARS_SCHEMA, QUOTE_PAYLOADS_SCHEMA

KEY = ["symbol", "trade_date"]

# Later rows that a bar takes part in: 79 through the 80-bar average, and one
# more whose setup return looks at the signal before it.
REACH = 80
BAR_VALUES = ["open", "high", "low", "close", "volume"]
ALERT_COLUMNS = ["symbol", "trade_date", "close", "atr", "target", "stop_loss"]


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def _read_changes(spark: SparkSession, root: str, schema: str, *keys: str) -> DataFrame:
    """The change folders under ``root``, dealt by ``keys`` (default: by session)."""
    return spread(spark.read.schema(schema + ", batch LONG").parquet(root), *(keys or KEY))


BAR_CHANGE_SCHEMA = ("symbol STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, "
                     "close DOUBLE, volume BIGINT, fetched_at TIMESTAMP, source STRING")


def current_bars(spark: SparkSession, changes_root: str) -> DataFrame:
    """The canonical bar table: the latest delivery per session."""
    return _latest_bars(_read_changes(spark, changes_root, BAR_CHANGE_SCHEMA)).drop("batch")


def _latest_bars(changes: DataFrame) -> DataFrame:
    """The latest delivery per session, with the last ``batch`` that held one."""
    latest = F.max_by(F.struct(*BAR_VALUES, "fetched_at", "source"), "fetched_at")
    return changes.groupBy(*KEY).agg(latest.alias("b"), F.max("batch").alias("batch")).select(
        *KEY, *[nan_to_null(F.col(f"b.{c}")).alias(c) for c in ["open", "high", "low", "close"]],
        "b.volume", "b.fetched_at", "b.source", "batch")


ANALYSIS_CHANGE_SCHEMA = (
    "symbol STRING, trade_date DATE, low DOUBLE, high DOUBLE, open DOUBLE, close DOUBLE, "
    "sma_21 DOUBLE, sma_80 DOUBLE, signal STRING, daily_return DOUBLE, atr DOUBLE, rsi DOUBLE, "
    "target DOUBLE, stop_loss DOUBLE, setup_return DOUBLE")


def current_analysis(spark: SparkSession, changes_root: str) -> DataFrame:
    """The analysis table: the row of the latest batch per session."""
    ch = _read_changes(spark, changes_root, ANALYSIS_CHANGE_SCHEMA)
    cols = [c for c in ANALYSIS_COLUMNS if c not in KEY]
    return ch.groupBy(*KEY).agg(F.max_by(F.struct(*cols), "batch").alias("r")).select(
        *KEY, *[F.col(f"r.{c}").alias(c) for c in cols]).select(*ANALYSIS_COLUMNS)


ALERT_CHANGE_SCHEMA = ("symbol STRING, trade_date DATE, active BOOLEAN, close DOUBLE, atr DOUBLE, "
                       "target DOUBLE, stop_loss DOUBLE")


def current_alerts(spark: SparkSession, changes_root: str) -> DataFrame:
    """Sessions currently classified Buy: raised alerts minus retracted ones."""
    ch = _read_changes(spark, changes_root, ALERT_CHANGE_SCHEMA)
    latest = ch.groupBy(*KEY).agg(F.max_by(
        F.struct("active", "close", "atr", "target", "stop_loss"), "batch").alias("a"))
    return latest.where(F.col("a.active")).select(
        *KEY, "a.close", "a.atr", "a.target", "a.stop_loss")


def bar_feed_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                    files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(DAILY_BARS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{source_dir}/{glob}"))


def latest_per_session(feed: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*BAR_VALUES, "fetched_at", "source"), "fetched_at")
    return feed.groupBy(*KEY).agg(latest.alias("b")).select(
        *KEY, *[F.col(f"b.{c}").alias(c) for c in BAR_VALUES], "b.fetched_at", "b.source")


def run_bar_stream(spark: SparkSession, source_dir: str, root: str, glob: str = "*.parquet",
                   files_per_batch: int = 1, with_analysis: bool = True) -> None:
    """Process every landed file that matches ``glob`` under ``source_dir``, or
    lies in a folder that does, and stop.

    ``root`` holds the checkpoint and the change folders of the bar table
    (``bars``), and with ``with_analysis`` of the analysis table
    (``analysis``) and the Buy alerts (``alerts``).
    """
    bars_root, analysis_root, alerts_root = f"{root}/bars", f"{root}/analysis", f"{root}/alerts"

    def apply(feed: DataFrame, batch_id: int) -> None:
        latest_per_session(spread(feed, *KEY)).write.mode("overwrite").parquet(_batch_dir(bars_root, batch_id))
        if not with_analysis:
            return
        session = feed.sparkSession
        # Dealt by symbol once, for the latest deliveries and for the windows; the
        # symbols themselves are no more than the markets list, so they are broadcast.
        changes = _read_changes(session, bars_root, BAR_CHANGE_SCHEMA, "symbol")
        touched = session.read.parquet(_batch_dir(bars_root, batch_id)).select("symbol").distinct()
        bars = _latest_bars(changes.join(F.broadcast(touched), "symbol", "left_semi"))
        reach = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-REACH, 0)
        rows = analyze(bars, keep_all=True).withColumn("last_batch", F.max("batch").over(reach)).where(
            F.col("last_batch") == batch_id).select(*ANALYSIS_COLUMNS)
        rows.write.mode("overwrite").parquet(_batch_dir(analysis_root, batch_id))
        fresh = session.read.parquet(_batch_dir(analysis_root, batch_id))
        fresh.select(*KEY, (F.col("signal") == "Buy").alias("active"), "close", "atr",
                     "target", "stop_loss").write.mode("overwrite").parquet(
            _batch_dir(alerts_root, batch_id))

    query = (bar_feed_stream(spark, source_dir, glob, files_per_batch)
             .writeStream
             .option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(apply)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def run_payload_stream(spark: SparkSession, source_dir: str, root: str,
                       glob: str = "*.parquet", files_per_batch: int = 1) -> None:
    """Ingest landed quote responses continuously and stop when caught up.

    Failed attempts go to a quarantine through Spark's exactly-once file sink;
    each batch writes the entry of its latest good response per session.
    """
    source = (spark.readStream.schema(QUOTE_PAYLOADS_SCHEMA)
                .option("maxFilesPerTrigger", files_per_batch)
              .parquet(f"{source_dir}/{glob}"))
    failures = (pl.payload_failures(source).writeStream.format("parquet")
                .option("checkpointLocation", f"{root}/checkpoint_quarantine")
                .option("path", f"{root}/quarantine")
                .trigger(availableNow=True).start())
    typed = pl.typed_entries(pl.series_entries(pl.classify_payloads(source))).where(
        F.col("trade_date").isNotNull())

    def apply(entries: DataFrame, batch_id: int) -> None:
        order = F.struct("requested_at", "payload_id")
        latest = entries.groupBy(*KEY).agg(
            F.max_by(F.struct("open", "high", "low", "close", "volume"), order).alias("b"), F.max(order).alias("o"))
        latest.select(*KEY, "b.*", "o.*").write.mode("overwrite").parquet(_batch_dir(f"{root}/bars", batch_id))

    bars = (typed.writeStream
            .option("checkpointLocation", f"{root}/checkpoint_bars")
            .foreachBatch(apply).trigger(availableNow=True).start())
    failures.awaitTermination()
    bars.awaitTermination()


PAYLOAD_BAR_CHANGE_SCHEMA = ("symbol STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, "
                             "close DOUBLE, volume BIGINT, requested_at TIMESTAMP, payload_id BIGINT")


def current_payload_bars(spark: SparkSession, root: str) -> DataFrame:
    ch = _read_changes(spark, f"{root}/bars", PAYLOAD_BAR_CHANGE_SCHEMA)
    latest = F.max_by(F.struct("open", "high", "low", "close", "volume"),
                      F.struct("requested_at", "payload_id"))
    return ch.groupBy(*KEY).agg(latest.alias("b")).select(*KEY, "b.*")


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine")
