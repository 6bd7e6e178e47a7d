"""Data-quality jobs over the landed feed and the canonical bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import canonical as cn
from barflow.operators import quality as q
from barflow.operators.backtest import in_range
from barflow.operators.blocks import signal_blocks as add_blocks, signal_run_lengths as run_lengths
from barflow.operators.blocks import signal_share as share, signal_transitions as transitions
from barflow.plans.analysis import analysis_from, canonical_from
from barflow.sources.storage import (
    cut_lineage,
    file_fingerprint,
    fingerprint,
    has_version,
    publish,
    read_published,
    shared_dir,
)
from barflow.sources.tables import read_daily_bars, read_tickers, table_path


def merge_bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical bar table, published in the shared folder. Merging the same
    feed again finds the version for that input complete and writes nothing."""
    root = f"{shared_dir(spark)}/barflow/canonical_bars/{fingerprint(data_dir)}"
    tag = file_fingerprint(spark, table_path(data_dir, "daily_bars"))
    return spark.read.parquet(publish(canonical_from(spark, data_dir), root, tag))


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical bars breaking a price rule, stored apart from the clean bars
    (both tables are published); returns the quarantined rows."""
    root = f"{shared_dir(spark)}/barflow/validated_bars/{fingerprint(data_dir)}"
    tag = file_fingerprint(spark, table_path(data_dir, "daily_bars"))
    if not (has_version(spark, f"{root}/quarantine", tag) and has_version(spark, f"{root}/clean", tag)):
        # Validated once into a stage table; both published tables read from it.
        checked = cut_lineage(q.validate(canonical_from(spark, data_dir)))
        publish(checked.where(F.col("rule").isNotNull()).select("symbol", "trade_date", "rule"),
                f"{root}/quarantine", tag)
        publish(checked.where(F.col("rule").isNull()).drop("rule"), f"{root}/clean", tag)
    return read_published(spark, f"{root}/quarantine")


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cn.bar_revisions(read_daily_bars(spark, data_dir))


def late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return cn.late_bars(read_daily_bars(spark, data_dir))


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.universe_coverage(read_tickers(spark, data_dir), canonical_from(spark, data_dir))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.bar_gaps(canonical_from(spark, data_dir))


def signal_blocks(spark: SparkSession, data_dir: str, symbol: str | None = None, start=None,
                  end=None) -> DataFrame:
    """Runs of equal signal among the rows in range; indicators come from
    whole histories."""
    out = add_blocks(in_range(analysis_from(spark, data_dir), start, end, symbol))
    return out.select("symbol", "trade_date", "signal", "signal_change", "block_num",
                      "buy_price", "sell_price")


def signal_share(spark: SparkSession, data_dir: str, symbol: str | None = None, start=None,
                 end=None) -> DataFrame:
    """Percentage of each signal among a symbol's rows in range."""
    return share(in_range(analysis_from(spark, data_dir), start, end, symbol))


def signal_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions(analysis_from(spark, data_dir))


def signal_run_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_lengths(analysis_from(spark, data_dir))
