"""An analysis table that is brought up to date where bars have changed, and only
there.

The table is stored in buckets of whole symbols. A refresh compares the bars of the
feed with those stored, computes the analysis of the buckets that hold a changed
symbol and writes these. A manifest names the folder of every bucket and is
published last, so readers see the old table or the new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions import date_epoch_micros
from barflow.operators.canonical import BAR_VALUES, KEY, canonical_bars
from barflow.operators.signals import ANALYSIS_COLUMNS, analyze
from barflow.plans.refresh import ANALYSIS_SCHEMA
from barflow.sources import storage
from barflow.sources.tables import read_daily_bars

#: Buckets of a new table; one that exists keeps its own number.
BUCKETS = 64
STORED_SCHEMA = f"{ANALYSIS_SCHEMA}, volume BIGINT"
CHANGE_SCHEMA = "symbol STRING, bars_added BIGINT, bars_revised BIGINT, first_date DATE"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int")


def _folders(spark: SparkSession, root: str) -> dict[int, str | None]:
    """The folder of each bucket, None for one without rows."""
    if storage.current_version(spark, f"{root}/manifest") is None:
        return {}
    return {r.bucket: r.path for r in storage.read_published(spark, f"{root}/manifest").collect()}


def _stored(spark: SparkSession, folders: dict[int, str | None]) -> DataFrame:
    paths = [p for p in folders.values() if p]
    return spark.read.schema(STORED_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STORED_SCHEMA)


def read_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The analysis table stored at ``root``."""
    return _stored(spark, _folders(spark, root)).select(*ANALYSIS_COLUMNS)


def changed_symbols(before: DataFrame, after: DataFrame) -> DataFrame:
    """``symbol, bars_added, bars_revised, first_date`` for each symbol with a bar that
    ``before`` lacks or holds with other values. NULL equals NULL."""
    old = before.select(*KEY, F.struct(*BAR_VALUES).alias("old"))
    new = after.select(*KEY, F.struct(*BAR_VALUES).alias("new"))
    both = new.join(old, KEY, "left").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.groupBy("symbol").agg(
        F.count_if(F.col("old").isNull()).alias("bars_added"), F.count_if(F.col("old").isNotNull()).alias("bars_revised"), F.min("trade_date").alias("first_date"))


def refresh_analysis(feed: DataFrame, root: str, buckets: int = BUCKETS) -> DataFrame:
    """Make the table at ``root`` equal the analysis of ``feed`` and return what has
    changed since the last refresh (see ``changed_symbols``). Nothing is written when
    nothing has."""
    spark = feed.sparkSession
    folders = _folders(spark, root)
    buckets = len(folders) or buckets
    bars = storage.cut_lineage(canonical_bars(storage.spread(feed, *KEY)))
    changes = storage.cut_lineage(changed_symbols(_stored(spark, folders), storage.spread(bars, *KEY)))
    stale = {r.bucket for r in changes.select(_bucket(buckets).alias("bucket")).distinct().collect()}
    if stale:
        fresh = f"{root}/rows/{uuid.uuid4().hex}"
        rows = analyze(storage.spread(bars.where(_bucket(buckets).isin(*stale)), "symbol"), keep_all=True)
        # Rebalanced by bucket, so that few files arise and a large bucket has several tasks.
        rows.select(*ANALYSIS_COLUMNS, "volume", _bucket(buckets).alias("bucket")).hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(fresh)
        named = [(b, f"{fresh}/bucket={b}" if b in stale else folders.get(b)) for b in range(buckets)]
        manifest = spark.createDataFrame(named, "bucket INT, path STRING").coalesce(1)
        storage.publish(manifest, f"{root}/manifest", storage.fingerprint(fresh))
    return changes


def refresh_changed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the deliveries of the last week changed: the analysis table is stored as it
    stood a week before the newest session, and then brought up to date."""
    feed = read_daily_bars(spark, data_dir)
    newest = feed.agg(F.max("trade_date").alias("d")).select(date_epoch_micros(F.date_sub("d", 7))).scalar()
    root = f"{storage.shared_dir(spark)}/barflow/changed_symbols/{uuid.uuid4().hex}"
    refresh_analysis(feed.where(F.unix_micros("fetched_at") < newest), root)
    return refresh_analysis(feed, root)
