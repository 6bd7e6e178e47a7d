"""Streaming jobs over the landed tables.

Each job streams the landed files, processes everything available, stops, and
returns the table it keeps current. Checkpoints and tables live in the shared
folder under a name derived from the source, so running a job again resumes
from its saved progress and, with no new files, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.sources.storage import fingerprint, shared_dir
from barflow.streaming import upserts as up


def _root(spark: SparkSession, job: str, data_dir: str) -> str:
    return f"{shared_dir(spark)}/barflow/streams/{job}/{fingerprint(data_dir)}"


def stream_bars_upsert(spark: SparkSession, data_dir: str, files_per_batch: int = 100) -> DataFrame:
    root = _root(spark, "bars_upsert", data_dir)
    up.run_bar_stream(spark, data_dir, root, glob="daily_bars*.parquet", files_per_batch=files_per_batch, with_analysis=False)
    return up.current_bars(spark, f"{root}/bars")


def stream_analysis(spark: SparkSession, data_dir: str, files_per_batch: int = 100) -> DataFrame:
    root = _root(spark, "analysis", data_dir)
    up.run_bar_stream(spark, data_dir, root, glob="daily_bars*.parquet", files_per_batch=files_per_batch)
    return up.current_analysis(spark, f"{root}/analysis")


def stream_buy_alerts(spark: SparkSession, data_dir: str, files_per_batch: int = 100) -> DataFrame:
    root = _root(spark, "analysis", data_dir)
    up.run_bar_stream(spark, data_dir, root, glob="daily_bars*.parquet", files_per_batch=files_per_batch)
    return up.current_alerts(spark, f"{root}/alerts")


def stream_payload_ingest(spark: SparkSession, data_dir: str, files_per_batch: int = 100) -> DataFrame:
    root = _root(spark, "payload_ingest", data_dir)
    up.run_payload_stream(spark, data_dir, root, glob="quote_payloads*.parquet", files_per_batch=files_per_batch)
    return up.current_payload_bars(spark, root)
