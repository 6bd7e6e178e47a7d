"""Atomic publishing, restartable refresh, size scans and streaming upserts."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow.operators.canonical import canonical_bars
from barflow.operators.signals import ANALYSIS_COLUMNS, analyze
from barflow.plans import changed_symbols
from barflow.sources import storage
from barflow.sources.tables import read_daily_bars
from barflow.streaming import upserts as up
from compare import diff_rows
from conftest import data_dir


def test_publish_is_atomic_and_idempotent(spark, scratch):
    root = f"{scratch}/t"
    df = spark.range(5).withColumnRenamed("id", "x")
    p1 = storage.publish(df, root, "a")
    assert storage.publish(df, root, "a") == p1
    os.makedirs(f"{root}/v=00000009-b")
    with open(f"{root}/v=00000009-b/part-0.parquet", "w") as fh:
        fh.write("partial")
    assert storage.read_published(spark, root).count() == 5
    p2 = storage.publish(df.limit(2), root, "c")
    assert p2.endswith("v=00000010-c")
    assert storage.read_published(spark, root).count() == 2


def test_dataset_size_counts_data_files_only(spark, scratch):
    path = f"{scratch}/sized"
    spark.range(1000).write.parquet(path)
    expected = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path)
                   if f.endswith(".parquet"))
    row = storage.dataset_size(spark, path).collect()[0]
    assert row.size_bytes == expected
    assert abs(row.size_mib - expected / 2**20) < 1e-12


def land_in_order(spark, folder, target, pieces=8):
    """Split the landed feed into files by landing time, oldest first."""
    feed = read_daily_bars(spark, folder).toPandas()
    feed = feed.sort_values("fetched_at", kind="stable")
    chunks = [feed.iloc[i * len(feed) // pieces:(i + 1) * len(feed) // pieces]
              for i in range(pieces)]
    os.makedirs(target, exist_ok=True)
    return chunks


def write_chunk(chunk, target, i):
    chunk = chunk.copy()
    chunk["fetched_at"] = pd.to_datetime(chunk["fetched_at"], utc=True)
    chunk["volume"] = chunk["volume"].astype("Int64")
    chunk["fetch_id"] = chunk["fetch_id"].astype("Int64")
    chunk.to_parquet(f"{target}/feed-{i:03d}.parquet", index=False, coerce_timestamps="us")


def test_stream_restart_matches_batch(spark, scratch):
    folder = data_dir("odd")
    src, root = f"{scratch}/landing", f"{scratch}/stream"
    chunks = land_in_order(spark, folder, src)
    for i, c in enumerate(chunks[:2]):
        write_chunk(c, src, i)
    up.run_bar_stream(spark, src, root)
    for i, c in enumerate(chunks[2:], start=2):
        write_chunk(c, src, i)
    up.run_bar_stream(spark, src, root)
    up.run_bar_stream(spark, src, root)
    canonical = canonical_bars(read_daily_bars(spark, folder))
    assert not diff_rows(up.current_bars(spark, f"{root}/bars").collect(), canonical.collect())
    expected = analyze(canonical)
    assert not diff_rows(up.current_analysis(spark, f"{root}/analysis").collect(),
                         expected.collect())
    buys = expected.where(F.col("signal") == "Buy").select(
        "symbol", "trade_date", "close", "atr", "target", "stop_loss")
    assert not diff_rows(up.current_alerts(spark, f"{root}/alerts").collect(), buys.collect())
    batches = [d for d in os.listdir(f"{root}/bars") if d.startswith("batch=")]
    assert len(batches) == 8


def test_payload_stream_restart_matches_batch(spark, scratch):
    from barflow.sources.payloads import ingest_payloads, payload_failures
    from barflow.sources.tables import read_quote_payloads

    folder = data_dir("odd")
    src, root = f"{scratch}/responses", f"{scratch}/payload_stream"
    responses = read_quote_payloads(spark, folder).toPandas().sort_values(
        "requested_at", kind="stable")
    responses["requested_at"] = pd.to_datetime(responses["requested_at"], utc=True)
    for c in ["attempt", "http_status"]:
        responses[c] = responses[c].astype("Int32")
    os.makedirs(src)
    pieces = 3
    chunks = [responses.iloc[i * len(responses) // pieces:(i + 1) * len(responses) // pieces]
              for i in range(pieces)]
    chunks[0].to_parquet(f"{src}/responses-000.parquet", index=False, coerce_timestamps="us")
    up.run_payload_stream(spark, src, root)
    for i, c in enumerate(chunks[1:], start=1):
        c.to_parquet(f"{src}/responses-{i:03d}.parquet", index=False, coerce_timestamps="us")
    up.run_payload_stream(spark, src, root)
    up.run_payload_stream(spark, src, root)
    batch = read_quote_payloads(spark, folder)
    assert not diff_rows(up.current_payload_bars(spark, root).collect(),
                         ingest_payloads(batch).collect())
    assert not diff_rows(up.payload_quarantine(spark, root).collect(),
                         payload_failures(batch).collect())


@pytest.fixture
def small_partitions(monkeypatch):
    """Makes a small feed as large as one that needs more partitions than the session has."""
    monkeypatch.setattr(storage, "PARTITION_ROWS", 100)


def test_refresh_of_a_large_feed_is_spread(spark, scratch, small_partitions, monkeypatch):
    files, cut = [], storage.cut_lineage
    monkeypatch.setattr(storage, "cut_lineage", lambda df: files.append(cut(df)) or files[-1])
    feed = read_daily_bars(spark, data_dir("sf0.001"))
    changed_symbols.refresh_analysis(feed, scratch)
    assert len(files[0].inputFiles()) > 8
    assert not diff_rows(changed_symbols.read_analysis(spark, scratch).collect(), analyze(canonical_bars(feed), keep_all=True).select(*ANALYSIS_COLUMNS).collect())


def test_stream_of_a_large_feed_is_spread(spark, scratch, small_partitions):
    up.run_bar_stream(spark, data_dir("sf0.001"), scratch, glob="daily_bars*.parquet")
    assert len(spark.read.parquet(f"{scratch}/analysis").inputFiles()) > 8
    bars = canonical_bars(read_daily_bars(spark, data_dir("sf0.001")))
    buys = analyze(bars).where("signal = 'Buy'").select(*up.ALERT_COLUMNS)
    assert not diff_rows(up.current_alerts(spark, f"{scratch}/alerts").collect(), buys.collect())
