"""Jobs on inputs that change, come as folders, or differ in one detail."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from barflow.functions.numeric import finite_double
from barflow.plans import backtests, overview, quality, streams
from barflow.sources import payloads
from barflow.sources.tables import QUOTE_PAYLOADS_SCHEMA


@pytest.fixture()
def feed(spark, tmp_path):
    """A data folder whose bar feed is a folder of several files."""
    spark.read.parquet(f"{data_dir('sf0.001')}/daily_bars.parquet").repartition(3).write.parquet(f"{tmp_path}/daily_bars.parquet")
    return str(tmp_path)


def rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_tables_stored_as_folders(spark, feed):
    streamed = streams.stream_bars_upsert(spark, feed, files_per_batch=1)
    merged = quality.merge_bars_upsert(spark, feed).select(streamed.columns)
    assert rows(streamed) == rows(merged)


def test_dataset_size_follows_the_feed(spark, feed):
    before = overview.dataset_size(spark, feed).first().size_bytes
    bars = spark.read.parquet(f"{data_dir('sf0.001')}/daily_bars.parquet")
    bars.withColumn("symbol", F.concat("symbol", F.lit("X"))).write.mode("append").parquet(f"{feed}/daily_bars.parquet")
    assert overview.dataset_size(spark, feed).first().size_bytes > before


@pytest.mark.parametrize(("text", "value"), [("12.5d", None), ("1f", None), ("12.5", 12.5), (" 7 ", 7.0), (".5e1", 5.0), ("NaN", None)])
def test_only_plain_numbers_are_numbers(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(finite_double("t")).first()[0] == value


@pytest.mark.parametrize(("body", "reason"), [('{"a": 1} x', "invalid_json"), ('{"a": 1}, {"b": 2}', "invalid_json"), ('{"a": 1}', "no_series"), ("{}", "no_series")])
def test_text_after_the_json_is_invalid(spark, body, reason):
    row = (1, "QVXT", dt.datetime(2024, 1, 1), "full", 1, 200, body)
    assert payloads.classify_payloads(spark.createDataFrame([row], QUOTE_PAYLOADS_SCHEMA)).first().reason == reason


def test_sectors_add_up_to_the_universe(spark):
    names = ["symbols", "total_trades", "win_trades", "loss_trades"]
    folder = data_dir("sf0.001")
    whole = backtests.backtest_universe_metrics(spark, folder).first()
    parts = backtests.backtest_by_sector(spark, folder).collect()
    assert len(parts) > 1 and all(sum(p[n] for p in parts) == whole[n] for n in names)
    assert sum(p.total_return for p in parts) == pytest.approx(whole.total_return)
