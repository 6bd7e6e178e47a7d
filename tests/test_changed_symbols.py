"""Partial refreshes of the stored analysis table against full rebuilds."""

from pyspark.sql import functions as F

from barflow.operators.canonical import canonical_bars
from barflow.operators.signals import analyze
from barflow.plans import changed_symbols as cs
from barflow.sources import storage
from barflow.sources.tables import read_daily_bars
from compare import diff_rows
from conftest import data_dir


def test_one_new_bar_rewrites_one_bucket(spark, scratch):
    feed = read_daily_bars(spark, data_dir("sf0.001"))
    rebuilt = lambda df: analyze(canonical_bars(df)).collect()
    assert {r.bars_revised for r in cs.refresh_analysis(feed, scratch, buckets=8).collect()} == {0}
    assert not diff_rows(cs.read_analysis(spark, scratch).collect(), rebuilt(feed))
    before = cs._folders(spark, scratch)
    assert len(before) == 8

    last = feed.orderBy(F.desc("trade_date"), "symbol").limit(1)
    new = last.withColumns({"trade_date": F.date_add("trade_date", 1), "close": F.lit(5.0)})
    late = last.withColumns({"fetched_at": F.col("fetched_at") + F.expr("interval 3 days"), "volume": F.lit(1).cast("long")})
    more = storage.cut_lineage(feed.unionByName(new).unionByName(late))
    changed = cs.refresh_analysis(more, scratch).collect()
    symbol, date = last.select("symbol", "trade_date").first()
    assert [tuple(r) for r in changed] == [(symbol, 1, 1, date)]
    assert not diff_rows(cs.read_analysis(spark, scratch).collect(), rebuilt(more))
    after = cs._folders(spark, scratch)
    assert sum(before[b] != after[b] for b in before) == 1

    # Deliveries that repeat the current values change nothing.
    versions = storage.list_versions(spark, f"{scratch}/manifest")
    assert cs.refresh_analysis(more.unionByName(more), scratch).count() == 0
    assert storage.list_versions(spark, f"{scratch}/manifest") == versions


def test_an_empty_feed_gives_an_empty_table(spark, scratch):
    feed = read_daily_bars(spark, data_dir("sf0.001")).limit(0)
    assert cs.refresh_analysis(feed, scratch).count() == 0
    assert cs.read_analysis(spark, scratch).count() == 0


def test_a_version_without_rows_stays_invisible(spark, scratch):
    rows = spark.range(3)
    assert not storage.publish_unless_empty(rows.limit(0), scratch, "a")
    assert storage.current_version(spark, scratch) is None
    assert storage.publish_unless_empty(rows, scratch, "b") and storage.publish_unless_empty(rows, scratch, "b")
    assert not storage.publish_unless_empty(rows.limit(0), scratch, "c")
    assert storage.read_published(spark, scratch).count() == 3
    assert len(storage.list_versions(spark, scratch)) == 3
