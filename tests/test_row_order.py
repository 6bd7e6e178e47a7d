"""Jobs whose rows come in a stated order."""

import pytest

from barflow.plans import overview, recent
from conftest import data_dir


def test_signals_come_most_frequent_first(spark):
    rows = overview.signal_distribution(spark, data_dir("sf0.001")).collect()
    assert [(-r.rows, r.signal) for r in rows] == sorted((-r.rows, r.signal) for r in rows) and len(rows) == 3


def test_recent_entries_come_newest_first(spark):
    keys = [(-r.trade_date.toordinal(), r.symbol) for r in recent.recent_entries(spark, data_dir("sf0.001"), days=400, k=30).collect()]
    assert keys == sorted(keys) and len(keys) == 30
