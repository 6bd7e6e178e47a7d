"""Batched history requests against one history query per request, and the
approximate summaries against exact answers."""

import math

from pyspark.sql import functions as F

from barflow.operators.indicators import pct_return
from barflow.plans import analysis, overview
from barflow.sources.tables import read_daily_bars
from conftest import data_dir


def test_return_percentiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    approx = overview.approx_return_percentiles(spark, folder).collect()
    returns = pct_return(analysis.canonical_from(spark, folder)).where(
        F.col("pct_return").isNotNull()).select("symbol", "pct_return").collect()
    values = {}
    for r in returns:
        values.setdefault(r.symbol, []).append(r.pct_return)
    for r in approx:
        vs = sorted(values[r.symbol])
        n = len(vs)
        lo = sum(1 for v in vs if v < r.value) + 1
        hi = sum(1 for v in vs if v <= r.value)
        assert r.value in vs
        allowed = (r.p * n - 0.01 * n - 1, r.p * n + 0.01 * n + 1)
        assert hi >= allowed[0] and lo <= allowed[1], (r.symbol, r.p)
    assert len(approx) == 7 * len(values)


def test_symbols_per_day_within_five_percent(spark):
    folder = data_dir("sf0.01")
    approx = {r.trade_date: r.symbols for r in overview.approx_symbols_per_day(spark, folder).collect()}
    exact = {r.trade_date: r.n for r in read_daily_bars(spark, folder).groupBy("trade_date").agg(
        F.count_distinct("symbol").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert math.fabs(approx[d] - n) <= 0.05 * n, d


def test_signal_share_in_a_range(spark):
    import datetime as dt

    from barflow.plans import quality

    rows = quality.signal_share(spark, data_dir("sf0.01"), symbol="QVXT",
                                start=dt.date(2023, 1, 1), end=dt.date(2024, 6, 30)).collect()
    assert rows and {r.symbol for r in rows} == {"QVXT"}
    assert abs(sum(r.share_pct for r in rows) - 100.0) < 1e-9
