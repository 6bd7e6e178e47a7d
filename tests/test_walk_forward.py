"""The walk-forward test against one backtest per setting and range."""

import datetime as dt

from pyspark.sql import functions as F

from barflow.operators import backtest as bt
from barflow.plans import walk_forward as wf
from test_backtest_properties import SCHEMA, random_series

TARGETS, STOPS = [1.0, 2.0, 6.0], [0.5, 2.0, 4.0]


def totals(rows, tm, sm):
    return {r.symbol: r for r in bt.backtest(rows, tm, sm)["metrics"].collect()}


def test_walk_forward_equals_separate_backtests(spark):
    start = dt.date(2019, 11, 3)
    series = [(s, start + (d - dt.date(2020, 1, 1)) * 9, *rest) for s, d, *rest in random_series(seed=21, symbols=2, bars=110)]
    series += [("QUIET", start + dt.timedelta(days=200 * i), "Hold", 2.0, 1.0, 1.5, 0.1) for i in range(5)]
    rows = spark.createDataFrame(series, SCHEMA)
    grid = [F.array(*map(F.lit, x)) for x in (TARGETS, STOPS)]
    got = {(r.symbol, r.year): r for r in wf.walk_forward(rows, *grid).collect()}
    active = {(s, d.year) for s, d, *_ in series}
    assert set(got) == {(s, y) for s, y in active if any(t == s and z < y for t, z in active)}

    for year in sorted({y for _, y in got}):
        past, now = rows.where(F.year("trade_date") < year), rows.where(F.year("trade_date") == year)
        trained = {(tm, sm): totals(past, tm, sm) for tm in TARGETS for sm in STOPS}
        default = totals(now, 10.0, 5.0)
        for symbol in (s for s, y in got if y == year):
            r = got[symbol, year]
            most = max(t[symbol].total_return for t in trained.values())
            best = min(k for k, t in trained.items() if t[symbol].total_return >= most - 1e-9)
            assert (r.target_mult, r.stop_mult) == best
            assert abs(r.train_return - trained[best][symbol].total_return) < 1e-9
            test = totals(now, *best)[symbol]
            assert r.test_trades == test.total_trades and abs(r.test_win_rate - test.win_rate) < 1e-9
            assert abs(r.test_return - test.total_return) < 1e-9 and abs(r.default_return - default[symbol].total_return) < 1e-9

    until = max(y for _, y in got) - 1
    earlier = {(r.symbol, r.year): r for r in wf.walk_forward(rows.where(F.year("trade_date") <= until), *grid).collect()}
    assert earlier == {k: r for k, r in got.items() if k[1] <= until}  # later prices change no row


def test_a_symbol_needs_an_earlier_year(spark):
    rows = [(s, dt.date(2020, 1, 1) + dt.timedelta(days=i), "Buy", 9.0 + i, 8.0, 8.5, 0.5) for s, n in (("NEW", 30), ("OLD", 400)) for i in range(n)]
    found = wf.best_settings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.symbol, r.year) for r in found] == [("OLD", 2021)]
    assert (found[0].target_mult, found[0].stop_mult) == (10.0, 1.1)  # the lows of 8.0 touch every nearer stop
