"""The block-pruned first-touch search against a brute-force scan, and the
batched backtests against one backtest per request or setting."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barflow.operators import backtest as bt
from barflow.plans import backtests, grid, recent
from barflow.sources.tables import read_report_requests
from compare import diff_rows
from conftest import data_dir

D = dt.date(2020, 1, 1)


def random_series(seed, symbols=3, bars=150):
    rnd = random.Random(seed)
    rows = []
    for s in range(symbols):
        price = 100.0
        for i in range(bars):
            price = max(1.0, price + rnd.uniform(-3, 3))
            high = price + rnd.uniform(0, 4)
            low = price - rnd.uniform(0, 4)
            if rnd.random() < 0.05:
                high = None
            if rnd.random() < 0.05:
                low = None
            signal = rnd.choice(["Buy", "Buy", "Sell", "Hold", "Hold"])
            atr = None if rnd.random() < 0.03 else rnd.uniform(0.2, 3.0)
            rows.append((f"S{s}", D + dt.timedelta(days=i), signal, high, low, round(price, 2), atr))
    return rows


def brute_force_exits(rows, tm, sm):
    """Scan every later bar with a plain loop."""
    out = {}
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r[0], []).append(r)
    for sym, bars in by_symbol.items():
        bars.sort(key=lambda r: r[1])
        for i, (_, d, signal, _, _, close, atr) in enumerate(bars[:-1]):
            if signal != "Buy":
                continue
            if atr is None:
                continue
            target = close * (1 + tm * atr / close)
            stop = close * (1 - sm * atr / close)
            for j in range(i + 1, len(bars)):
                hi, lo = bars[j][3], bars[j][4]
                if hi is not None and hi >= target:
                    out[(sym, d)] = (bars[j][1], 1)
                    break
                if lo is not None and lo <= stop:
                    out[(sym, d)] = (bars[j][1], -1)
                    break
    return out


SCHEMA = ("symbol string, trade_date date, signal string, high double, low double, "
          "close double, atr double")


@pytest.mark.parametrize("block_size", [1, 2, 7, 64, 1000])
@pytest.mark.parametrize("tm,sm", [(1.0, 0.5), (3.0, 2.0)])
def test_first_touch_equals_full_scan(spark, block_size, tm, sm):
    rows = random_series(seed=int(tm * 10 + sm))
    df = spark.createDataFrame(rows, SCHEMA)
    numbered = bt.number_bars(df)
    ent = bt.entries(numbered, tm, sm)
    exits = bt.first_touch_exits(numbered, ent, block_size=block_size)
    dates = ent.select("symbol", F.col("idx").alias("entry_idx"), F.col("trade_date").alias("d"))
    got = {(r.symbol, r.d): (r.exit_date, r.outcome)
           for r in exits.join(dates, ["symbol", "entry_idx"]).collect()}
    assert got == brute_force_exits(rows, tm, sm)


def test_results_ignore_partitioning(spark):
    rows = random_series(seed=7)
    a = bt.backtest(spark.createDataFrame(rows, SCHEMA), 2.0, 1.0)["ledger"].collect()
    shuffled = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(5)
    b = bt.backtest(shuffled, 2.0, 1.0)["ledger"].collect()
    assert not diff_rows(a, b)


def test_batched_requests_equal_single_backtests(spark):
    folder = data_dir("sf0.01")
    batch = {r.request_id: r for r in recent.serve_backtest_requests(spark, folder).collect()}
    reqs = recent.backtest_requests(read_report_requests(spark, folder)).orderBy(
        "request_id").collect()
    checked = 0
    for q in reqs[:12]:
        single = backtests.run_backtest(spark, folder, tm=q.tm, sm=q.sm, symbol=q.symbol,
                                        start=q.start_date, end=q.end_date)["metrics"].collect()
        if not single:
            assert q.request_id not in batch
            continue
        s = single[0]
        b = batch[q.request_id]
        cols = ["total_trades", "win_trades", "loss_trades", "win_rate", "avg_win", "avg_loss",
                "profit_factor", "total_return", "avg_trade_return"]
        assert not diff_rows([tuple(b[c] for c in cols)], [tuple(s[c] for c in cols)])
        checked += 1
    assert checked > 0


def test_grid_search_equals_backtest_per_setting(spark):
    rows = spark.createDataFrame(random_series(seed=11, symbols=2, bars=120), SCHEMA)
    tms, sms = [1.0, 1.5, 2.5], [0.5, 1.0, 2.0]
    got = {r.symbol: r for r in grid.grid_search(
        rows, F.array(*[F.lit(x) for x in tms]), F.array(*[F.lit(x) for x in sms])).collect()}
    best = {}
    for tm in tms:
        for sm in sms:
            for m in bt.backtest(rows, tm, sm)["metrics"].collect():
                key = (m.total_return, -tm, -sm)
                if m.symbol not in best or key > best[m.symbol][0]:
                    best[m.symbol] = (key, tm, sm, m.total_return, m.win_rate)
    assert set(got) == set(best)
    for sym, (_, tm, sm, total, win_rate) in best.items():
        r = got[sym]
        assert (r.best_target_mult, r.best_stop_mult) == (tm, sm)
        assert abs(r.total_return - total) < 1e-9 and abs(r.win_rate - win_rate) < 1e-9
