"""Small hand-built cases with known answers for the indicator, backtest,
resampling and parsing rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barflow.functions import finite_double, parse_date_key, percent_text, whole_number
from barflow.operators import backtest as bt
from barflow.operators.blocks import signal_blocks
from barflow.operators.indicators import pct_return
from barflow.operators.signals import analyze, rising_as_text
from barflow.plans.ingest import write_bars
from barflow.plans.recent import recent_buys
from barflow.sources.payloads import ingest_payloads, payload_failures
from barflow.sources.storage import current_version, publish

D = dt.date(2024, 1, 1)


def day(i):
    return D + dt.timedelta(days=i)


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=0, abs_tol=tol)


def test_indicator_warm_up(spark):
    bars = spark.createDataFrame(
        [("X", day(i), float(c), float(h), float(lo), float(c), 100)
         for i, (h, lo, c) in enumerate([(11, 9, 10), (13, 11, 12), (12, 8, 11), (9, 8, 8)])],
        "symbol string, trade_date date, open double, high double, low double, close double, volume bigint")
    rows = analyze(bars, keep_all=True).orderBy("trade_date").collect()
    expected = [
        (10, 10, None, 2, 2, None, "Hold", 14, 7),
        (11, 11, 0.2, 3, 2.5, None, "Hold", 17, 8.25),
        (11, 11, -0.083333, 4, 3, 66.666667, "Hold", 17, 6.5),
        (10.25, 10.25, -0.272727, 3, 3, 33.333333, "Hold", 14, 3.5),
    ]
    for r, e in zip(rows, expected):
        got = (r.sma_21, r.sma_80, r.daily_return, r.true_range, r.atr, r.rsi, r.signal,
               r.target, r.stop_loss)
        for g, x in zip(got, e):
            assert (g == x) if isinstance(x, str) else approx(g, x), (got, e)


H2 = [("Buy", 65, 63, 64), ("Buy", 66, 63, 65), ("Hold", 70, 61, 66), ("Buy", 65, 63, 64),
      ("Sell", 64, 62, 63), ("Buy", 65, 63, 64), ("Buy", 66, 63, 65)]


def backtest_rows(spark, bars):
    return spark.createDataFrame(
        [("X", day(i), s, float(h), float(lo), float(c), 2.0) for i, (s, h, lo, c) in enumerate(bars)],
        "symbol string, trade_date date, signal string, high double, low double, close double, atr double")


def test_backtest_ledger_and_metrics(spark):
    rows = backtest_rows(spark, H2)
    r = bt.backtest(rows, 2.0, 1.0)
    ledger = r["ledger"].orderBy("trade_date").collect()
    assert [x.outcome for x in ledger] == [0, 0, 1, 0, -1, 0, 0]
    for x, e in zip(ledger, [0, 0, 0.061538, 0, -0.03125, 0, 0.015625]):
        assert approx(x.trade_return, e)
    assert [x.entry_price for x in ledger] == [64, 65, 0, 64, 0, 64, 0]
    m = r["metrics"].collect()[0]
    assert (m.total_trades, m.win_trades, m.loss_trades, m.open_trades) == (2, 1, 1, 5)
    assert approx(m.win_rate, 50) and approx(m.profit_factor, 1.969231)
    assert approx(m.total_return, 0.045913) and approx(m.avg_trade_return, 0.022957)
    t = bt.backtest(rows, 2.0, 1.0, basis="trades")["metrics"].collect()[0]
    assert (t.total_trades, t.win_trades, t.loss_trades, t.open_trades) == (3, 2, 1, 1)
    assert approx(t.win_rate, 66.666667) and approx(t.profit_factor, 3.969231)
    assert approx(t.total_return, 0.108413) and approx(t.avg_trade_return, 0.036138)
    trades = r["trades"].orderBy("entry_date").collect()
    assert [x.outcome for x in trades] == [1, 1, -1, 0]
    assert [x.exit_date for x in trades] == [day(2), day(2), day(4), day(6)]


def test_signal_blocks_and_run_prices(spark):
    rows = backtest_rows(spark, H2)
    out = signal_blocks(rows).orderBy("trade_date").collect()
    assert [x.block_num for x in out] == [1, 1, 2, 3, 4, 5, 5]
    assert [x.signal_change for x in out] == [True, False, True, True, True, True, False]
    assert [x.buy_price for x in out] == [64, 64, None, 64, None, 64, 64]
    assert [x.sell_price for x in out] == [None, None, None, None, 63, None, None]


def test_open_trade_erases_a_win(spark):
    rows = backtest_rows(spark, [("Buy", 65, 63, 64), ("Buy", 67, 65, 67), ("Hold", 69, 66, 68)])
    r = bt.backtest(rows, 2.0, 1.0)
    ledger = r["ledger"].orderBy("trade_date").collect()
    assert [x.outcome for x in ledger] == [0, 0, 0]
    assert approx(ledger[2].trade_return, 0.014925)
    m = r["metrics"].collect()[0]
    assert m.total_trades == 0 and m.win_rate == 0.0
    assert m.profit_factor == float("inf") and m.avg_trade_return is None


def test_both_levels_on_one_bar_is_a_win(spark):
    rows = backtest_rows(spark, [("Buy", 65, 63, 64), ("Hold", 80, 50, 64), ("Hold", 64, 64, 64)])
    trades = bt.backtest(rows, 1.0, 0.5)["trades"].collect()
    assert trades[0].outcome == 1 and trades[0].exit_date == day(1)


def test_forward_filled_report_return(spark):
    bars = spark.createDataFrame([("X", day(i), c) for i, c in enumerate([None, 10.0, None, 12.0])],
                                 "symbol string, trade_date date, close double")
    out = pct_return(bars).orderBy("trade_date").collect()
    assert [x.pct_return for x in out][:3] == [None, None, 0.0]
    assert approx(out[3].pct_return, 0.2)


def test_text_comparison_of_prices(spark):
    df = spark.createDataFrame([(100.5, 99.5), (99.0, 101.0), (None, 1.0)],
                               "close double, prev_close double")
    got = [r[0] for r in df.select(rising_as_text()).collect()]
    assert got == [False, True, None]


def test_lenient_values(spark):
    df = spark.createDataFrame([("n/a",), ("NaN",), ("",), ("-",), ("12.3400",), ("Infinity",),
                                ("1200.0",), ("12.5",)], "t string")
    got = df.select(finite_double("t").alias("d"), whole_number("t").alias("v")).collect()
    assert [r.d for r in got] == [None, None, None, None, 12.34, None, 1200.0, 12.5]
    assert [r.v for r in got] == [None, None, None, None, None, None, 1200, None]
    dates = spark.createDataFrame([("2024-02-30",), ("2024-02-29",), ("2024",)], "k string")
    assert [r[0] for r in dates.select(parse_date_key("k")).collect()] == [
        None, dt.date(2024, 2, 29), None]


def test_bad_payloads_give_no_bars_and_keep_the_table(spark, scratch):
    # Made-up responses for the test: a missing body, an empty object,
    # truncated JSON and a rate-limit note.
    payloads = spark.createDataFrame(
        [(1, "abc", dt.datetime(2024, 1, 1), "compact", 1, 200, None),
         (2, "abc", dt.datetime(2024, 1, 1), "compact", 1, 200, "{}"),
         (3, "abc", dt.datetime(2024, 1, 1), "compact", 1, 200, "{"),
         (4, "abc", dt.datetime(2024, 1, 1), "compact", 1, 200, '{"Note": "x"}'),
         (5, "abc", dt.datetime(2024, 1, 1), "compact", 2, None, None),
         (6, "abc", dt.datetime(2024, 1, 1), "compact", 3, 503, None),
         (7, "abc", dt.datetime(2024, 1, 1), "compact", 1, 200, " \n\t "),
         (8, "abc", dt.datetime(2024, 1, 1), "compact", 1, 200, "[1, 2]")],
        "payload_id long, symbol string, requested_at timestamp, output_size string, "
        "attempt int, http_status int, payload string")
    bars = ingest_payloads(payloads)
    assert bars.count() == 0
    reasons = {r.payload_id: r.reason for r in payload_failures(payloads).collect()}
    assert reasons == {1: "empty", 2: "no_series", 3: "invalid_json", 4: "provider_message",
                       5: "no_response", 6: "http_error", 7: "empty", 8: "no_series"}
    root = f"{scratch}/bars"
    publish(spark.createDataFrame([("ABC", day(0))], "symbol string, trade_date date"), root, "old")
    assert not write_bars(bars, root, "new")
    assert current_version(spark, root)[1] == "old"


def test_payload_values_and_repeats(spark):
    # Made-up response bodies: quoted and bare numbers, bad values and an
    # impossible date key; the same session arrives in two responses.
    first = ('{"Meta Data": {}, "Time Series (Daily)": {"2024-01-03": {"1. open": "10.0000", '
             '"2. high": 11, "3. low": "n/a", "4. close": "10.5000", "5. volume": "1200"}, '
             '"2024-02-30": {"1. open": "1"}}}')
    second = ('{"Time Series (Daily)": {"2024-01-03": {"1. open": "10.0000", "2. high": "11.0000", '
              '"3. low": "9.0000", "4. close": "10.7500", "5. volume": "1300"}}}')
    payloads = spark.createDataFrame(
        [(1, " abc ", dt.datetime(2024, 1, 4), "compact", 1, 200, first),
         (2, "ABC", dt.datetime(2024, 1, 5), "compact", 1, 200, second)],
        "payload_id long, symbol string, requested_at timestamp, output_size string, "
        "attempt int, http_status int, payload string")
    rows = ingest_payloads(payloads).collect()
    assert len(rows) == 1
    assert (rows[0].symbol, rows[0].trade_date, rows[0].close, rows[0].volume) == (
        "ABC", dt.date(2024, 1, 3), 10.75, 1300)


def test_cutoff_keeps_time_of_day(spark):
    rows = spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), "Buy", 1.0), ("B", dt.date(2024, 1, 2), "Buy", 2.0),
         ("C", dt.date(2024, 1, 20), "Buy", 3.0), ("D", dt.date(2024, 1, 19), "Sell", 4.0)],
        "symbol string, trade_date date, signal string, close double")
    as_of = F.lit(dt.datetime(2024, 1, 16, 12, 0)).cast("timestamp")
    got = [(r.trade_date, r.symbol) for r in recent_buys(rows, as_of).collect()]
    assert got == [(dt.date(2024, 1, 20), "C"), (dt.date(2024, 1, 2), "B")]


def test_one_bar_symbol(spark):
    bars = spark.createDataFrame([("X", day(0), 1.0, 2.0, 0.5, 1.5, 10)],
                                 "symbol string, trade_date date, open double, high double, "
                                 "low double, close double, volume bigint")
    from barflow.operators import rankings as rk

    returns = pct_return(analyze(bars))
    stats = rk.performance_and_volatility(returns).collect()[0]
    assert stats.return_pct == 0.0 and stats.volatility_pct is None
    assert bt.backtest(analyze(bars))["trades"].count() == 0


@pytest.mark.parametrize("value,text", [(0.5, "50.00%"), (0.0615384, "6.15%"), (None, "N/A"),
                                        (0.125, "12.50%"), (-0.0313, "-3.13%")])
def test_percent_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(percent_text("v")).collect()[0][0] == text


def test_value_errors_list_each_bad_field(spark):
    from barflow.sources.payloads import quote_value_errors

    # Made-up response body with bad values of every kind for the test.
    body = ('{"Time Series (Daily)": {"2024-01-03": {"1. open": "n/a", "2. high": null, '
            '"4. close": "NaN", "5. volume": "12.5"}, "2024-02-30": {"1. open": "1", '
            '"2. high": "2", "3. low": "0.5", "4. close": "1.5", "5. volume": 100}}}')
    payloads = spark.createDataFrame(
        [(9, "abc", dt.datetime(2024, 1, 4), "compact", 1, 200, body)],
        "payload_id long, symbol string, requested_at timestamp, output_size string, "
        "attempt int, http_status int, payload string")
    got = sorted((r.date_key, r.field, r.raw_value) for r in quote_value_errors(payloads).collect())
    assert got == [("2024-01-03", "close", "NaN"), ("2024-01-03", "high", None),
                   ("2024-01-03", "low", None), ("2024-01-03", "open", "n/a"),
                   ("2024-01-03", "volume", "12.5"), ("2024-02-30", "date", "2024-02-30")]
