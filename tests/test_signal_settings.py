"""Laws of the comparison of signal settings."""

from barflow.plans import backtests, signal_settings
from compare import diff_rows
from conftest import data_dir


def test_settings_obey_their_laws(spark):
    folder = data_dir("sf0.01")
    rows = signal_settings.signal_setting_comparison(spark, folder).collect()
    found = {(r.fast, r.slow, r.rsi_limit): r for r in rows}
    assert len(rows) == len(found) == 18
    default = backtests.backtest_universe_metrics(spark, folder).first()
    assert not diff_rows([tuple(found[21, 80, 70])[5:]], [tuple(default)[1:]])
    for (fast, slow, limit), r in found.items():
        assert r.sell_rows == found[fast, slow, 60].sell_rows
        assert limit == 60 or r.buy_rows >= found[fast, slow, limit - 10].buy_rows


def test_settings_without_bars_have_zeros(spark):
    bars = spark.createDataFrame([], "symbol string, trade_date date, open double, high double, low double, close double, volume long")
    rows = signal_settings.compare_settings(bars, (2,), (3,), (50,)).collect()
    assert [tuple(r)[:10] for r in rows] == [(2, 3, 50, 0, 0, 0, 0, 0, 0, 0.0)]
