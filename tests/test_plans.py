"""Physical-plan checks: shuffles, pushdown, pruning and join strategies."""

import pytest

from barflow.operators.backtest import in_range
from barflow.plans import analysis
from conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_analysis_shuffles_twice_and_stays_on_the_jvm(spark):
    plan = plan_text(analysis.analysis_from(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "EvalPython" not in plan
    assert "SortAggregate" not in plan


def test_scan_reads_only_needed_columns(spark):
    df = analysis.sma_21_80(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "open" not in scan.split("]")[0] and "source" not in scan.split("]")[0]


def test_symbol_filter_reaches_the_scan(spark):
    rows = in_range(analysis.analysis_with_returns(spark, data_dir("sf0.001")), symbol="QVXT")
    plan = plan_text(rows)
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,QVXT)]" in plan


def test_date_filter_stays_above_the_windows(spark):
    rows = in_range(analysis.analysis_with_returns(spark, data_dir("sf0.001")),
                    start="2024-01-01")
    scan = [x for x in plan_text(rows).splitlines() if "FileScan parquet" in x][0]
    assert "trade_date" not in scan.split("PushedFilters:")[1].split("]")[0]


@pytest.mark.parametrize("job", ["grid_search", "best_settings"])
def test_grid_expansion_is_aggregated_before_any_shuffle(spark, job):
    from barflow.plans import analysis, grid, walk_forward

    search = {"grid_search": grid.grid_search, "best_settings": walk_forward.best_settings}[job]
    lines = plan_text(search(analysis.analysis_from(spark, data_dir("sf0.001")))).splitlines()
    at = next(i for i, x in enumerate(lines) if "FlatMapGroupsInArrow" in x)
    assert not [x for x in lines if "Generate" in x]  # no row per entry and setting
    assert not [x for x in lines[:at] if "Exchange" in x]
    below = next(x for x in lines[at:] if "Exchange" in x or "Window" in x)
    assert "Window" in below  # settings are tried where the windows left the bars
