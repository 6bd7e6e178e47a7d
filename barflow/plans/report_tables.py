"""All tables behind the report pages, built in one run and released together.

The analysis table is computed from the feed once; every other table is derived
from its stored rows, so all of them describe the same state of the feed. A
manifest names the current version of each table and is written last: readers who
go through it see the previous tables until then, also when a run stops midway, and
a run that is started again goes on with the tables it lacks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import backtest as bt
from barflow.operators import rankings as rk
from barflow.operators.blocks import signal_share
from barflow.operators.indicators import pct_return
from barflow.plans import history, overview, recent
from barflow.plans.analysis import analysis_from
from barflow.sources import storage
from barflow.sources.tables import table_path

DATE_COLUMNS = ("trade_date", "week_end", "month_end")


def report_root(spark: SparkSession, data_dir: str) -> str:
    """Where the report tables of a data folder are stored."""
    return f"{storage.shared_dir(spark)}/barflow/report_tables/{storage.fingerprint(data_dir)}"


def _summary(name: str, path: str, table: DataFrame) -> DataFrame:
    """One row on a stored table; an absent column gives NULL."""
    dated = [c for c in table.columns if c in DATE_COLUMNS]
    symbols = F.count_distinct("symbol") if "symbol" in table.columns else F.lit(None).cast("long")
    last = F.max(dated[0]) if dated else F.lit(None).cast("date")
    return table.agg(F.count(F.lit(1)).alias("rows"), symbols.alias("symbols"), last.alias("last_date")).select(
        F.lit(name).alias("table_name"), "rows", "symbols", "last_date", F.lit(path).alias("path"))


def build_report_tables(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Bring the report tables at ``root`` up to date with the feed and return their
    manifest: ``table_name, rows, symbols, last_date, path``. Does nothing when they
    are."""
    tag = storage.file_fingerprint(spark, table_path(data_dir, "daily_bars"))
    if not storage.has_version(spark, f"{root}/manifest", tag):
        done: dict[str, DataFrame] = {}

        def store(name: str, table: DataFrame) -> DataFrame:
            done[name] = storage.store_member(table, root, name, tag)
            return done[name]

        rows = store("analyze_bars", analysis_from(spark, data_dir))
        returns = pct_return(rows)
        per_symbol = storage.cut_lineage(rk.performance_and_volatility(returns))
        store("symbol_catalog", history.catalog(rows))
        store("market_overview", overview.overview_row(per_symbol))
        store("overview_gauge_bounds", rk.gauge_bounds(per_symbol))
        store("signal_distribution", rk.signal_distribution(rows))
        for timeframe in ("daily", "weekly", "monthly"):
            store(f"history_{timeframe}", history.history_table(returns, timeframe))
        store("signal_share", signal_share(rows))
        ledger = store("backtest_ledger", bt.backtest(rows)["ledger"])
        store("backtest_metrics", bt.metrics(ledger))
        store("recent_entries_all", recent.recent_buys(rows, recent.default_as_of(rows), k=None))

        path = lambda name: storage.version_path(f"{root}/{name}", *storage.current_version(spark, f"{root}/{name}"))
        summaries = [_summary(name, path(name), table) for name, table in done.items()]
        storage.release_set(reduce(DataFrame.unionByName, summaries), root, tag)
    return storage.read_published(spark, f"{root}/manifest")


def publish_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the report tables hold, after bringing them up to date with the feed."""
    return build_report_tables(spark, data_dir, report_root(spark, data_dir)).drop("path")
