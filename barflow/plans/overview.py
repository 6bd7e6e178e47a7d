"""Overview jobs: record counts, performance, volatility, Buy activity and the
one-row market overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import rankings as rk
from barflow.operators.indicators import pct_return as add_pct_return
from barflow.plans.analysis import analysis_from, canonical_from
from barflow.plans.refresh import store_analysis
from barflow.sources.storage import dataset_size as stored_size
from barflow.sources.tables import read_tickers


def per_symbol_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """return_pct, volatility_pct and buys per symbol over whole histories."""
    return rk.performance_and_volatility(add_pct_return(analysis_from(spark, data_dir)))


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_from(spark, data_dir).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("symbol").alias("symbols"))


def symbol_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.performance(add_pct_return(canonical_from(spark, data_dir)))


def symbol_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.volatility(add_pct_return(canonical_from(spark, data_dir)))


def average_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.average_volatility(symbol_volatility(spark, data_dir))


def buy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.buy_counts(analysis_from(spark, data_dir))


def signal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.signal_distribution(analysis_from(spark, data_dir))


def best_performer(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.best(symbol_performance(spark, data_dir), "return_pct", largest=True)


def worst_performer(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.best(symbol_performance(spark, data_dir), "return_pct", largest=False)


def most_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.best(buy_counts(spark, data_dir), "buys", largest=True)


def return_volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.ranking(per_symbol_stats(spark, data_dir))


def overview_gauge_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.gauge_bounds(per_symbol_stats(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview page in one row, from one pass over per-symbol summaries."""
    return overview_row(per_symbol_stats(spark, data_dir))


def overview_row(per: DataFrame) -> DataFrame:
    best_s = F.min_by("symbol", F.struct(-F.col("return_pct"), F.col("symbol")))
    worst_s = F.min_by("symbol", F.struct(F.col("return_pct"), F.col("symbol")))
    buys_key = F.struct(-F.col("buys"), F.col("symbol"))
    return per.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_records"),
        best_s.alias("best_symbol"),
        F.max("return_pct").alias("best_return_pct"),
        worst_s.alias("worst_symbol"),
        F.min("return_pct").alias("worst_return_pct"),
        F.avg("volatility_pct").alias("avg_volatility_pct"),
        F.min_by(F.when(F.col("buys") > 0, F.col("symbol")),
                 F.when(F.col("buys") > 0, buys_key)).alias("most_buys_symbol"),
        F.max(F.when(F.col("buys") > 0, F.col("buys"))).alias("most_buys"),
        F.coalesce(F.sum("buys"), F.lit(0)).cast("long").alias("buy_rows"),
        F.coalesce(F.sum("holds"), F.lit(0)).cast("long").alias("hold_rows"),
        F.coalesce(F.sum("sells"), F.lit(0)).cast("long").alias("sell_rows"),
    )


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed return and Buy activity by sector of the ticker universe; symbols
    missing from the universe or without a sector form the NULL group."""
    stats = per_symbol_stats(spark, data_dir)
    sectors = read_tickers(spark, data_dir).select("symbol", "sector")
    return stats.join(sectors, "symbol", "left").groupBy("sector").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.avg("return_pct").alias("avg_return_pct"),
        F.sum("buys").cast("long").alias("buy_rows"),
    )


def dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored size of the analysis table's data files, in MiB, after bringing
    the table up to date with the feed."""
    return stored_size(spark, store_analysis(spark, data_dir))


# Percentiles reported for risk summaries.
RETURN_PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_return_percentiles(spark: SparkSession, data_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of report returns per symbol (rank error about
    1/accuracy of the count), from a mergeable quantile sketch per symbol."""
    returns = add_pct_return(canonical_from(spark, data_dir)).where(
        F.col("pct_return").isNotNull())
    ps = F.array(*[F.lit(p) for p in RETURN_PERCENTILES])
    per = returns.groupBy("symbol").agg(
        F.percentile_approx("pct_return", ps, accuracy).alias("v"))
    return per.select("symbol", F.posexplode("v").alias("i", "value")).select(
        "symbol", ps[F.col("i")].alias("p"), "value")


def approx_symbols_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols delivering a bar per session date, from a
    HyperLogLog++ sketch per date (relative standard deviation ``rsd``)."""
    from barflow.sources.tables import read_daily_bars

    return read_daily_bars(spark, data_dir).groupBy("trade_date").agg(
        F.approx_count_distinct("symbol", rsd).alias("symbols"))
