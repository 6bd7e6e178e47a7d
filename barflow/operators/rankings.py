"""Per-symbol return and signal statistics and their rankings.

Everything here is a grouped aggregate on ``symbol`` (partial aggregation
map-side) followed, where needed, by a one-row aggregate over the per-symbol
results, so nothing larger than one row per symbol is ever combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.sources.storage import cut_lineage


def performance(returns: DataFrame) -> DataFrame:
    """Summed (not compounded) report return per symbol, in percent; 0 for a
    symbol without any return."""
    return returns.groupBy("symbol").agg(
        (F.coalesce(F.sum("pct_return"), F.lit(0.0)) * F.lit(100.0)).alias("return_pct"))


def volatility(returns: DataFrame) -> DataFrame:
    """Sample standard deviation of report returns per symbol, in percent, not
    annualised; NULL with fewer than two returns."""
    return returns.groupBy("symbol").agg(
        (F.stddev_samp("pct_return") * F.lit(100.0)).alias("volatility_pct"))


def performance_and_volatility(returns: DataFrame) -> DataFrame:
    return returns.groupBy("symbol").agg(
        (F.coalesce(F.sum("pct_return"), F.lit(0.0)) * F.lit(100.0)).alias("return_pct"),
        (F.stddev_samp("pct_return") * F.lit(100.0)).alias("volatility_pct"),
        F.count_if(F.col("signal") == "Buy").alias("buys"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("signal") == "Hold").alias("holds"),
        F.count_if(F.col("signal") == "Sell").alias("sells"),
    )


def average_volatility(per_symbol: DataFrame) -> DataFrame:
    """Unweighted mean of per-symbol volatility, skipping NULLs."""
    return per_symbol.agg(F.avg("volatility_pct").alias("avg_volatility_pct"))


def buy_counts(analysis: DataFrame) -> DataFrame:
    """Buy bars per symbol; symbols without a Buy are absent."""
    return analysis.where(F.col("signal") == "Buy").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("buys"))


def signal_distribution(analysis: DataFrame) -> DataFrame:
    """Rows per signal, most frequent first, ties by signal."""
    return analysis.groupBy("signal").agg(F.count(F.lit(1)).alias("rows")).orderBy(
        F.desc("rows"), F.asc("signal"))


def best(per_symbol: DataFrame, value: str, largest: bool = True) -> DataFrame:
    """The symbol with the largest (or smallest) value; ties go to the first
    symbol in code-point order. One row, or none for an empty input."""
    order = F.desc(value) if largest else F.asc(value)
    return per_symbol.where(F.col(value).isNotNull()).orderBy(order, F.asc("symbol")).limit(1)


def competition_rank(df: DataFrame, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + the number of rows with a strictly larger non-NULL
    ``value`` (ties share a rank); NULL where ``value`` is NULL.

    Distributed: rows are range-partitioned on the value, so equal values
    share a partition and partitions hold consecutive value ranges; each row's
    rank is its rank inside its partition plus the row count of all
    partitions holding larger values, taken from a table with one row per
    partition. No single task ever sees all rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    present = df.where(F.col(value).isNotNull())
    # Written once so the partition ids read by both branches below agree
    # (range bounds come from sampling on each execution).
    ranged = cut_lineage(present.repartitionByRange(n, F.desc(value)).withColumn(
        "_part", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.rank().over(
        Window.partitionBy("_part").orderBy(F.desc(value))))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                        F.max(value).alias("_top"))
    # Offsets come from a table with one row per partition; partitions are
    # ordered by their largest value (higher values first).
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy(F.desc("_top")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = local.join(F.broadcast(offsets.select("_part", "_offset")), "_part").select(
        *df.columns, (F.col("_local") + F.col("_offset")).cast("long").alias(name))
    missing = df.where(F.col(value).isNull()).withColumn(name, F.lit(None).cast("long"))
    return ranked.unionByName(missing)


def ranking(per_symbol: DataFrame) -> DataFrame:
    """Competition ranks (ties share a rank) by return and by volatility."""
    base = per_symbol.select("symbol", "return_pct", "volatility_pct")
    by_return = competition_rank(base, "return_pct", "return_rank")
    by_vol = competition_rank(base.select("symbol", "volatility_pct"), "volatility_pct",
                              "volatility_rank")
    return by_return.join(by_vol.select("symbol", "volatility_rank"), "symbol").select(
        "symbol", "return_pct", "volatility_pct", "return_rank", "volatility_rank")


def gauge_bounds(per_symbol: DataFrame) -> DataFrame:
    """Axis bounds of the overview gauges: 1.1 times the extremes."""
    return per_symbol.agg(
        (F.max("return_pct") * F.lit(1.1)).alias("return_max"),
        (F.min("return_pct") * F.lit(1.1)).alias("return_min"),
        (F.max("volatility_pct") * F.lit(1.1)).alias("volatility_max"),
        (F.max(F.when(F.col("buys") > 0, F.col("buys"))) * F.lit(1.1)).alias("buys_max"),
    )
