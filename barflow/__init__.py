"""barflow: daily price-bar analytics on Spark.

The library turns landed quote responses and bar feeds into a canonical bar
table, computes technical indicators and Buy/Sell/Hold signals, resamples
histories, ranks symbols and backtests ATR-based trades, all as DataFrame
transformations that run over every symbol at once.
"""

__version__ = "0.1.0"
