"""Composite jobs: each function takes a SparkSession and the folder holding
the landed tables, and returns the DataFrame a report or table needs."""
