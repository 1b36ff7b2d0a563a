"""lodestar: batch and streaming analytics over retail, rating, people, weather,
text and graph tables, written as Spark DataFrame jobs.

Every public job is a plain function from DataFrames to a DataFrame, so Catalyst
plans the whole query, filters and column pruning reach the Parquet scan, and the
work stays distributed. Each job also has a ``run_*`` companion that takes a
``SparkSession`` and a folder of Parquet tables.
"""

__version__ = "0.1.0"
