"""Reading the input tables of a data folder.

A data folder holds one Parquet file or folder per table, named
``<table>.parquet``. Readers only name the table; Spark prunes the columns
and pushes filters into the scan from the plan that uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
