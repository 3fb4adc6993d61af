"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskmetrics import schemas

INPUT_SCHEMAS = {
    "todo_records": schemas.TODO_LANDINGS,
    "user_records": schemas.USER_SNAPSHOTS,
    "fetch_runs": schemas.FETCH_RUNS,
    "todo_fetch_attempts": schemas.FETCH_ATTEMPTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def todo_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "todo_records")


def user_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_records")


def fetch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_runs")


def fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "todo_fetch_attempts")
