"""Readers for the Parquet tables a deployment keeps in one data folder.

Each table is ``<data_dir>/<name>.parquet``. Reads are lazy: the columns and
filters a job uses reach the Parquet scan as ``ReadSchema`` and
``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder, read lazily."""
    return spark.read.parquet(table_path(data_dir, name))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed snapshot documents: ``snapshot_id, file_path, timestamp, weather, air``."""
    return read_table(spark, data_dir, "snapshots")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing folder listing: ``file_path, modified_at, size_bytes``."""
    return read_table(spark, data_dir, "landed_files")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fetched responses: statuses and body texts per poll."""
    return read_table(spark, data_dir, "responses")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat observation store."""
    return read_table(spark, data_dir, "observations")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored history."""
    return read_table(spark, data_dir, "history")
