"""Stored tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def positions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored position reports (`ais_positions`)."""
    return read_table(spark, folder, "ais_positions")
