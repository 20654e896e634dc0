"""Delimited text exports (tab, semicolon or comma separated) with a header line and a known schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakewatch.schema import POSITION_SCHEMA


def read_delimited(spark: SparkSession, path: str, schema: T.StructType = POSITION_SCHEMA, sep: str = "\t") -> DataFrame:
    """Read delimited files with a header line, typing columns by `schema` (header names are not used).

    Empty fields read as null; malformed values fail the read instead of silently becoming null.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .schema(schema)
        .csv(path)
    )


def read_points_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless comma-separated points, longitude first; extra columns are ignored."""
    raw = spark.read.option("header", False).option("mode", "DROPMALFORMED").csv(path)
    return raw.select(F.col("_c0").try_cast("double").alias("lon"), F.col("_c1").try_cast("double").alias("lat")).where(
        F.col("lon").isNotNull() & F.col("lat").isNotNull()
    )
