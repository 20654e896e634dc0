"""Zones given as grid cells: port cells and protected-area cells, and the reports in or out of them.

A zone is a small distinct table of cell ids.  Membership is an equi-join on `grid_id`: a left anti join
drops reports in port cells, a left semi join keeps reports in protected-area cells.  Spark broadcasts a zone
table if its measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakewatch.functions.grid import grid_id

def zone_cells(points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Distinct cells of a point layer (ports, site centroids): `grid_id`."""
    return points.select(grid_id(lon, lat).alias("grid_id")).distinct()


def port_cells(ports: DataFrame) -> DataFrame:
    """Cells holding at least one port: `grid_id, n_ports`."""
    return ports.groupBy(grid_id("lon", "lat").alias("grid_id")).agg(F.count(F.lit(1)).alias("n_ports"))


def protected_area_cells(sites: DataFrame) -> DataFrame:
    """Cells holding a protected site's centroid: `grid_id, n_sites`; outlines are ignored."""
    return sites.groupBy(grid_id("centroid_lon", "centroid_lat").alias("grid_id")).agg(
        F.count(F.lit(1)).alias("n_sites")
    )


def grid_positions(pos: DataFrame) -> DataFrame:
    """Every report with its `grid_id`, all columns unchanged."""
    return pos.withColumn("grid_id", grid_id("lon", "lat"))


def far_from_ports(pos: DataFrame, cells: DataFrame) -> DataFrame:
    """Reports whose cell holds no port (cell equality, not distance), with `grid_id`."""
    zone = cells.select("grid_id").distinct()
    gp = pos if "grid_id" in pos.columns else grid_positions(pos)
    return gp.join(zone, "grid_id", "left_anti").select(*pos.columns, *([] if "grid_id" in pos.columns else ["grid_id"]))


def protected_area_entries(pos: DataFrame, cells: DataFrame) -> DataFrame:
    """One `protected_area` event per report made in a protected-area cell."""
    zone = cells.select("grid_id").distinct()
    gp = pos if "grid_id" in pos.columns else grid_positions(pos)
    return gp.join(zone, "grid_id", "left_semi").select(
        F.lit("protected_area").alias("event_type"), "mmsi", "grid_id", "lat", "lon",
        F.col("ts").alias("ts_start"), F.col("ts").alias("ts_end"),
        F.col("id").alias("id_start"), F.col("id").alias("id_end"),
        F.lit(1).alias("n_points"), F.lit(None).cast("double").alias("measure"),
    )
