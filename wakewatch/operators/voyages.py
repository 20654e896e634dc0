"""Voyages: what a vessel does between one port call and the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakewatch.functions.geo import haversine_m
from wakewatch.functions.grid import grid_id
from wakewatch.operators.static import clean_destination
from wakewatch.operators.tracks import DEFAULT_CHUNK_SECONDS, local_window, with_latest, with_previous


def vessel_voyages(pos: DataFrame, cells: DataFrame, static: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Voyages from the last report in port to the next arrival, with distance, duration and declared destination.

    Reports are first added up in pieces, cut at departures and at the borders of time chunks.  The departures up to a piece
    tell which voyage it belongs to, and the arrivals before it whether a port call came first.  Stays in port count for
    nothing.  The destination is the latest one declared up to the arrival.
    """
    zone = cells.select("grid_id").distinct().withColumn("in_port", F.lit(True))
    g = pos.select("id", "mmsi", "ts", "lat", "lon", grid_id("lon", "lat").alias("grid_id")).join(zone, "grid_id", "left")
    g = g.withColumn("in_port", F.coalesce("in_port", F.lit(False)))
    p = with_previous(g, "mmsi", ["id", "ts", "lat", "lon", "grid_id", "in_port"], chunk_seconds).where(F.col("prev").isNotNull())
    p = p.withColumn("arrives", F.col("in_port") & ~F.col("prev.in_port")).withColumn("departs", ~F.col("in_port") & F.col("prev.in_port"))

    def only(flag: str, column: str, name: str):
        return F.max(F.when(F.col(flag), F.col(column))).alias(name)

    metres = haversine_m(F.col("prev.lat"), F.col("prev.lon"), F.col("lat"), F.col("lon"))
    upto = local_window("mmsi").rowsBetween(Window.unboundedPreceding, 0)
    pieces = p.withColumn("piece", F.count(F.when(F.col("departs"), 1)).over(upto)).groupBy("mmsi", "_chunk", "piece").agg(
        only("departs", "prev.id", "start_id"), only("departs", "prev.ts", "start_ts"), only("departs", "prev.grid_id", "from_grid_id"),
        only("arrives", "id", "end_id"), only("arrives", "ts", "ts"), only("arrives", "grid_id", "to_grid_id"),
        F.sum(F.when(F.col("arrives") | ~F.col("in_port"), metres)).alias("distance_m"),
    )
    so_far = Window.partitionBy("mmsi").orderBy("_chunk", "piece")
    numbered = pieces.select(
        "*", F.count("start_id").over(so_far).alias("departures"),
        F.count("end_id").over(so_far.rowsBetween(Window.unboundedPreceding, -1)).alias("calls"),
    )
    fields = ["start_id", "start_ts", "from_grid_id", "end_id", "ts", "to_grid_id"]
    voyages = numbered.groupBy("mmsi", "departures").agg(
        *[F.max(c).alias(c) for c in fields], F.max(F.when(F.col("start_id").isNotNull(), F.col("calls"))).alias("calls"),
        F.sum("distance_m").alias("distance_m"),
    ).where("calls > 0 and end_id is not null")
    declared = static.select(
        F.col("sourcemmsi").alias("mmsi"), F.col("t").alias("ts"), F.col("static_id").alias("id"), clean_destination(F.col("destination")).alias("value")
    ).where("value is not null")
    return with_latest(voyages, declared, "mmsi", chunk_seconds).select(
        "mmsi", "start_id", "start_ts", "from_grid_id", "end_id", F.col("ts").alias("end_ts"), "to_grid_id",
        (F.col("ts") - F.col("start_ts")).alias("duration_s"), "distance_m", F.col("latest").alias("destination"),
    )
