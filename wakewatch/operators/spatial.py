"""Point-in-polygon joins of reports and ports with fishing zones, protected sites and coastline.

Polygons are covered with cells (`wakewatch.operators.covers`), and a point joins the cells that hold it.  So it meets
only polygons near it, and of those only the edges in its own cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakewatch.functions.geo import odd_crossings
from wakewatch.operators.covers import cell_keys, polygon_cells
from wakewatch.operators.tracks import global_row_numbers


def _inside(cells: DataFrame, lon: Column, lat: Column) -> Column:
    """Whether a point in a cell lies in the polygon: within the outer ring's part and in no hole's."""
    in_hole = F.exists(cells["holes"], lambda edges: odd_crossings(edges, lon, lat))
    return (cells["edges"].isNull() | odd_crossings(cells["edges"], lon, lat)) & ~in_hole


def points_in_polygons(points: DataFrame, polys: DataFrame, id_cols: list[str], lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Points with the ids of each polygon that contains them; a point in no polygon gives no row."""
    cells = polygon_cells(polys, id_cols)
    placed = points.withColumn("_cell", F.explode(F.array(*cell_keys(F.col(lon), F.col(lat)))))
    return placed.join(cells, (placed["_cell"] == cells["cell"]) & _inside(cells, placed[lon], placed[lat])).drop("_cell", "cell", "edges", "holes")


def points_outside_polygons(points: DataFrame, polys: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Points that no polygon contains."""
    cells = polygon_cells(polys, [])
    for key in cell_keys(points[lon], points[lat]):
        points = points.join(cells, (key == cells["cell"]) & _inside(cells, points[lon], points[lat]), "left_anti")
    return points


def positions_in_fishing_areas(pos: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per (report, fishing zone containing it)."""
    return points_in_polygons(pos.select("id", "mmsi", "ts", "lon", "lat"), zones, ["zone_id"]).select(
        "id", "mmsi", "ts", "lon", "lat", "zone_id"
    )


def fishing_zone_monthly_traffic(pos: DataFrame, zones: DataFrame) -> DataFrame:
    """Per fishing zone and UTC month: reports inside it and distinct vessels."""
    from wakewatch.operators.reports import month_of

    inside = positions_in_fishing_areas(pos, zones)
    return inside.groupBy("zone_id", month_of(F.col("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.countDistinct("mmsi").alias("n_vessels")
    )


def ports_in_protected_areas(ports: DataFrame, sites: DataFrame) -> DataFrame:
    """(port, site) pairs with the port inside the site's outline."""
    return points_in_polygons(
        ports.select("port_id", "libelle_po", "lon", "lat"), sites.select("sitecode", "sitename", "rings"),
        ["sitecode", "sitename"],
    ).select("port_id", "libelle_po", "sitecode", "sitename")


def positions_at_sea(pos: DataFrame, land: DataFrame) -> DataFrame:
    """Reports inside no coastline polygon (a point in a lake hole is at sea)."""
    return points_outside_polygons(pos, land)


def protected_site_visits(pos: DataFrame, sites: DataFrame) -> DataFrame:
    """Visits: maximal stretches of adjacent track reports all inside one protected site's outline.

    Track order comes from global row numbers (chunked, see `tracks.global_row_numbers`).  A visit starts
    at an inside report whose predecessor is not inside the same site and ends at one whose successor is
    not; both tests are equi-joins on `(mmsi, sitecode, row number)`, which spread a busy vessel's rows.
    """
    g = global_row_numbers(pos.select("id", "mmsi", "ts", "lon", "lat"), "mmsi").drop("_chunk")
    inside = points_in_polygons(g, sites.select("sitecode", "rings"), ["sitecode"]).select(
        "mmsi", "sitecode", "id", "ts", "_g"
    )
    keys = ["mmsi", "sitecode", "_g"]
    shifted_fwd = inside.select("mmsi", "sitecode", (F.col("_g") + 1).alias("_g"))
    shifted_back = inside.select("mmsi", "sitecode", (F.col("_g") - 1).alias("_g"))
    starts = inside.join(shifted_fwd, keys, "left_anti")
    ends = inside.join(shifted_back, keys, "left_anti")
    # Starts and ends alternate along a track: the k-th start of (mmsi, site) closes at its k-th end.
    s = starts.withColumn("_k", F.row_number().over(Window.partitionBy("mmsi", "sitecode").orderBy("_g")))
    e = ends.select(
        "mmsi", "sitecode", F.col("id").alias("id_end"), F.col("ts").alias("ts_end"), F.col("_g").alias("_ge")
    ).withColumn("_k", F.row_number().over(Window.partitionBy("mmsi", "sitecode").orderBy("_ge")))
    return s.join(e, ["mmsi", "sitecode", "_k"], "inner").select(
        "mmsi", "sitecode", F.col("id").alias("id_start"), F.col("ts").alias("ts_start"), "id_end", "ts_end",
        (F.col("_ge") - F.col("_g") + 1).alias("n_points"),
    )
