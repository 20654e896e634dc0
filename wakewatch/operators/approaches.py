"""Vessels that pass close to each other or stay side by side.

Space and time are cut into blocks: cubes around the earth's centre, which know no poles and no date line, times a span of
seconds.  Each report stays in its own block and is also sent to every block within reach, so a pair of near reports meets in
exactly one block, the home of one of the two, wherever the borders lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakewatch.functions.geo import EARTH_RADIUS_M, haversine_m
from wakewatch.operators.movement import has_position, resample_tracks
from wakewatch.operators.reports import day_of
from wakewatch.operators.zones import far_from_ports

BLOCK = ["bx", "by", "bz", "bt"]
# Length of a block's edge in multiples of the reach: shorter edges copy more reports, longer ones compare more pairs.
EDGE = 4


def near_pairs(reports: DataFrame, seconds: int, metres: float, busy: int = 2000) -> DataFrame:
    """Pairs of reports of different vessels at most `seconds` and `metres` apart: `a`, `b` (a's mmsi is the smaller one) and `m`.

    `reports` holds `mmsi, ts, lat, lon`; repeats count once.  Blocks with more than `busy` reports are split into parts of about
    that size, each of which meets all reports within reach.
    """
    report = ["mmsi", "ts", "lat", "lon"]
    lat, lon = F.radians("lat"), F.radians("lon")
    places = reports.select(*report).distinct().select(
        "*", (EARTH_RADIUS_M * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_RADIUS_M * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_M * F.sin(lat)).alias("z"),
    )
    # A centimetre and a second more than asked for make up for rounding.
    reach = {"bx": ("x", metres + 0.01), "by": ("y", metres + 0.01), "bz": ("z", metres + 0.01), "bt": ("ts", seconds + 1)}
    home = places.select(*report, *[F.floor(F.col(c) / (EDGE * r)).alias(b) for b, (c, r) in reach.items()])
    near = places
    for b, (c, r) in reach.items():
        near = near.withColumn(b, F.explode(F.sequence(F.floor((F.col(c) - r) / (EDGE * r)), F.floor((F.col(c) + r) / (EDGE * r)))))

    parts = home.groupBy(*BLOCK).count().where(F.col("count") > busy).select(*BLOCK, F.ceil(F.col("count") / busy).alias("parts"))
    n_parts = F.coalesce("parts", F.lit(1))
    a = home.join(parts, BLOCK, "left").select(*BLOCK, F.pmod(F.xxhash64(*report), n_parts).alias("part"), F.struct(*report).alias("a"))
    b = near.join(parts, BLOCK, "left").select(*BLOCK, F.explode(F.sequence(F.lit(0).cast("long"), n_parts - 1)).alias("part"), F.struct(*report).alias("b"))
    met = a.join(b, [*BLOCK, "part"]).where((F.col("a.mmsi") < F.col("b.mmsi")) & (F.abs(F.col("a.ts") - F.col("b.ts")) <= seconds))
    return met.select("a", "b", haversine_m(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")).alias("m")).where(F.col("m") <= metres)


def close_approaches(pos: DataFrame, seconds: int = 30, metres: float = 500.0, busy: int = 2000) -> DataFrame:
    """Pairs of vessels under way that came closer than `metres` within `seconds`: `mmsi_a, mmsi_b, day, min_m, closest_ts`.

    One row for each pair and UTC day, with the smallest distance and when it was first reached.
    """
    under_way = pos.where((F.col("speed") >= 2.7) & (F.col("speed") < 50) & (F.col("mmsi") != 0) & has_position())
    close = near_pairs(under_way, seconds, metres, busy).where(F.col("m") < metres).select(
        F.col("a.mmsi").alias("mmsi_a"), F.col("b.mmsi").alias("mmsi_b"), F.greatest("a.ts", "b.ts").alias("ts"), "m"
    )
    return close.groupBy("mmsi_a", "mmsi_b", day_of(F.col("ts")).alias("day")).agg(F.min(F.struct("m", "ts")).alias("best")).select(
        "mmsi_a", "mmsi_b", "day", F.col("best.m").alias("min_m"), F.col("best.ts").alias("closest_ts")
    )


def ship_to_ship_transfers(pos: DataFrame, cells: DataFrame, metres: float = 500.0, marks: int = 3, step: int = 600) -> DataFrame:
    """Pairs of vessels that stay side by side outside port cells, as when fish, fuel or crew change ship.

    Vessels are compared at every full `step` seconds.  A meeting is an unbroken series of at least `marks` such times with both
    at most `metres` apart: its first and last time, number of times, mean distance, and the first vessel's place at the start.
    """
    at_sea = far_from_ports(resample_tracks(pos, step), cells).select("mmsi", F.col("t").alias("ts"), "lat", "lon")
    together = near_pairs(at_sea, 0, metres).select(
        F.col("a.mmsi").alias("mmsi_a"), F.col("b.mmsi").alias("mmsi_b"), F.col("a.ts").alias("t"), F.col("a.lon").alias("lon"), F.col("a.lat").alias("lat"), "m"
    )
    pair = Window.partitionBy("mmsi_a", "mmsi_b").orderBy("t")
    # Times without a break keep their distance from their place in the pair's list.
    series = together.withColumn("series", F.col("t") - step * F.row_number().over(pair))
    return series.groupBy("mmsi_a", "mmsi_b", "series").agg(
        F.min("t").alias("t_start"), F.max("t").alias("t_end"), F.count(F.lit(1)).alias("n_marks"), F.avg("m").alias("mean_m"),
        F.min_by("lon", "t").alias("lon"), F.min_by("lat", "t").alias("lat"),
    ).where(F.col("n_marks") >= marks).drop("series")
