"""Where vessels were between their reports: time spent in grid cells, positions at even times, and clean tracks.

A leg joins a report to the vessel's next one.  Legs that last 20 minutes or more are reporting gaps, and legs faster than
80 knots come from wrong positions; nothing is assumed about the vessel's way in either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakewatch.functions.geo import haversine_m
from wakewatch.functions.grid import DEFAULT_GRID, Grid
from wakewatch.operators.reports import UNAVAILABLE_CODES, month_of
from wakewatch.operators.tracks import DEFAULT_CHUNK_SECONDS, chunk_of, with_previous

GAP_SECONDS = 1200
# 80 knots in metres a second: no vessel is faster.
TOP_SPEED = 80 * 1852 / 3600


def has_position(lon: str = "lon", lat: str = "lat") -> Column:
    """Whether a report holds a place on earth, not the codes 181 and 91."""
    return (F.abs(F.col(lon)) <= 180) & (F.abs(F.col(lat)) <= 90)


def _too_fast(a: Column, b: Column) -> Column:
    """Whether the way from report `a` to the later report `b` takes more than 80 knots."""
    return haversine_m(a["lat"], a["lon"], b["lat"], b["lon"]) > F.lit(TOP_SPEED) * (b["ts"] - a["ts"])


def _known_way(a: Column, b: Column) -> Column:
    """Whether the vessel's way between two successive reports can be filled in."""
    return (b["ts"] - a["ts"] < GAP_SECONDS) & ~_too_fast(a, b)


def _crossings(a: Column, b: Column) -> Column:
    """Fractions of the way from `a` to `b` at which it passes whole numbers."""
    first, last = F.ceil(F.least(a, b)), F.floor(F.greatest(a, b))
    return F.when((a != b) & (first <= last), F.transform(F.sequence(first, last), lambda k: (k - a) / (b - a))).otherwise(F.array().cast("array<double>"))


def vessel_hours_per_cell(pos: DataFrame, grid: Grid = DEFAULT_GRID, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Vessel hours in each grid cell by UTC month: `month, grid_id, hours`.

    A vessel moves evenly along a straight line in the grid from one report to the next, and each cell on the line gets the
    time spent in it, so the hours add up to the length of all legs with a known way.  A leg belongs to the month it ends in.
    """
    p = with_previous(pos.where(has_position()).select("id", "mmsi", "ts", "lat", "lon"), "mmsi", ["ts", "lat", "lon"], chunk_seconds)
    a, b = F.col("prev"), F.struct("ts", "lat", "lon")
    (ax, ay), (bx, by) = grid.place(a["lon"], a["lat"]), grid.place(F.col("lon"), F.col("lat"))
    legs = p.where((F.col("ts") > a["ts"]) & _known_way(a, b)).select(
        month_of(F.col("ts")).alias("month"), (F.col("ts") - a["ts"]).cast("double").alias("seconds"),
        ax.alias("ax"), ay.alias("ay"), bx.alias("bx"), by.alias("by"),
    )
    ax, ay, bx, by, seconds = (F.col(c) for c in ("ax", "ay", "bx", "by", "seconds"))

    def stay(start: Column, end: Column) -> Column:
        middle = (start + end) / 2
        cell = F.floor(ax + middle * (bx - ax)) + F.lit(grid.width) * F.floor(ay + middle * (by - ay))
        return F.struct(cell.cast("int").alias("grid_id"), ((end - start) * seconds).alias("seconds"))

    cuts = F.col("cuts")
    pieces = F.zip_with(F.slice(cuts, 1, F.size(cuts) - 1), F.slice(cuts, 2, F.size(cuts) - 1), stay)
    one_cell = (F.floor(ax) == F.floor(bx)) & (F.floor(ay) == F.floor(by))
    cut = F.when(~one_cell, F.array_sort(F.concat(F.array(F.lit(0.0), F.lit(1.0)), _crossings(ax, bx), _crossings(ay, by))))
    stays = legs.withColumn("cuts", cut).select("month", F.explode(F.when(one_cell, F.array(stay(F.lit(0.0), F.lit(1.0)))).otherwise(pieces)).alias("s"))
    return stays.where("s.seconds > 0").groupBy("month", "s.grid_id").agg((F.sum("s.seconds") / 3600).alias("hours"))


def resample_tracks(pos: DataFrame, step: int = 600, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Each vessel's position at every full `step` seconds: `mmsi, t, lon, lat`.

    Positions change evenly between reports; nothing is filled in where the way is unknown.  Of several reports at one time
    the first received counts, and vessel 0, a lost id, is left out.
    """
    known = pos.where(has_position() & (F.col("mmsi") != 0))
    one = known.groupBy("mmsi", "ts").agg(F.min("id").alias("id"), F.min_by(F.struct("lon", "lat"), "id").alias("p"))
    p = with_previous(one.select("id", "mmsi", "ts", "p.lon", "p.lat"), "mmsi", ["ts", "lon", "lat"], chunk_seconds)
    a, ts = F.col("prev"), F.col("ts")
    before = F.when(_known_way(a, F.struct("ts", "lat", "lon")), a["ts"]).otherwise(ts - 1)
    first, last = (F.floor(before / step) + 1) * step, F.floor(ts / step) * step
    marks = p.withColumn("first", first).withColumn("last", last).where("first <= last")
    marks = marks.withColumn("t", F.explode(F.sequence("first", "last", F.lit(step).cast("long"))))
    part = (F.col("t") - a["ts"]) / (ts - a["ts"])

    def at(c: str) -> Column:
        return F.when(F.col("t") == ts, F.col(c)).otherwise(a[c] + part * (F.col(c) - a[c])).alias(c)

    return marks.select("mmsi", "t", at("lon"), at("lat"))


def judge_positions(pos: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Every report, unchanged, with `reason`: why it is no use for maps and distances, or null.

    The first that applies: `no_vessel` (no nine-digit vessel id), `no_position`, `repeat` (received before with the same
    values) and `jump` (out of reach from both of the vessel's neighbouring reports among those left).
    """
    others = [c for c in pos.columns if c != "id"]
    values = F.struct(*others)
    chunked = pos.withColumn("_chunk", chunk_of(F.col("ts"), chunk_seconds))
    received = Window.partitionBy("mmsi", "_chunk").orderBy("ts", *[c for c in others if c not in ("mmsi", "ts")], "id")
    before = F.lag(values).over(received)
    first = chunked.withColumn("_repeat", before.isNotNull() & before.eqNullSafe(values)).withColumn(
        "reason",
        F.when(~F.coalesce(F.col("mmsi").between(100_000_000, 999_999_999), F.lit(False)), "no_vessel")
        .when(~F.coalesce(has_position(), F.lit(False)), "no_position")
        .when(F.col("_repeat"), "repeat"),
    ).drop("_repeat")
    place = F.struct("ts", "lat", "lon")
    edges = first.where("reason is null").groupBy("mmsi", "_chunk").agg(
        F.min_by(place, F.struct("ts", "id")).alias("_first"), F.max_by(place, F.struct("ts", "id")).alias("_last")
    )
    chunks = Window.partitionBy("mmsi").orderBy("_chunk")
    edges = edges.select("mmsi", "_chunk", F.lag("_last").over(chunks).alias("_earlier"), F.lead("_first").over(chunks).alias("_later"))
    left = first.withColumn("_left", F.col("reason").isNull())
    w = Window.partitionBy("mmsi", "_chunk", "_left").orderBy("ts", "id")
    near = left.withColumn("_prev", F.lag(place).over(w)).withColumn("_next", F.lead(place).over(w)).join(edges, ["mmsi", "_chunk"], "left")
    a, b = F.coalesce("_prev", "_earlier"), F.coalesce("_next", "_later")
    jump = F.col("_left") & _too_fast(a, place) & _too_fast(place, b)
    return near.select(*pos.columns, F.when(jump, "jump").otherwise(F.col("reason")).alias("reason"))


def known_values(columns: list[str]) -> dict[str, Column]:
    """Each column of a report, with null in place of the "not available" codes of speed, course, heading and turn."""
    codes = {field: code for field, code in UNAVAILABLE_CODES if field not in ("lon", "lat")}
    return {c: F.when(F.col(c) != codes[c], F.col(c)) if c in codes else F.col(c) for c in columns}
