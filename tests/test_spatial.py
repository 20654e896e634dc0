"""Point-in-polygon joins against a plain Python even-odd test."""

import math
import os

from pyspark.sql import functions as F

from wakewatch.operators import spatial as SP
from wakewatch.operators.covers import cell_keys, polygon_cells


def inside_ring(ring, x, y):
    c = False
    for a, b in zip(ring[:-1], ring[1:]):
        if (a["lat"] > y) != (b["lat"] > y):
            if x < a["lon"] + (y - a["lat"]) * (b["lon"] - a["lon"]) / (b["lat"] - a["lat"]):
                c = not c
    return c


def inside(rings, x, y):
    return inside_ring(rings[0], x, y) and not any(inside_ring(h, x, y) for h in rings[1:])


def test_points_in_polygons_match_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    pos = spark.read.parquet(f"{folder}/ais_positions.parquet")
    zones = spark.read.parquet(f"{folder}/fishing_zones.parquet")
    land = spark.read.parquet(f"{folder}/coast_polygons.parquet")
    pts = [(r["id"], r["lon"], r["lat"]) for r in pos.select("id", "lon", "lat").collect()]
    zl = [(r["zone_id"], [list(x) for x in r["rings"]]) for r in zones.collect()]
    exp = {(i, z) for i, x, y in pts for z, rings in zl if inside(rings, x, y)}
    got = {(r["id"], r["zone_id"]) for r in SP.positions_in_fishing_areas(pos, zones).collect()}
    assert got == exp
    ll = [[list(x) for x in r["rings"]] for r in land.collect()]
    sea = {i for i, x, y in pts if not any(inside(rings, x, y) for rings in ll)}
    assert {r["id"] for r in SP.positions_at_sea(pos, land).collect()} == sea


def test_outline_of_many_vertices_over_many_degrees(spark):
    """A round island of 50,000 vertices and 10 degrees radius, with a round lake of 2 degrees in it."""
    def ring(radius, n):
        turns = [2 * math.pi * k / n for k in range(n)]
        points = [(radius * math.cos(a), 40 + radius * math.sin(a)) for a in turns]
        return [*points, points[0]]

    land = spark.createDataFrame([(1, [ring(10, 50_000), ring(2, 1_000)])], "land_id int, rings array<array<struct<lon double, lat double>>>")
    cells = polygon_cells(land, ["land_id"]).selectExpr("count(*) n", "sum(size(edges))", "count_if(edges is null) inside").first()
    assert cells[0] < 12_000 and cells[1] < 90_000 and cells[2] > 1_000
    points = [(k, 0.37 * (k % 67) - 12, 28.1 + 0.41 * (k // 67)) for k in range(67 * 60)]
    far = {k: math.hypot(x, y - 40) for k, x, y in points}
    assert all(abs(d - r) > 1e-6 for d in far.values() for r in (2, 10))
    got = SP.positions_at_sea(spark.createDataFrame(points, "id int, lon double, lat double"), land)
    assert sorted(r.id for r in got.collect()) == [k for k, d in far.items() if d > 10 or d < 2]


def test_points_meet_only_polygons_near_them(spark):
    """10,000 small squares side by side on one latitude, and a point in each: of all pairs, few share a cell."""
    squares = []
    for k in range(10_000):
        x = -180 + 0.036 * k
        squares.append((k, [[(x, 48.001), (x + 0.02, 48.001), (x + 0.02, 48.021), (x, 48.021), (x, 48.001)]]))
    zones = spark.createDataFrame(squares, "zone int, rings array<array<struct<lon double, lat double>>>")
    points = spark.createDataFrame([(k, -180 + 0.036 * k + 0.01 + 0.015 * (k % 2), 48.01) for k in range(10_000)], "id int, lon double, lat double")
    found = sorted(tuple(r) for r in SP.points_in_polygons(points, zones, ["zone"]).select("id", "zone").collect())
    assert found == [(k, k) for k in range(0, 10_000, 2)]
    placed = points.select(F.explode(F.array(*cell_keys(F.col("lon"), F.col("lat")))).alias("cell"))
    assert placed.join(polygon_cells(zones, ["zone"]), "cell").count() < 40_000


def test_odd_outlines(spark):
    """Made-up outlines: corners on cell borders, touching holes, a hole that fills cells, a flat ring and none at all."""
    def ring(*corners):
        return [*corners, corners[0]]

    shapes = {
        "square": [ring((0.0, 0.0), (45.0, 0.0), (45.0, 45.0), (0.0, 45.0)), ring((10.0, 10.0), (30.0, 10.0), (30.0, 30.0), (10.0, 30.0)), ring((30.0, 30.0), (31.0, 30.0), (31.0, 31.0))],
        "bow": [ring((-20.0, -20.0), (-10.0, -10.0), (-10.0, -20.0), (-20.0, -10.0))],
        "comb": [ring(*[(x / 10, -5.0 if x % 2 else 5.0) for x in range(60)], (6.0, -9.0), (0.0, -9.0))],
        "flat": [ring((1.0, 1.0), (2.0, 1.0))], "none": [],
    }
    zones = spark.createDataFrame(list(shapes.items()), "zone string, rings array<array<struct<lon double, lat double>>>")
    points = [(k, -22 + 1.37 * (k % 53) + 0.001, -21 + 1.29 * (k // 53) + 0.0007) for k in range(53 * 53)]
    as_dicts = {name: [[{"lon": x, "lat": y} for x, y in r] for r in rings] for name, rings in shapes.items() if rings}
    expected = sorted((k, name) for k, x, y in points for name, rings in as_dicts.items() if inside(rings, x, y))
    df = spark.createDataFrame(points, "id int, lon double, lat double")
    assert sorted(tuple(r) for r in SP.points_in_polygons(df, zones, ["zone"]).select("id", "zone").collect()) == expected
    assert SP.points_outside_polygons(df, zones).count() == len(points) - len({k for k, _ in expected})


def test_visits_are_maximal_stretches(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    pos = spark.read.parquet(f"{folder}/ais_positions.parquet")
    sites = spark.read.parquet(f"{folder}/protected_sites.parquet")
    sl = [(r["sitecode"], [list(x) for x in r["rings"]]) for r in sites.collect()]
    tracks = {}
    for r in pos.collect():
        tracks.setdefault(r["mmsi"], []).append(r)
    exp = set()
    for m, rows in tracks.items():
        rows.sort(key=lambda r: (r["ts"], r["id"]))
        for code, rings in sl:
            run = []
            for r in rows + [None]:
                if r is not None and inside(rings, r["lon"], r["lat"]):
                    run.append(r)
                elif run:
                    exp.add((m, code, run[0]["id"], run[-1]["id"], len(run)))
                    run = []
    got = {(r["mmsi"], r["sitecode"], r["id_start"], r["id_end"], r["n_points"])
           for r in SP.protected_site_visits(pos, sites).collect()}
    assert got == exp


def test_zone_cells_from_points_file(spark, tmp_path):
    from wakewatch.functions.grid import DEFAULT_GRID
    from wakewatch.operators.zones import zone_cells
    from wakewatch.sources.delimited import read_points_csv

    # Made-up point file: longitude first, an extra column, a repeated cell and a junk line.
    p = tmp_path / "points.csv"
    p.write_text("-4.4657183,48.38249,port A\n-4.4657183,48.38249\nnot,a point\n-4.3268433,48.098625\n")
    cells = sorted(r[0] for r in zone_cells(read_points_csv(spark, str(p))).collect())
    from pyspark.sql import functions as F

    exp = spark.createDataFrame([(-4.4657183, 48.38249), (-4.3268433, 48.098625)], "lon double, lat double")
    assert cells == sorted(r[0] for r in exp.select(DEFAULT_GRID.cell(F.col("lon"), F.col("lat"))).collect())
    assert cells == [795653, 885643]
