"""Voyages, vessel hours, resampled tracks, clean positions and close approaches on made-up tracks and at chunk borders."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from brute import grid
from compare import duckdb_rows, same_rows
from positions import make_positions
from wakewatch.functions.grid import Grid
from wakewatch.operators import movement as M
from wakewatch.operators.approaches import close_approaches
from wakewatch.operators.voyages import vessel_voyages
from wakewatch.operators.zones import port_cells
from wakewatch.plans.reference_sql import REFERENCE_SQL


def metres(a, b):
    pa, pb = math.radians(a["lat"]), math.radians(b["lat"])
    h = math.sin((pb - pa) / 2) ** 2 + math.cos(pa) * math.cos(pb) * math.sin(math.radians(b["lon"] - a["lon"]) / 2) ** 2
    return 2 * 6371000 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


@pytest.mark.parametrize("chunk_seconds", [900, 10**9])
def test_results_do_not_depend_on_the_chunk_length(spark, data_dir, chunk_seconds):
    folder = os.path.join(data_dir, "odd")
    pos, ports, static = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("ais_positions", "port_points", "ais_static"))
    known = M.judge_positions(pos, chunk_seconds).where("reason is null").select(*[c.alias(n) for n, c in M.known_values(pos.columns).items()])
    found = {
        "vessel_voyages": vessel_voyages(pos, port_cells(ports), static, chunk_seconds),
        "vessel_hours_per_cell": M.vessel_hours_per_cell(pos, chunk_seconds=chunk_seconds),
        "clean_positions": known,
    }
    for name, df in found.items():
        cols, ref = duckdb_rows(REFERENCE_SQL[name], folder)
        ok, extra, missing = same_rows([tuple(r) for r in df.select(*cols).collect()], ref)
        assert ok, (name, extra, missing)


def test_vessel_hours_follow_the_way_through_the_grid(spark):
    rng = random.Random(5)
    track = [{"mmsi": 1, "lon": -4.5 + rng.uniform(-0.02, 0.02), "lat": 48.3 + rng.uniform(-0.02, 0.02), "ts": 1000 * k} for k in range(12)]
    got = {r.grid_id: r.hours * 3600 for r in M.vessel_hours_per_cell(make_positions(spark, track)).collect()}
    walked, steps = {}, 20_000
    for a, b in zip(track, track[1:]):
        for k in range(steps):
            part = (k + 0.5) / steps
            cell = grid(a["lon"] + part * (b["lon"] - a["lon"]), a["lat"] + part * (b["lat"] - a["lat"]))
            walked[cell] = walked.get(cell, 0) + 1000 / steps
    assert sum(got.values()) == pytest.approx(11_000)
    assert all(abs(got.get(c, 0) - walked.get(c, 0)) < 1 for c in got.keys() | walked.keys())


def test_no_time_is_spent_in_gaps_and_jumps(spark):
    # Made-up legs: 600 seconds at rest, a gap of 1200 seconds, a jump of two degrees, and two reports at one time.
    track = [{"ts": 0}, {"ts": 600}, {"ts": 1800}, {"ts": 1900, "lat": 50.3}, {"ts": 1900, "lat": 50.3}]
    pos = make_positions(spark, track)
    assert [r.hours for r in M.vessel_hours_per_cell(pos).collect()] == [pytest.approx(1 / 6)]
    assert sorted(r.t for r in M.resample_tracks(pos).collect()) == [0, 600, 1800]


def test_judged_reports_keep_every_row_once(spark, data_dir):
    pos = spark.read.parquet(os.path.join(data_dir, "odd", "ais_positions.parquet"))
    judged = M.judge_positions(pos)
    assert judged.drop("reason").exceptAll(pos).count() == 0 and judged.count() == pos.count()


def test_reasons_apply_in_order(spark):
    ship = 228_000_001
    rows = [
        {"mmsi": 0, "lat": 91.0}, {"mmsi": ship, "lat": 91.0}, {"mmsi": ship, "ts": 100, "speed": None}, {"mmsi": ship, "ts": 100, "speed": None},
        {"mmsi": ship, "ts": 200, "lat": 60.0}, {"mmsi": ship, "ts": 300}, {"mmsi": ship, "ts": 400, "lat": 60.0},
    ]
    got = {r.id: r.reason for r in M.judge_positions(make_positions(spark, rows), chunk_seconds=100).collect()}
    # The report at 300 lies between two far ones, so it is as much out of reach as the one before; the last one never is.
    assert got == {0: "no_vessel", 1: "no_position", 2: None, 3: "repeat", 4: "jump", 5: "jump", 6: None}


@pytest.mark.parametrize("busy", [1, 2000])
def test_close_approaches_equal_all_pairs(spark, busy):
    rng = random.Random(11)
    # Made-up traffic around midnight at the date line, near the pole and off a coast, with repeats, a lost id and slow vessels.
    places = [(179.999, 10.0), (-179.999, 10.0), (30.0, 89.999), (-150.0, 89.999), (-4.5, 48.3)]
    rows = []
    for k in range(400):
        lon, lat = rng.choice(places)
        lon = lon + rng.uniform(-0.01, 0.01)
        rows.append({"id": k, "mmsi": rng.randrange(12), "ts": 86_400 + rng.randrange(-200, 200), "speed": rng.choice([None, 1, 5, 9, 60]),
                     "lon": lon - 360 if lon > 180 else lon + 360 if lon < -180 else lon, "lat": min(90.0, lat + rng.uniform(-0.01, 0.01))})
    rows += [dict(r, id=r["id"] + 1000) for r in rows[:100]]
    best = {}
    moving = [r for r in rows if r["mmsi"] and r["speed"] in (5, 9)]
    for a in moving:
        for b in moving:
            if a["mmsi"] < b["mmsi"] and abs(a["ts"] - b["ts"]) <= 30 and metres(a, b) < 500:
                ts = max(a["ts"], b["ts"])
                key = (a["mmsi"], b["mmsi"], ts // 86_400)
                best[key] = min(best.get(key, (math.inf, 0)), (metres(a, b), ts))
    got = close_approaches(make_positions(spark, rows), busy=busy).withColumn("d", F.datediff("day", F.lit("1970-01-01"))).collect()
    assert len(best) > 20 and len(got) == len(best)
    assert all(best[r.mmsi_a, r.mmsi_b, r.d] == (pytest.approx(r.min_m, abs=1e-6), r.closest_ts) for r in got)


def test_a_grid_can_tell_east_from_west(spark):
    world = Grid(origin_lon=180.0, origin_lat=90.0, cell_lon=0.01, cell_lat=0.01, width=36_000, mirrored=False)
    df = spark.createDataFrame([(-4.5, 48.3), (4.5, 48.3)], "lon double, lat double")
    west, east = (r[0] for r in df.select(world.cell("lon", "lat")).collect())
    assert east - west == 900
