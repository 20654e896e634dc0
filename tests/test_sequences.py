"""Sequence detectors against brute-force matchers, on random odd tracks cut into very small chunks."""

import random

import pytest
from brute import (
    expected_pairs,
    normalise,
)
from positions import make_positions

from wakewatch.operators import detectors as D


def random_rows(seed: int, n: int = 700):
    """Made-up tracks: few vessels and cells, equal timestamps, repeated receptions and null speeds."""
    rnd = random.Random(seed)
    rows, ts = [], {}
    cells = [(-4.5, 48.3), (-4.506, 48.3), (-4.5, 48.306)]
    for i in range(n):
        m = rnd.choice([1, 2, 3, 4])
        ts[m] = ts.get(m, 0) + rnd.choice([0, 5, 30, 60, 400, 1500])
        lon, lat = rnd.choice(cells)
        speed = rnd.choice([0.0, 0.2, 0.5, 0.7, 1.0, 3.0, 5.0, 6.0, 16.0, 22.0, 50.0, 60.0, None])
        r = {"id": i, "mmsi": m, "ts": ts[m], "lon": lon, "lat": lat, "speed": speed,
             "course": rnd.choice([0.0, 2.0, 90.0, 200.0, None]), "heading": rnd.choice([0, 3, 90, 300, 511, None])}
        rows.append(r)
        if rnd.random() < 0.05:
            rows.append(dict(r, id=n + i))
    return rows


@pytest.fixture(scope="module", params=[1, 2])
def case(request, spark):
    rows = random_rows(request.param)
    return make_positions(spark, rows), normalise(rows)


PAIRS = {
    "acceleration": (D.acceleration, lambda a, b: a["speed"] > 0.1 and (
        b["speed"] > a["speed"] if b["ts"] == a["ts"] else (b["speed"] - a["speed"]) / (b["ts"] - a["ts"]) >= 0.25)),
    "speed_change": (D.speed_change, lambda a, b: 5 < abs(b["speed"] - a["speed"]) < 70),
    "reporting_gap": (D.reporting_gap, lambda a, b: b["ts"] - a["ts"] >= 1200),
    "sharp_turn": (D.sharp_turn, lambda a, b: a["speed"] > 0 and abs(b["heading"] - a["heading"]) > 15),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_pair_detectors_match_brute_force(case, name):
    pos, rows = case
    fn, cond = PAIRS[name]
    got = {(r["id_start"], r["id_end"]) for r in fn(pos, chunk_seconds=300).collect()}
    assert got == expected_pairs(rows, cond)


def _matches(df):
    return sorted((r["id_start"], r["id_end"]) for r in df.collect())


def test_speed_up_of_other_lengths_and_busy_tracks(spark):
    assert _matches(D.increasing_speed(make_positions(spark, [{"speed": float(s)} for s in (1, 2, 3, 4)]), n=2)) == [(0, 2), (0, 3), (1, 3)]
    # A vessel that always shows the same low speed has no matches, however long its track; 64-bit ids stay whole.
    still = make_positions(spark, [{"id": 2**60 + k, "speed": 0.1 if k < 3000 else k / 1000, "ts": 10 * k} for k in range(3006)])
    found = _matches(D.increasing_speed(still, chunk_seconds=500))
    assert found == [(2**60 + 2999, 2**60 + 3004), (2**60 + 2999, 2**60 + 3005), (2**60 + 3000, 2**60 + 3005)]


def test_optional_angle_rules(spark):
    rows = [{"speed": 1.0, "heading": h} for h in [359, 1, 511, 20]]
    pos = make_positions(spark, rows)
    assert _matches(D.sharp_turn(pos)) == [(0, 1), (1, 2), (2, 3)]
    assert _matches(D.sharp_turn(pos, circular=True)) == [(1, 2), (2, 3)]
    assert _matches(D.sharp_turn(pos, circular=True, skip_unavailable=True)) == []


def test_large_ids_and_tables_that_grow(spark, tmp_path):
    """Ids above 2**53 come back whole, and a second call sees files added to the table."""
    from wakewatch.operators import detectors

    def stop(first_id, mmsi):
        return make_positions(spark, [{"id": first_id + k, "mmsi": mmsi, "speed": 0.0 if k < 8 else 9.0, "ts": 600 * k} for k in range(12)])

    path = str(tmp_path / "positions")
    large = 2**53 + 1
    stop(large, 1).write.parquet(path)
    first = detectors.stopped(spark.read.parquet(path)).collect()
    assert first and all(r["id_start"] >= large and r["id_end"] > r["id_start"] for r in first)
    stop(large + 1000, 2).write.mode("append").parquet(path)
    assert len(detectors.stopped(spark.read.parquet(path)).collect()) == 2 * len(first)
