"""Composite alerts pair each first event with the vessel's next second event, for all kinds of alerts at once."""

import random

from wakewatch.operators.alerts import ALERT_PAIRS, all_followed_by

KINDS = sorted({kind for pair in ALERT_PAIRS.values() for kind in pair})


def made_up_events(seed: int = 4):
    """Made-up events of three vessels; several can end with the same report."""
    rng = random.Random(seed)
    return list({(rng.choice(KINDS), rng.randrange(3), 100 * (i := rng.randrange(300)), i, 48.0, float(i)) for _ in range(500)})


def test_every_alert_in_one_pass(spark):
    rows = made_up_events()
    expected = []
    pairs = {**ALERT_PAIRS, "turn_and_turn": ("turn", "turn")}
    for name, (a, b) in pairs.items():
        for _, mmsi, ts, i, lat, lon in (r for r in rows if r[0] == a):
            later = [r[2:] for r in rows if r[0] == b and r[1] == mmsi and r[2:4] > (ts, i)]
            if later:
                second = min(later)
                expected.append((name, mmsi, ts, i, lat, lon, *second))
    events = spark.createDataFrame(rows, "event_type string, mmsi int, ts_end long, id_end long, lat double, lon double")
    for chunk_seconds in (700, 10**6):
        assert sorted(map(tuple, all_followed_by(events, pairs, chunk_seconds).collect())) == sorted(expected)


def test_events_are_sorted_once(spark, tmp_path):
    schema = "event_type string, mmsi int, ts_end long, id_end long, lat double, lon double"
    spark.createDataFrame(made_up_events(), schema).write.parquet(f"{tmp_path}/events")
    alerts = all_followed_by(spark.read.parquet(f"{tmp_path}/events"), ALERT_PAIRS)
    assert alerts.count() > 0
    assert not [f for f in alerts.inputFiles() if str(tmp_path) in f]  # pairs come from the few rows kept, not from all events again
