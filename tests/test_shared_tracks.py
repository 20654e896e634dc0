"""Detectors that share sorted tracks find what they find on plain reports, without dealing the reports out again."""

import random

from positions import make_positions
from wakewatch.operators import detectors as D
from wakewatch.operators.tracks import sequenced
from wakewatch.plans import catalog

VESSEL = (D.acceleration, D.speed_change, D.reporting_gap, D.sharp_turn, D.stopped, D.low_speed, D.drift, D.slow_motion, D.increasing_speed)


def made_up_reports(spark):
    """Made-up reports of three vessels over two days in two cells, often at the same time."""
    rng = random.Random(5)
    return make_positions(spark, [
        {"id": i, "mmsi": rng.randrange(3), "ts": 60 * rng.randrange(2880), "speed": rng.choice([0.0, 0.4, 0.7, 0.8, 3.0, 9.0, 16.0, 22.0 + i % 50]),
         "heading": rng.choice([0, 90, 511]), "lat": rng.choice([48.3, 48.4])} for i in range(1500)
    ])


def test_shared_tracks_are_dealt_out_once(spark):
    with sequenced(D.prepare_reports(made_up_reports(spark)), "mmsi") as shared:
        plan = D.sharp_turn(shared)._jdf.queryExecution().executedPlan()
        assert "Exchange" not in plan.toString().split("InMemoryTableScan")[0]
    assert not shared.is_cached


def test_only_runs_across_chunks_leave_them(spark):
    """Stops within a time chunk are complete there: no step goes through all chunks of a track."""
    plan = D.stopped(made_up_reports(spark))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan


def test_summaries_keep_no_tracks(spark, data_dir):
    """A profile of vessels is complete when it is returned: it reads one small table and leaves nothing cached."""
    profile = catalog.events_per_vessel(spark, f"{data_dir}/sf0.001")
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "InMemoryTableScan" not in plan
    assert profile.count() > 0


def test_match_points_are_written_once(spark, data_dir):
    plan = catalog.match_points(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "InMemoryTableScan" not in plan
