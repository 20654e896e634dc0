"""Streams equal the batch results, whatever the micro-batch cuts, also after a stop and a restart."""

import os

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from wakewatch.operators import reports as R
from wakewatch.operators.zones import port_cells, protected_area_cells, protected_area_entries
from wakewatch.operators import detectors as D
from wakewatch.operators.alerts import union_events
from wakewatch.plans.catalog import alerts_of
from wakewatch.schema import POSITION_SCHEMA
from wakewatch.streaming import jobs as SJ
from wakewatch.streaming.ordered import append_table

# Later than any report: when these made-up ones arrive, all others have been waited for.
CLOSING = [4_000_000_000, 4_000_100_000]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    return {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ("ais_positions", "port_points", "protected_sites")}


def cuts(pos, n):
    lo, hi = pos.agg(F.min("id"), F.max("id")).first()
    step = (hi - lo) // n + 1
    return [pos.where((F.col("id") >= lo + i * step) & (F.col("id") < lo + (i + 1) * step)) for i in range(n)]


def drained(spark, pos, start, folder):
    """Run a stream over the first part of the reports, start it again on the rest, and let the last ones out."""
    source, out = f"{folder}/in", f"{folder}/out"
    parts = cuts(pos, 3)
    end = spark.createDataFrame([(10**12 + k, 1, 0, 0, 0.0, 0.0, 0, 0.0, 0.0, ts) for k, ts in enumerate(CLOSING)], POSITION_SCHEMA)
    for run in (parts[:1], [*parts[1:], *[end.where(F.col("ts") == ts) for ts in CLOSING]]):
        for part in run:
            part.write.mode("append").parquet(source)
        stream = spark.readStream.schema(POSITION_SCHEMA).option("maxFilesPerTrigger", 4).parquet(source)
        append_table(start(stream), out, f"{folder}/checkpoint", {"availableNow": True}).awaitTermination()
    return spark.read.parquet(out)


def expect_equal(found, expected):
    names = expected.columns
    ok, extra, missing = same_rows([tuple(r) for r in found.select(*names).collect()], [tuple(r) for r in expected.collect()])
    assert ok, (extra, missing)


def test_port_calls(spark, tables, tmp_path):
    pos, ports = tables["ais_positions"], tables["port_points"]
    found = drained(spark, pos, lambda s: SJ.stream_port_calls(s, ports), str(tmp_path))
    assert found.count() > 5
    expect_equal(found, R.port_calls(pos, port_cells(ports)))


def test_vessel_events(spark, tables, tmp_path):
    pos, sites = tables["ais_positions"], tables["protected_sites"]
    found = drained(spark, pos, lambda s: SJ.stream_vessel_events(s, sites), str(tmp_path))
    batch = union_events(
        *[detector(pos) for detector in (D.acceleration, D.speed_change, D.reporting_gap, D.sharp_turn, D.stopped, D.stopped_after_moving,
                                         D.low_speed, D.under_way, D.slow_motion, D.increasing_speed, D.drift)],
        protected_area_entries(pos, protected_area_cells(sites)),
    )
    expect_equal(found, batch)


def test_alerts(spark, tables, tmp_path):
    pos, ports, sites = tables["ais_positions"], tables["port_points"], tables["protected_sites"]
    expect_equal(drained(spark, pos, lambda s: SJ.stream_alerts(s, ports, sites), str(tmp_path)), alerts_of(pos, ports, sites))


def test_monthly_counts_stream(spark, tables, tmp_path):
    pos = tables["ais_positions"]
    for i, cut in enumerate(cuts(pos, 3)):
        cut.write.parquet(f"{tmp_path}/in/cut={i}")
    stream = spark.readStream.schema(POSITION_SCHEMA).option("recursiveFileLookup", True).parquet(f"{tmp_path}/in")
    q = SJ.stream_messages_per_month(stream, str(tmp_path / "out"), str(tmp_path / "ck"), {"availableNow": True})
    q.awaitTermination()
    got = sorted(tuple(r) for r in SJ.current_table(spark, str(tmp_path / "out")).collect())
    assert got == sorted(tuple(r) for r in R.messages_per_month(pos).collect())


def test_latest_positions_do_not_depend_on_arrival_order(spark, tables, tmp_path):
    pos = tables["ais_positions"]
    out = str(tmp_path / "out")
    for part in reversed(cuts(pos, 3)):
        part.write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(POSITION_SCHEMA).parquet(f"{tmp_path}/in")
        SJ.stream_latest_positions(stream, out, str(tmp_path / "ck"), {"availableNow": True}).awaitTermination()
    best = {}
    for r in pos.where("abs(lon) <= 180 and abs(lat) <= 90").collect():
        best[r.mmsi] = max(best.get(r.mmsi, r), r, key=lambda x: (x.ts, x.id))
    found = SJ.current_table(spark, out)
    assert {r.mmsi: tuple(r) for r in found.collect()} == {m: tuple(r[c] for c in found.columns) for m, r in best.items()}
