"""Output folders: a retried write never repeats rows, and the newest complete run of a job counts."""

import os
from pathlib import Path

from positions import make_positions
from wakewatch.plans import jobs
from wakewatch.schema import ALERT_COLUMNS
from wakewatch.session import latest_run_folder, new_run_folder, write_once


def test_write_once_keeps_committed_output(spark, tmp_path):
    path = str(tmp_path / "t")
    write_once(spark.createDataFrame([(1,)], "x int"), path)
    write_once(spark.createDataFrame([(2,)], "x int"), path)
    assert [r[0] for r in spark.read.parquet(path).collect()] == [1]


def test_retry_after_a_half_finished_write_repeats_no_rows(spark, tmp_path):
    path, rows = str(tmp_path / "out" / "batch=0"), spark.range(5)
    rows.write.parquet(path)
    os.remove(f"{path}/_SUCCESS")
    write_once(rows, path)
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [0, 1, 2, 3, 4]


def test_newest_complete_run_replaces_earlier_ones(spark, tmp_path):
    out = str(tmp_path / "job")
    assert latest_run_folder(spark, out) is None
    for speed in (1.5, 2.0):
        # One made-up alert per run.
        values = (("a", 7, 10, 1, 48.0, -4.5, 20, 2, 48.5, -speed),)
        kinds = "string int bigint bigint double double bigint bigint double double".split()
        alerts = spark.createDataFrame(values, ", ".join(f"{c} {k}" for c, k in zip(ALERT_COLUMNS, kinds)))
        jobs.write_alerts(alerts, out)
    spark.range(1).write.parquet(f"{new_run_folder(out)}/table")  # a run that never finished
    text = spark.read.text(f"{latest_run_folder(spark, out)}/text")
    assert sorted(r.value for r in text.collect()) == ["7,48.0,-4.5,", "7,48.5,-2.0,"]


def test_texts_of_detectors_on_pairs(spark):
    pos = make_positions(spark, [{"speed": 1, "ts": 100}, {"speed": 9, "ts": 110, "lat": 48.4}])
    texts = {r.detector: r.text for r in jobs.detector_texts(pos).where("detector in ('acceleration', 'speed_change')").collect()}
    assert texts == {
        "acceleration": "1acceleration,,48.3,-4.5acceleration,,48.4,-4.5\n",
        "speed_change": "Speed Change,1,   1.0,   100,   48.3,   -4.5Speed Change,1,   9.0,   110,   48.4,   -4.5",
    }


def test_texts_of_matches_that_begin_alike(spark):
    """Each start and length of a speed-up has its own text, made from one row per start and member."""
    speeds = [1, 2, 3, 4, 5, 6, 7, 8]
    pos = make_positions(spark, [{"speed": s} for s in speeds])
    found = jobs.detector_texts(pos).where("detector = 'increasing_speed'").select("id_end", "text")
    lines = [f"Increasing speed,1,   {s}.0,   {10 * i}\n" for i, s in enumerate(speeds)]
    expected = [(end, "".join(lines[start:end + 1]) + "\n") for start in range(3) for end in range(start + 5, 8)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_reports_that_repeat_each_other_take_little_space(spark, tmp_path):
    """A long speed-up has a match for every start and length; its text files stay small and readable."""
    pos = make_positions(spark, [{"speed": 1 + i / 10} for i in range(90)])
    ports = spark.createDataFrame([(1, 10.0, 10.0)], "port_id int, lat double, lon double")
    table = jobs.detector_reports_job(spark, pos, ports, str(tmp_path))
    written = Path(latest_run_folder(spark, str(tmp_path)), "increasing_speed")
    size = table.where("detector = 'increasing_speed'").selectExpr("sum(length(text) + 1)").first()[0]
    assert sum(p.stat().st_size for p in written.glob("part-*")) < size / 20
    assert spark.read.text(str(written)).selectExpr("sum(length(value) + 1)").first()[0] == size
