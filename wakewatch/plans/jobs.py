"""Jobs that write their results: text reports, feed lines, quarantine tables and deduplicated tables.

Each run of a job writes into a new run folder under its output folder; the newest run replaces earlier
output for readers (`wakewatch.session.latest_run_folder`), and nothing is deleted.  Jobs write a Parquet
table first and render text from that table, so the detection work runs once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakewatch.functions.grid import grid_id
from wakewatch.session import finish_run, new_run_folder
from wakewatch.functions.text import format_double
from wakewatch.operators import detectors as D
from wakewatch.operators import encounters as E
from wakewatch.operators.alerts import union_events
from wakewatch.operators.movement import judge_positions, known_values
from wakewatch.operators.tracks import global_row_numbers, sequenced
from wakewatch.operators.zones import far_from_ports, port_cells
from wakewatch.sources.archives import number_lines, read_feed_lines
from wakewatch.sources.feed import GRIDDED_FIELDS, LABEL, RAW_FIELDS, feed_rejects, ingest_raw, parse_lines, render_line

WIDE = ",   "


def write_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write `df` as Parquet at a new `path` and return the written table."""
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


def write_text(lines: DataFrame, path: str, column: str = "text", compression: str | None = None) -> None:
    """Write one text record per row (records may hold several lines) at a new `path`."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path, compression=compression)


def alert_text(alerts: DataFrame) -> DataFrame:
    """Alert as two lines, 'mmsi,lat,lon,' for event A then for event B."""
    def part(lat: str, lon: str):
        return F.concat_ws(",", F.col("mmsi").cast("string"), format_double(F.col(lat)), format_double(F.col(lon)), F.lit(""))

    return alerts.select(F.concat(part("a_lat", "a_lon"), F.lit("\n"), part("b_lat", "b_lon")).alias("text"))


def write_report(report: DataFrame, out_dir: str) -> DataFrame:
    """Write a report as a table and its `text` as text files in a new run folder under `out_dir`; returns the table."""
    run = new_run_folder(out_dir)
    table = write_table(report, f"{run}/table")
    write_text(table, f"{run}/text")
    finish_run(report.sparkSession, run)
    return table


def write_alerts(alerts: DataFrame, out_dir: str) -> DataFrame:
    """Write alerts as a table and as text in a new run folder under `out_dir`; returns the table."""
    run = new_run_folder(out_dir)
    table = write_table(alerts, f"{run}/table")
    write_text(alert_text(table), f"{run}/text")
    finish_run(alerts.sparkSession, run)
    return table


def write_parsed(reports: DataFrame, rejects: DataFrame, out_dir: str) -> DataFrame:
    """Write parsed reports and quarantined lines as tables in a new run folder under `out_dir`; returns the reports."""
    run = new_run_folder(out_dir)
    write_table(rejects, f"{run}/quarantine")
    table = write_table(reports, f"{run}/positions")
    finish_run(reports.sparkSession, run)
    return table


def clean_positions_job(pos: DataFrame, out_dir: str) -> DataFrame:
    """Write clean reports and rejected ones in one pass, in a new run folder under `out_dir`; returns the clean reports.

    `positions/verdict=clean` holds reports without "not available" codes, `positions/verdict=rejected` the others as they
    were received, each with its `reason`.
    """
    judged, run = judge_positions(pos), new_run_folder(out_dir)
    kept = F.col("reason").isNull()
    fields = [F.when(kept, known).otherwise(F.col(c)).alias(c) for c, known in known_values(pos.columns).items()]
    table = judged.select(*fields, "reason", F.when(kept, "clean").otherwise("rejected").alias("verdict"))
    table.write.mode("errorifexists").partitionBy("verdict").parquet(f"{run}/positions")
    finish_run(pos.sparkSession, run)
    return pos.sparkSession.read.schema(table.schema).parquet(f"{run}/positions").where("verdict = 'clean'").select(*pos.columns)


def ingest_feed_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load archived raw feed files: accepted reports and quarantined lines, each with its file's day and line number.

    Writes `positions` and `quarantine` in a new run folder under `out_dir` and returns the positions.
    """
    run = new_run_folder(out_dir)
    parsed = write_table(parse_lines(read_feed_lines(spark, path), RAW_FIELDS, strip_label=False), f"{run}/parsed")
    numbered = number_lines(parsed)
    write_table(numbered.where("reason is not null").select("day", "line_no", "line", "reason"), f"{run}/quarantine")
    reports = numbered.where("reason is null").select("day", "line_no", *[n for n, _ in RAW_FIELDS], grid_id("lon", "lat").alias("grid_id"))
    table = write_table(reports, f"{run}/positions")
    finish_run(spark, run)
    return table


def far_from_ports_job(feed: DataFrame, ports: DataFrame, out_dir: str) -> DataFrame:
    """Open-sea job: parse the raw feed, drop reports in port cells, write labelled 11-field lines.

    Writes, in a new run folder under `out_dir`, `lines` (text), `table` (msg_id, line) and `quarantine`
    (unreadable lines); the newest run replaces earlier output for readers of `latest_run_folder`.
    """
    run = new_run_folder(out_dir)
    kept = far_from_ports(ingest_raw(feed), port_cells(ports))
    lines = kept.select("msg_id", render_line(GRIDDED_FIELDS, label=LABEL).alias("line"))
    table = write_table(lines, f"{run}/table")
    write_text(table, f"{run}/lines", "line")
    rej = feed_rejects(feed).where(F.col("topic") == "ais.raw")
    write_table(rej, f"{run}/quarantine")
    finish_run(feed.sparkSession, run)
    return table


def _fields_text(cols: list[tuple[str, str]], sep: str) -> F.Column:
    """The columns as text; a missing value prints as 0, so every line has all of its fields."""
    parts = [format_double(F.coalesce(F.col(c), F.lit(0.0))) if k == "double" else F.coalesce(F.col(c), F.lit(0)).cast("string") for c, k in cols]
    return F.concat_ws(sep, *parts)


# Of each text detector: the label of a line, its fields, what parts them, what ends a line and a block, and whether the block
# begins with the vessel.  Pairs of reports print on one line each.
_PLACE = [("lat", "double"), ("lon", "double")]
_MOMENT = [("mmsi", "int"), ("speed", "double"), ("ts", "int")]
VESSEL_TEXTS = {
    "acceleration": ("acceleration,,", _PLACE, ",", "", "\n", True),
    "speed_change": ("Speed Change,", [*_MOMENT, *_PLACE], WIDE, "", "", False),
    "slow_motion": ("Slow Motion,", [*_MOMENT, *_PLACE], WIDE, "\n", "\n", False),
    "increasing_speed": ("Increasing speed,", _MOMENT, WIDE, "\n", "\n", False),
    "under_way": ("Under way,", [*_MOMENT[:2], *_PLACE, ("ts", "int")], ",", "\n", "\n", False),
    "drift": ("drift,", [*_MOMENT, ("grid_id", "int"), *_PLACE, ("course", "double"), ("heading", "int")], WIDE, "\n", "\n", False),
}
CELL_TEXTS = {
    "following": ("Following,", [*_MOMENT, ("grid_id", "int"), *_PLACE, ("heading", "int"), ("course", "double")], WIDE, "\n", "\n", False),
    "rendezvous": ("Rendez Vouz,", [*_MOMENT, ("grid_id", "int"), *_PLACE], WIDE, "\n", "\n", False),
}


def _by_detector(texts: dict, value) -> F.Column:
    """For each row, `value(layout)` of its detector's layout."""
    return F.coalesce(*[F.when(F.col("event_type") == name, value(layout)) for name, layout in texts.items()])


def _match_texts(events: DataFrame, tracks: DataFrame, key: str, texts: dict) -> DataFrame:
    """One text block per match of `events`: each member's labelled fields.

    Matches that begin at the same report differ only in where they end, so the lines of the longest are made once and each
    match takes as many of them as it has members.
    """
    g = global_row_numbers(tracks, key)
    ends = g.select(F.col("id").alias("id_end"), F.col("_g").alias("_ge"), F.col(key).alias("_k"))
    ev = events.select("event_type", "id_end", "n_points").join(ends, "id_end")
    starts = ev.groupBy("event_type", "_k", (F.col("_ge") - F.col("n_points") + 1).alias("_gs")).agg(
        F.sort_array(F.collect_list(F.struct("n_points", "id_end"))).alias("ends")
    )
    place = F.posexplode(F.sequence(F.lit(1), F.element_at("ends", -1)["n_points"])).alias("pos", "_i")
    places = starts.select("event_type", "_k", "_gs", "ends", place).select(
        "event_type", "_k", "_gs", "pos", (F.col("_gs") + F.col("pos")).alias("_g"), F.when(F.col("pos") == 0, F.col("ends")).alias("ends")
    )
    line = _by_detector(texts, lambda t: F.concat(F.lit(t[0]), _fields_text(t[1], t[2]), F.lit(t[3])))
    lines = places.join(g.withColumn("_k", F.col(key)), ["_k", "_g"]).groupBy("event_type", "_k", "_gs").agg(
        F.sort_array(F.collect_list(F.struct("pos", line.alias("l")))).alias("ls"), F.first("ends", ignorenulls=True).alias("ends"),
        F.min_by(F.col("mmsi").cast("string"), "pos").alias("mmsi"),
    )
    matches = lines.select("event_type", "mmsi", F.col("ls.l").alias("ls"), F.explode("ends").alias("end"))
    head = _by_detector(texts, lambda t: F.col("mmsi") if t[5] else F.lit(""))
    text = F.concat(head, F.array_join(F.slice("ls", F.lit(1), F.col("end.n_points")), ""), _by_detector(texts, lambda t: F.lit(t[4])))
    return matches.select(F.col("event_type").alias("detector"), "end.id_end", text.alias("text"))


def detector_texts(pos: DataFrame, tracks: DataFrame | None = None, cells: DataFrame | None = None) -> DataFrame:
    """Text blocks of the eight text detectors on `pos`: `detector, id_end, text`.

    `tracks` and `cells` are the reports as `sequenced` by vessel and by grid cell, for results written while those last.
    """
    rep = D.prepare_reports(pos)
    tracks, cells = rep if tracks is None else tracks, rep if cells is None else cells
    of_vessels = union_events(*[getattr(D, name)(tracks) for name in VESSEL_TEXTS])
    of_cells = union_events(*[getattr(E, name)(cells) for name in CELL_TEXTS])
    return _match_texts(of_vessels, tracks, "mmsi", VESSEL_TEXTS).unionByName(_match_texts(of_cells, cells, "grid_id", CELL_TEXTS))


def detector_reports_job(spark: SparkSession, pos: DataFrame, ports: DataFrame, out_dir: str) -> DataFrame:
    """Detector job: the eight text detectors on the open-sea reports, one text report per detector.

    Writes, in a new run folder under `out_dir`, `table` (detector, id_end, text) and one text folder per
    detector; the newest run replaces earlier output for readers of `latest_run_folder`.  A vessel that speeds up for long has
    many overlapping matches, whose texts repeat each other, so all files are compressed.
    """
    run = new_run_folder(out_dir)
    open_sea = far_from_ports(pos, port_cells(ports)).drop("grid_id")
    rep = D.prepare_reports(open_sea)
    with sequenced(rep, "mmsi") as tracks, sequenced(rep, "grid_id") as cells:
        table = write_table(detector_texts(open_sea, tracks, cells), f"{run}/table", "zstd")
    for name in [r[0] for r in table.select("detector").distinct().collect()]:
        write_text(table.where(F.col("detector") == name), f"{run}/{name}", compression="gzip")
    finish_run(spark, run)
    return table
