"""Streaming jobs on live report and feed streams.

* `stream_feed_ingest` / `stream_far_from_ports` - stateless parsing (and the open-sea filter) per
  micro-batch; accepted reports and quarantined lines are written per batch id, so a replayed batch
  overwrites its own files and nothing is lost or repeated across restarts.
* `stream_messages_per_month`, `stream_latest_positions` - streaming aggregations whose state (one row per month or vessel)
  lives in the checkpoint; the complete table is written anew each batch.
* `stream_port_calls`, `stream_vessel_events`, `stream_encounters`, `stream_alerts` - results over reports in time order, kept
  in Spark's keyed state until the watermark passes them (`wakewatch.streaming.ordered`), so the drained result equals
  the batch result.  They return streaming DataFrames; `append_table` writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakewatch.operators import detectors as D
from wakewatch.operators.movement import has_position
from wakewatch.operators.reports import month_of
from wakewatch.operators.zones import far_from_ports, port_cells, protected_area_cells
from wakewatch.schema import ALERT_SCHEMA, ARRIVAL_SCHEMA, ENCOUNTER_SCHEMA, EVENT_SCHEMA
from wakewatch.session import write_once
from wakewatch.sources import feed as FD
from wakewatch.streaming.ordered import DAY, in_order, with_event_time
from wakewatch.streaming.sequences import VESSEL_RUNS, cell_encounters, port_arrivals, vessel_alerts, vessel_events

# ------------------------------------------------------------------------------------------- stateless


def stream_feed_ingest(feed_stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Parse both feed topics continuously: reports to `<out>/positions`, bad lines to `<out>/quarantine`."""
    def write(df: DataFrame, bid: int) -> None:
        ok, rej = FD.ingest_feed(df)
        write_once(ok, f"{out_dir}/positions/batch={bid}")
        write_once(rej, f"{out_dir}/quarantine/batch={bid}")

    w = feed_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


def stream_far_from_ports(feed_stream: DataFrame, ports: DataFrame, out_dir: str, checkpoint: str,
                          trigger: dict | None = None):
    """Open-sea filter on the live raw feed: reports outside port cells to `<out>/positions`."""
    cells = port_cells(ports).select("grid_id")

    def write(df: DataFrame, bid: int) -> None:
        raw = df.where(F.col("topic") == FD.RAW_TOPIC)
        write_once(far_from_ports(FD.ingest_raw(raw), cells), f"{out_dir}/positions/batch={bid}")
        write_once(FD.feed_rejects(raw), f"{out_dir}/quarantine/batch={bid}")

    w = feed_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


def _keep_current(table: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None):
    """Write the complete aggregated table after each batch as `<out>/batch=<id>`; `current_table` reads the newest."""
    def write(df: DataFrame, bid: int) -> None:
        write_once(df, f"{out_dir}/batch={bid:020d}")

    w = table.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


def stream_messages_per_month(pos_stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Running messages per UTC month; the month counts are the only state."""
    agg = pos_stream.groupBy(month_of(F.col("ts")).alias("month")).agg(F.count(F.lit(1)).alias("n_messages"))
    return _keep_current(agg, out_dir, checkpoint, trigger)


def stream_latest_positions(pos_stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Each vessel's latest known position, for a live map; state and table hold one row per vessel.

    The report with the greatest `(ts, id)` counts, so late reports never replace newer ones, however late they are.
    """
    fields = ["id", "ts", "lon", "lat", "status", "speed", "course", "heading"]
    latest = pos_stream.where(has_position()).groupBy("mmsi").agg(F.max_by(F.struct(*fields), F.struct("ts", "id")).alias("r"))
    return _keep_current(latest.select("mmsi", "r.*"), out_dir, checkpoint, trigger)


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete table of `stream_messages_per_month` or `stream_latest_positions`."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{s.getPath().getName()}/_SUCCESS")))
    return spark.read.parquet(f"{out_dir}/{done[-1]}")


# ------------------------------------------------------------------------------------------- sequences


VESSEL_KINDS = {"acceleration", "speed_change", "gap", "turn", "slow_motion", "increasing_speed", "protected_area", *VESSEL_RUNS}


def _flagged(stream: DataFrame, cells: DataFrame, flag: str) -> DataFrame:
    """Prepared reports with their `event_time` and whether they lie in one of the cells."""
    zone = cells.select("grid_id").distinct().withColumn(flag, F.lit(True))
    return D.prepare_reports(stream).join(zone, "grid_id", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def stream_port_calls(pos_stream: DataFrame, ports: DataFrame, allowance_s: int = DAY) -> DataFrame:
    """Continuous `port_calls`: an arrival appears once the watermark has passed it."""
    reports = _flagged(with_event_time(pos_stream, allowance_s), port_cells(ports), "in_port")
    return in_order(reports.select("event_time", "ts", "id", "mmsi", "grid_id", "in_port"), "mmsi", port_arrivals, ARRIVAL_SCHEMA)


def stream_vessel_events(pos_stream: DataFrame, sites: DataFrame, kinds: set[str] = frozenset(VESSEL_KINDS), allowance_s: int = DAY) -> DataFrame:
    """Continuous single-vessel events of the given kinds."""
    reports = _flagged(with_event_time(pos_stream, allowance_s), protected_area_cells(sites), "in_area")
    return in_order(reports, "mmsi", vessel_events(set(kinds)), EVENT_SCHEMA)


def stream_encounters(pos_stream: DataFrame, allowance_s: int = DAY) -> DataFrame:
    """Continuous meetings and followings in each grid cell."""
    return in_order(D.prepare_reports(with_event_time(pos_stream, allowance_s)).drop("heading"), "grid_id", cell_encounters, ENCOUNTER_SCHEMA)


def stream_alerts(pos_stream: DataFrame, ports: DataFrame, sites: DataFrame, within: int | None = None, allowance_s: int = DAY) -> DataFrame:
    """Continuous composite alerts on the reports outside port cells."""
    open_sea = far_from_ports(with_event_time(pos_stream, allowance_s), port_cells(ports)).drop("grid_id")
    return in_order(_flagged(open_sea, protected_area_cells(sites), "in_area").drop("course"), "mmsi", vessel_alerts(within), ALERT_SCHEMA)
