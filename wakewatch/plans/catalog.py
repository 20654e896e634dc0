"""Every batch query as a function of `(spark, folder)`, reading the stored tables under `folder`.

Each function loads the tables it needs (`<folder>/<table>.parquet`), runs the operators and returns a
DataFrame.  Queries whose job writes output (text reports, feed lines, deduplicated tables) write under the
session's shared folder (`spark.checkpoint.dir`) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakewatch import session as S
from wakewatch.operators import approaches as AP
from wakewatch.operators import detectors as D
from wakewatch.operators import encounters as E
from wakewatch.operators import movement as M
from wakewatch.operators import reports as R
from wakewatch.operators import spatial as SP
from wakewatch.operators import static as ST
from wakewatch.operators import voyages as V
from wakewatch.operators.alerts import ALERT_PAIRS, all_followed_by, union_events
from wakewatch.operators.alerts import alert_incidents as _incidents
from wakewatch.operators.graph import encounter_groups as _groups
from wakewatch.operators.inference import vessel_type_inference as _infer
from wakewatch.operators.matches import match_points as _match_points
from wakewatch.operators.matches import rendezvous_report as _rendezvous_report
from wakewatch.operators.tracks import sequenced
from wakewatch.operators.zones import far_from_ports as _far_from_ports
from wakewatch.operators.zones import grid_positions as _grid_positions
from wakewatch.operators.zones import port_cells as _port_cells
from wakewatch.operators.zones import protected_area_cells as _area_cells
from wakewatch.operators.zones import protected_area_entries as _area_entries
from wakewatch.plans import jobs
from wakewatch.sources import feed as FD
from wakewatch.sources.tables import read_table

# Patrol vessel and map extent used by the route queries.
PATROL_MMSI = 228999311
MAP_EXTENT = (-5.2, -4.3, 48.2, 48.6)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _pos(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "ais_positions")


def output_dir(spark: SparkSession, job: str) -> str:
    """The folder of a job's runs under the shared folder; the newest complete run replaces earlier ones."""
    return f"{S.checkpoint_dir(spark).rstrip('/')}/wakewatch/{job}"


# ----------------------------------------------------------------------------------------------- positions


def grid_positions(spark, folder):
    """Every stored report with its grid cell."""
    return _grid_positions(_pos(spark, folder))


def vessel_track(spark, folder, mmsi: int = PATROL_MMSI):
    """All stored reports of one vessel (the patrol ship by default)."""
    return R.vessel_track(_pos(spark, folder), mmsi)


def positions_in_bbox(spark, folder, extent: tuple = MAP_EXTENT):
    """Reports inside a map extent (lon_min, lon_max, lat_min, lat_max)."""
    return R.positions_in_bbox(_pos(spark, folder), *extent)


def port_cells(spark, folder):
    """Grid cells holding a port."""
    return _port_cells(_t(spark, folder, "port_points"))


def protected_area_cells(spark, folder):
    """Grid cells holding a protected site's centroid."""
    return _area_cells(_t(spark, folder, "protected_sites"))


def far_from_ports(spark, folder):
    """Stored reports outside port cells: the input of every alert job."""
    return _far_from_ports(_pos(spark, folder), _port_cells(_t(spark, folder, "port_points")))


def protected_area_entries(spark, folder):
    """One event per report made in a protected-area cell."""
    return _area_entries(_pos(spark, folder), _area_cells(_t(spark, folder, "protected_sites")))


# ----------------------------------------------------------------------------------------------- detectors


def acceleration(spark, folder):
    return D.acceleration(_pos(spark, folder))


def speed_change(spark, folder):
    return D.speed_change(_pos(spark, folder))


def reporting_gap(spark, folder):
    return D.reporting_gap(_pos(spark, folder))


def sharp_turn(spark, folder):
    return D.sharp_turn(_pos(spark, folder))


def stopped(spark, folder):
    return D.stopped(_pos(spark, folder))


def stopped_after_moving(spark, folder):
    return D.stopped_after_moving(_pos(spark, folder))


def low_speed(spark, folder):
    return D.low_speed(_pos(spark, folder))


def under_way(spark, folder):
    return D.under_way(_pos(spark, folder))


def slow_motion(spark, folder):
    return D.slow_motion(_pos(spark, folder))


def increasing_speed(spark, folder):
    return D.increasing_speed(_pos(spark, folder))


def drift(spark, folder):
    return D.drift(_pos(spark, folder))


def rendezvous(spark, folder):
    return E.rendezvous(_pos(spark, folder))


def following(spark, folder):
    return E.following(_pos(spark, folder))


SIMPLE_KINDS = ("turn", "stopped", "low_speed", "gap", "stopped_after_moving", "protected_area")


def simple_events_of(pos: DataFrame, sites: DataFrame, kinds=SIMPLE_KINDS, tracks: DataFrame | None = None) -> DataFrame:
    """Bag union of the six event kinds the alerts combine, for the chosen kinds; `tracks` are the reports as `sequenced`."""
    rep = D.prepare_reports(pos) if tracks is None else tracks
    makers = {
        "turn": lambda: D.sharp_turn(rep),
        "stopped": lambda: D.stopped(rep),
        "low_speed": lambda: D.low_speed(rep),
        "gap": lambda: D.reporting_gap(rep),
        "stopped_after_moving": lambda: D.stopped_after_moving(rep),
        "protected_area": lambda: _area_entries(pos, _area_cells(sites)),
    }
    return union_events(*[makers[k]() for k in kinds])


def simple_events(spark, folder, kinds=SIMPLE_KINDS):
    """One event table of turn, stopped, low speed, gap, stopped after moving and protected area."""
    return simple_events_of(_pos(spark, folder), _t(spark, folder, "protected_sites"), kinds)


def summarise_events(pos: DataFrame, sites: DataFrame, job: str, summary) -> DataFrame:
    """`summary` of every event kind on `pos` (other_mmsi dropped), written once.

    All detectors share the sorted tracks, and the meetings share the sorted cells.
    """
    rep = D.prepare_reports(pos)
    with sequenced(rep, "mmsi") as tracks, sequenced(rep, "grid_id") as cells:
        kinds = [
            D.acceleration(tracks), D.speed_change(tracks), D.reporting_gap(tracks), D.sharp_turn(tracks), D.stopped(tracks),
            D.stopped_after_moving(tracks), D.low_speed(tracks), D.under_way(tracks), D.slow_motion(tracks),
            D.increasing_speed(tracks), D.drift(tracks),
            E.rendezvous(cells).drop("other_mmsi"), E.following(cells).drop("other_mmsi"),
            _area_entries(pos, _area_cells(sites)),
        ]
        return S.stored(summary(union_events(*kinds)), job)


def events_per_cell(spark, folder):
    """Per grid cell and event kind: events starting there and distinct vessels."""
    return summarise_events(
        _pos(spark, folder), _t(spark, folder, "protected_sites"), "events_per_cell",
        lambda events: events.groupBy("grid_id", "event_type").agg(F.count(F.lit(1)).alias("n_events"), F.countDistinct("mmsi").alias("n_vessels")),
    )


def events_per_vessel(spark, folder):
    """Per vessel and event kind: events, first start and last end."""
    return summarise_events(
        _pos(spark, folder), _t(spark, folder, "protected_sites"), "events_per_vessel",
        lambda events: events.groupBy("mmsi", "event_type").agg(
            F.count(F.lit(1)).alias("n_events"), F.min("ts_start").alias("first_ts"), F.max("ts_end").alias("last_ts")
        ),
    )


def match_points(spark, folder):
    """Member reports of every drift, rendezvous and following match."""
    pos = _pos(spark, folder)
    rep = D.prepare_reports(pos)
    with sequenced(rep, "grid_id") as cells:
        return S.stored(_match_points(pos, {"drift": D.drift(rep), "rendezvous": E.rendezvous(cells), "following": E.following(cells)}), "match_points")


def rendezvous_report(spark, folder):
    """Text block per rendezvous match, also written as text files."""
    pos = _pos(spark, folder)
    return jobs.write_report(_rendezvous_report(pos, E.rendezvous(pos)), output_dir(spark, "rendezvous_report"))


def encounter_groups(spark, folder):
    """Vessels linked directly or through others by rendezvous or following encounters."""
    pos = _pos(spark, folder)
    enc = E.rendezvous(pos).unionByName(E.following(pos))
    return _groups(enc)


# --------------------------------------------------------------------------------------------------- alerts

def alerts_of(pos: DataFrame, ports: DataFrame, sites: DataFrame, names=tuple(ALERT_PAIRS)) -> DataFrame:
    """Composite alerts on the open-sea reports (port cells removed before detection).

    Each event kind is detected once, on shared tracks, and written for the alerts that use it.
    """
    open_sea = _far_from_ports(pos, _port_cells(ports)).drop("grid_id")
    kinds = sorted({k for n in names for k in ALERT_PAIRS[n]})
    with sequenced(D.prepare_reports(open_sea), "mmsi") as tracks:
        events = simple_events_of(open_sea, sites, kinds, tracks).select("event_type", "mmsi", "ts_end", "id_end", "lat", "lon")
        events = S.stored(events, "alert_events")
    return all_followed_by(events, {n: ALERT_PAIRS[n] for n in names})


def _alert_job(spark, folder, name):
    pos = _pos(spark, folder)
    sites = _t(spark, folder, "protected_sites") if "protected_area" in ALERT_PAIRS[name] else None
    alerts = alerts_of(pos, _t(spark, folder, "port_points"), sites, (name,))
    return jobs.write_alerts(alerts, output_dir(spark, name))


def illegal_fishing_turn(spark, folder):
    """Vessel in a protected-area cell later makes a sharp turn."""
    return _alert_job(spark, folder, "illegal_fishing_turn")


def illegal_fishing_low_speed(spark, folder):
    """Vessel in a protected-area cell later has a low-speed period."""
    return _alert_job(spark, folder, "illegal_fishing_low_speed")


def illegal_fishing_gap(spark, folder):
    """Vessel in a protected-area cell later goes silent for 20 minutes or more."""
    return _alert_job(spark, folder, "illegal_fishing_gap")


def stop_and_turn(spark, folder):
    """Vessel stops at sea and later makes a sharp turn."""
    return _alert_job(spark, folder, "stop_and_turn")


def suspicious_stop(spark, folder):
    """Vessel stops abruptly at sea and later goes silent."""
    return _alert_job(spark, folder, "suspicious_stop")


def all_alerts(spark, folder):
    return alerts_of(_pos(spark, folder), _t(spark, folder, "port_points"), _t(spark, folder, "protected_sites"))


def alerts_per_day(spark, folder):
    """Per UTC day of completion and alert kind: alerts and distinct vessels."""
    a = all_alerts(spark, folder)
    return a.groupBy(R.day_of(F.col("b_ts")).alias("day"), "alert_type").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.countDistinct("mmsi").alias("n_vessels")
    )


def alert_incidents(spark, folder, within: int = 21600):
    """Work list for the watch: alerts close in time merged into one incident per vessel and occasion."""
    return _incidents(all_alerts(spark, folder), within)


def alerts_with_vessel_profile(spark, folder):
    """Every alert with the vessel's name, type, type name and flag country."""
    a = all_alerts(spark, folder)
    vt = R.vessel_types(_t(spark, folder, "ais_static"), _t(spark, folder, "ship_type_codes"))
    countries = _t(spark, folder, "mid_countries").select("mid", "country")
    prof = a.join(vt.select("mmsi", "shipname", "shiptype", "type_name"), "mmsi", "left")
    prof = prof.withColumn("mid", F.floor(F.col("mmsi") / F.lit(1000000)).cast("int")).join(
        countries, "mid", "left"
    )
    return prof.select(
        "alert_type", "mmsi", "a_ts", "a_id", "b_ts", "b_id", "shipname", "shiptype", "type_name",
        F.coalesce(F.col("country"), F.lit("None")).alias("country"),
    )


def detector_reports(spark, folder):
    """The eight text detectors on the open-sea reports, each written as its own text report."""
    return jobs.detector_reports_job(
        spark, _pos(spark, folder), _t(spark, folder, "port_points"), output_dir(spark, "detector_reports")
    )


# -------------------------------------------------------------------------------------------------- reports


def zero_speed_count(spark, folder):
    return R.zero_speed_count(_pos(spark, folder))


def overspeed_vessels(spark, folder, above: float = 80.0):
    return R.overspeed_vessels(_pos(spark, folder), above)


def overspeed_vessel_types(spark, folder, above: float = 80.0):
    return R.overspeed_vessel_types(_pos(spark, folder), _t(spark, folder, "ais_static"), above)


def vessels_per_country(spark, folder):
    return R.vessels_per_country(_pos(spark, folder), _t(spark, folder, "mid_countries"))


def messages_per_month(spark, folder, tz: str = "UTC"):
    return R.messages_per_month(_pos(spark, folder), tz)


def vessels_per_type(spark, folder):
    return R.vessels_per_type(_t(spark, folder, "ais_static"), _t(spark, folder, "ship_type_codes"))


def vessels_per_type_group(spark, folder):
    return R.vessels_per_type_group(vessels_per_type(spark, folder))


def message_share_per_type(spark, folder):
    return R.message_share_per_type(_pos(spark, folder), _t(spark, folder, "ais_static"),
                                    _t(spark, folder, "ship_type_codes"))


def approx_speed_quantiles_per_type(spark, folder):
    return R.approx_speed_quantiles_per_type(_pos(spark, folder), _t(spark, folder, "ais_static"),
                                             _t(spark, folder, "ship_type_codes"))


def messages_per_cell(spark, folder):
    return R.messages_per_cell(_pos(spark, folder))


def approx_vessels_per_cell(spark, folder):
    return R.approx_vessels_per_cell(_pos(spark, folder))


def unavailable_value_counts(spark, folder):
    return R.unavailable_value_counts(_pos(spark, folder))


def leg_distances(spark, folder):
    return R.leg_distances(_pos(spark, folder))


def vessel_distance(spark, folder):
    return R.vessel_distance(_pos(spark, folder))


def vessel_daily_summary(spark, folder):
    return R.vessel_daily_summary(_pos(spark, folder))


def port_calls(spark, folder):
    return R.port_calls(_pos(spark, folder), _port_cells(_t(spark, folder, "port_points")))


def port_dwell_times(spark, folder):
    """How long each port call lasts, from arrival to the first report outside port cells."""
    return R.port_dwell_times(_pos(spark, folder), _port_cells(_t(spark, folder, "port_points")))


def vessel_voyages(spark, folder):
    """Voyages between a vessel's port calls, with distance, duration and declared destination."""
    return V.vessel_voyages(_pos(spark, folder), _port_cells(_t(spark, folder, "port_points")), _t(spark, folder, "ais_static"))


def vessel_hours_per_cell(spark, folder):
    """Monthly traffic density in vessel hours, which doesn't favour vessels that report more often."""
    return M.vessel_hours_per_cell(_pos(spark, folder))


def resample_tracks(spark, folder, step: int = 600):
    """Every vessel's position at each full ten minutes."""
    return M.resample_tracks(_pos(spark, folder), step)


def close_approaches(spark, folder, seconds: int = 30, metres: float = 500.0):
    """Collision risk: pairs of vessels under way that pass close to each other."""
    return AP.close_approaches(_pos(spark, folder), seconds, metres)


def ship_to_ship_transfers(spark, folder, metres: float = 500.0, marks: int = 3):
    """Pairs of vessels that stay side by side at sea for a while."""
    return AP.ship_to_ship_transfers(_pos(spark, folder), _port_cells(_t(spark, folder, "port_points")), metres, marks)


def clean_positions(spark, folder):
    """Reports fit for maps and distances, written as a table beside the rejected ones."""
    return jobs.clean_positions_job(_pos(spark, folder), output_dir(spark, "clean_positions"))


def encounter_pairs_per_day(spark, folder):
    """Distinct pairs of vessels that meet or follow each other at sea, by day."""
    pos = _pos(spark, folder)
    return R.encounter_pairs_per_day(E.rendezvous(pos).unionByName(E.following(pos)), _port_cells(_t(spark, folder, "port_points")))


def dedup_positions(spark, folder):
    """Repeated receptions collapsed, written as a table and returned from it."""
    return jobs.write_table(R.dedup_positions(_pos(spark, folder)), S.new_run_folder(output_dir(spark, "dedup_positions")))


def late_reports(spark, folder, allowance: int = 600):
    return R.late_reports(_pos(spark, folder), allowance)


def current_vessel_static(spark, folder):
    return ST.current_vessel_static(_t(spark, folder, "ais_static"))


def vessel_static_changes(spark, folder):
    return ST.vessel_static_changes(_t(spark, folder, "ais_static"))


def empty_cargo_vessels(spark, folder, is_empty=None):
    """Cargo vessels whose current static row meets `is_empty` (default: draught reported as 0)."""
    vt = R.vessel_types(_t(spark, folder, "ais_static"), _t(spark, folder, "ship_type_codes"))
    pred = is_empty if is_empty is not None else (F.col("draught") == 0)
    cargo = (F.col("type_name") == "Cargo") | F.col("type_name").startswith("Cargo - ")
    return vt.where(cargo & F.coalesce(pred, F.lit(False))).select(F.col("mmsi").alias("sourcemmsi"), "type_name")


def vessel_type_inference(spark, folder):
    """Predicted type group for vessels without a usable static type (features are checkpointed)."""
    S.use_checkpoint_dir(spark, S.checkpoint_dir(spark))
    return _infer(_pos(spark, folder), _t(spark, folder, "ais_static"), _t(spark, folder, "ship_type_codes"))


# -------------------------------------------------------------------------------------------------- spatial


def positions_in_fishing_areas(spark, folder):
    return SP.positions_in_fishing_areas(_pos(spark, folder), _t(spark, folder, "fishing_zones"))


def fishing_zone_monthly_traffic(spark, folder):
    return SP.fishing_zone_monthly_traffic(_pos(spark, folder), _t(spark, folder, "fishing_zones"))


def ports_in_protected_areas(spark, folder):
    return SP.ports_in_protected_areas(_t(spark, folder, "port_points"), _t(spark, folder, "protected_sites"))


def positions_at_sea(spark, folder):
    return SP.positions_at_sea(_pos(spark, folder), _t(spark, folder, "coast_polygons"))


def protected_site_visits(spark, folder):
    return SP.protected_site_visits(_pos(spark, folder), _t(spark, folder, "protected_sites"))


# ----------------------------------------------------------------------------------------------------- feed


def ingest_raw_feed(spark, folder):
    """Raw feed lines parsed to reports; reports and quarantined lines are written as tables."""
    feed = _t(spark, folder, "ais_feed")
    rejects = FD.feed_rejects(feed).where(F.col("topic") == FD.RAW_TOPIC)
    return jobs.write_parsed(FD.ingest_raw(feed), rejects, output_dir(spark, "ingest_raw_feed"))


def ingest_gridded_feed(spark, folder):
    """Gridded feed lines parsed to reports; reports and quarantined lines are written as tables."""
    feed = _t(spark, folder, "ais_feed")
    rejects = FD.feed_rejects(feed).where(F.col("topic") == FD.GRIDDED_TOPIC)
    return jobs.write_parsed(FD.ingest_gridded(feed), rejects, output_dir(spark, "ingest_gridded_feed"))


def feed_rejects(spark, folder):
    return FD.feed_rejects(_t(spark, folder, "ais_feed"))


def far_from_ports_job(spark, folder):
    """Open-sea job on the raw feed, writing labelled 11-field lines."""
    return jobs.far_from_ports_job(
        _t(spark, folder, "ais_feed"), _t(spark, folder, "port_points"), output_dir(spark, "far_from_ports_job")
    )


def export_gridded_feed(spark, folder):
    """Stored reports as keyed gridded feed lines, written to a feed folder."""
    return jobs.write_table(FD.export_gridded_feed(_pos(spark, folder)), S.new_run_folder(output_dir(spark, "export_gridded_feed")))
