"""Traffic summaries: counts by country, type, month and cell, speed extremes and data quality.

Every summary is an aggregate with partial (map-side) aggregation.  Lookups against small dimension
tables (countries, type codes) are broadcast after a size check.  Where position reports meet the vessel
table, reports are first reduced to per-vessel counts, so the join moves one row per vessel, not one per
report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakewatch.functions.geo import haversine_m
from wakewatch.functions.grid import grid_id
from wakewatch.operators.static import current_vessel_static
from wakewatch.operators.tracks import DEFAULT_CHUNK_SECONDS, with_previous

# Speed code meaning "not available".
SPEED_UNAVAILABLE = 102.3
# Field and "not available" code of each position field.
UNAVAILABLE_CODES = [("speed", 102.3), ("course", 360.0), ("heading", 511), ("lon", 181.0), ("lat", 91.0), ("turn", -128)]
# Ship type names folded into two groups by `vessels_per_type_group`.
CARGO_NAMES = ["Cargo", "Cargo - Hazard A (Major)", "Cargo - Hazard B", "Cargo - Hazard C (Minor)",
               "Cargo - Hazard D (Recognizable)"]
TANKER_NAMES = ["Tanker", "Tanker - Hazard A (Major)", "Tanker - Hazard B", "Tanker - Hazard C (Minor)",
                "Tanker - Hazard D (Recognizable)"]


def local_time(ts: Column, tz: str = "UTC") -> Column:
    """Wall-clock time (timestamp without zone) in `tz` of epoch seconds, whatever the session zone."""
    return F.convert_timezone(None, F.lit(tz), F.timestamp_seconds(ts))


def month_of(ts: Column, tz: str = "UTC") -> Column:
    return F.date_format(local_time(ts, tz), "yyyy-MM")


def day_of(ts: Column, tz: str = "UTC") -> Column:
    return F.to_date(local_time(ts, tz))


def vessel_track(pos: DataFrame, mmsi: int) -> DataFrame:
    """All reports of one vessel; the filter is pushed to the Parquet scan."""
    return pos.where(F.col("mmsi") == F.lit(mmsi))


def positions_in_bbox(pos: DataFrame, lon_min: float, lon_max: float, lat_min: float, lat_max: float) -> DataFrame:
    """Reports inside a map extent, bounds included."""
    return pos.where(F.col("lon").between(lon_min, lon_max) & F.col("lat").between(lat_min, lat_max))


def zero_speed_count(pos: DataFrame) -> DataFrame:
    """Number of reports (not vessels) with speed exactly 0."""
    return pos.agg(F.count(F.when(F.col("speed") == 0, 1)).alias("n"))


def overspeed_vessels(pos: DataFrame, above: float = 80.0) -> DataFrame:
    """Distinct vessels reporting a speed above `above` (the 102.3 code counts; nulls do not)."""
    return pos.where(F.col("speed") > above).select("mmsi").distinct()


def overspeed_vessel_types(pos: DataFrame, static: DataFrame, above: float = 80.0) -> DataFrame:
    """Overspeed vessels with the ship type of their current static report (null when unknown)."""
    cur = current_vessel_static(static).select("mmsi", F.col("shiptype").alias("type"))
    return overspeed_vessels(pos, above).join(cur, "mmsi", "left")


def vessels_per_country(pos: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct vessels per flag country from the MMSI prefix; unknown prefixes form the 'None' group."""
    vessels = pos.select("mmsi").distinct().withColumn("mid", F.floor(F.col("mmsi") / F.lit(1000000)).cast("int"))
    c = countries.select("mid", "country")
    return (
        vessels.join(c, "mid", "left")
        .groupBy(F.coalesce(F.col("country"), F.lit("None")).alias("country"))
        .agg(F.count(F.lit(1)).alias("n_vessels"))
    )


def messages_per_month(pos: DataFrame, tz: str = "UTC") -> DataFrame:
    """Reports per calendar month in time zone `tz`."""
    return pos.groupBy(month_of(F.col("ts"), tz).alias("month")).agg(F.count(F.lit(1)).alias("n_messages"))


def vessel_types(static: DataFrame, types: DataFrame) -> DataFrame:
    """Current static row of each vessel, whole, with `type_name`, the name of its ship type."""
    cur = current_vessel_static(static)
    t = types.select(F.col("type_code").alias("shiptype"), "type_name")
    return cur.join(t, "shiptype", "left")


def vessels_per_type(static: DataFrame, types: DataFrame) -> DataFrame:
    """Vessels per detailed type name; unknown types form the null group."""
    return vessel_types(static, types).groupBy("type_name").agg(F.count(F.lit(1)).alias("n_vessels"))


def type_group(name: Column) -> Column:
    """Cargo and tanker names (plain and the four hazard classes) folded into two groups."""
    return (
        F.when(name.isin(*CARGO_NAMES), F.lit("Cargo Ships"))
        .when(name.isin(*TANKER_NAMES), F.lit("Tanker Ships"))
        .otherwise(name)
    )


def vessels_per_type_group(counts: DataFrame) -> DataFrame:
    """Sums per-type vessel counts after folding cargo and tanker hazard classes."""
    return counts.groupBy(type_group(F.col("type_name")).alias("type_group")).agg(
        F.sum("n_vessels").cast("long").alias("n_vessels")
    )


def message_share_per_type(pos: DataFrame, static: DataFrame, types: DataFrame) -> DataFrame:
    """Percentage of all reports sent by each ship type (null type is its own group)."""
    per_vessel = pos.groupBy("mmsi").agg(F.count(F.lit(1)).alias("n"))
    vt = vessel_types(static, types).select("mmsi", "type_name")
    per_type = per_vessel.join(vt, "mmsi", "left").groupBy("type_name").agg(F.sum("n").cast("long").alias("n_messages"))
    total = F.sum("n_messages").over(Window.partitionBy(F.lit(1)))
    return per_type.select("type_name", "n_messages", (F.lit(100.0) * F.col("n_messages") / total).alias("percentage"))


def approx_speed_quantiles_per_type(pos: DataFrame, static: DataFrame, types: DataFrame,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th speed percentiles per type name (rank error about n / accuracy)."""
    vt = vessel_types(static, types).select("mmsi", "type_name")
    speeds = pos.where(F.col("speed").isNotNull() & (F.col("speed") < SPEED_UNAVAILABLE)).select("mmsi", "speed")
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return (
        speeds.join(vt, "mmsi", "left")
        .groupBy("type_name")
        .agg(F.count(F.lit(1)).alias("n_speeds"), q.alias("q"))
        .select("type_name", "n_speeds", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def messages_per_cell(pos: DataFrame) -> DataFrame:
    """Per grid cell: reports, distinct vessels, first and last report time."""
    return pos.groupBy(grid_id("lon", "lat").alias("grid_id")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.countDistinct("mmsi").alias("n_vessels"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


def approx_vessels_per_cell(pos: DataFrame, log_registers: int = 12) -> DataFrame:
    """Per grid cell: exact report count and a HyperLogLog estimate of distinct vessels, near exact for small cells."""
    return pos.groupBy(grid_id("lon", "lat").alias("grid_id")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("mmsi", log_registers)), F.lit(1)).cast("double").alias("est_vessels"),
    )


def unavailable_value_counts(pos: DataFrame) -> DataFrame:
    """Per position field: all rows, null rows and rows holding the field's "not available" code."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f, code in UNAVAILABLE_CODES:
        aggs.append(F.count(F.when(F.col(f).isNull(), 1)).alias(f"{f}__null"))
        aggs.append(F.count(F.when(F.col(f) == F.lit(code), 1)).alias(f"{f}__na"))
    wide = pos.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f"{f}__null").alias("n_null"), F.col(f"{f}__na").alias("n_unavailable"))
            for f, _ in UNAVAILABLE_CODES
        ]
    )
    return wide.select("n_rows", F.explode(rows).alias("r")).select("r.field", "n_rows", "r.n_null", "r.n_unavailable")


def leg_distances(pos: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Great-circle metres of every leg between a vessel's consecutive reports."""
    p = with_previous(pos.select("id", "mmsi", "ts", "lat", "lon"), "mmsi", ["id", "ts", "lat", "lon"], chunk_seconds)
    return p.where(F.col("prev").isNotNull()).select(
        "mmsi", F.col("prev.id").alias("id_start"), F.col("prev.ts").alias("ts_start"),
        F.col("id").alias("id_end"), F.col("ts").alias("ts_end"),
        haversine_m(F.col("prev.lat"), F.col("prev.lon"), F.col("lat"), F.col("lon")).alias("metres"),
    )


def vessel_distance(pos: DataFrame) -> DataFrame:
    """Per vessel: reports, legs, total metres and first and last report time."""
    per = pos.groupBy("mmsi").agg(F.count(F.lit(1)).alias("n_reports"), F.min("ts").alias("first_ts"),
                                  F.max("ts").alias("last_ts"))
    dist = leg_distances(pos).groupBy("mmsi").agg(F.sum("metres").alias("total_m"))
    return per.join(dist, "mmsi", "left").select(
        "mmsi", "n_reports", (F.col("n_reports") - 1).alias("n_legs"),
        F.coalesce(F.col("total_m"), F.lit(0.0)).alias("total_m"), "first_ts", "last_ts",
    )


def vessel_daily_summary(pos: DataFrame) -> DataFrame:
    """Per vessel and UTC day: reports, top plausible speed, metres of the legs ending that day."""
    per = pos.groupBy("mmsi", day_of(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.max(F.when(F.col("speed") < SPEED_UNAVAILABLE, F.col("speed"))).alias("max_speed"),
    )
    dist = leg_distances(pos).groupBy("mmsi", day_of(F.col("ts_end")).alias("day")).agg(F.sum("metres").alias("d"))
    return per.join(dist, ["mmsi", "day"], "left").select(
        "mmsi", "day", "n_reports", "max_speed", F.coalesce(F.col("d"), F.lit(0.0)).alias("distance_m")
    )


def port_crossings(pos: DataFrame, cells: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Reports that enter port cells (`in_port`) or leave them, compared with the vessel's previous report `prev`."""
    zone = cells.select("grid_id").distinct().withColumn("in_port", F.lit(True))
    g = pos.select("id", "mmsi", "ts", grid_id("lon", "lat").alias("grid_id")).join(zone, "grid_id", "left")
    g = g.withColumn("in_port", F.coalesce(F.col("in_port"), F.lit(False)))
    return with_previous(g, "mmsi", ["ts", "in_port"], chunk_seconds).where(F.col("in_port") != F.col("prev.in_port")).drop("_chunk")


def port_calls(pos: DataFrame, cells: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Arrivals: reports in a port cell whose previous track report was not in a port cell."""
    return port_crossings(pos, cells, chunk_seconds).where("in_port").select("id", "mmsi", "ts", "grid_id", F.col("prev.ts").alias("prev_ts"))


def port_dwell_times(pos: DataFrame, cells: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Port calls with the report that ends them and their length in seconds; null for calls that nothing ends.

    Arrivals and departures alternate along a track, so a departure ends the call that the crossing before it began.
    """
    crossings = port_crossings(pos, cells, chunk_seconds)
    ends = with_previous(crossings.select("id", "mmsi", "ts", "in_port"), "mmsi", ["id"], chunk_seconds).where(~F.col("in_port") & F.col("prev").isNotNull())
    ends = ends.select(F.col("prev.id").alias("id"), F.col("id").alias("departure_id"), F.col("ts").alias("departure_ts"))
    return crossings.where("in_port").join(ends, "id", "left").select(
        "id", "mmsi", "grid_id", F.col("ts").alias("arrival_ts"), "departure_id", "departure_ts", (F.col("departure_ts") - F.col("ts")).alias("dwell_s")
    )


def encounter_pairs_per_day(encounters: DataFrame, cells: DataFrame) -> DataFrame:
    """Distinct pairs of vessels with an encounter outside port cells, by the UTC day on which it completes.

    Encounters of vessel 0, a lost id, don't count.
    """
    at_sea = encounters.join(cells.select("grid_id").distinct(), "grid_id", "left_anti").where("mmsi <> 0 and other_mmsi <> 0")
    pair = F.struct(F.least("mmsi", "other_mmsi"), F.greatest("mmsi", "other_mmsi"))
    return at_sea.groupBy(day_of(F.col("ts_end")).alias("day")).agg(F.countDistinct(pair).alias("n_pairs"))


def dedup_positions(pos: DataFrame) -> DataFrame:
    """One row per group of repeated receptions (equal in all columns but id; nulls equal): the first
    arrival's row plus the group size `n_copies`."""
    others = [c for c in pos.columns if c != "id"]
    return pos.groupBy(*others).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n_copies")).select(
        "id", *others, "n_copies"
    )


def late_reports(pos: DataFrame, allowance: int = 600, bucket_ids: int = 1_000_000) -> DataFrame:
    """Reports whose ts is more than `allowance` seconds below the largest ts of all earlier arrivals.

    The running maximum over arrival (id) order is computed in id buckets: a window inside each bucket,
    plus the maximum of all earlier buckets from a one-row-per-bucket summary.
    """
    b = F.floor(F.col("id") / F.lit(bucket_ids)).cast("long")
    x = pos.select("id", "mmsi", "ts").withColumn("_b", b)
    w = Window.partitionBy("_b").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    local = x.withColumn("_lm", F.max("ts").over(w))
    summ = x.groupBy("_b").agg(F.max("ts").alias("_bm"))
    carry = summ.withColumn(
        "_cm", F.max("_bm").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_b", "_cm")
    j = local.join(carry, "_b", "inner").withColumn("max_before", F.greatest("_lm", "_cm"))
    return j.where(F.col("ts") < F.col("max_before") - allowance).select(
        "id", "mmsi", "ts", "max_before", (F.col("max_before") - F.col("ts")).alias("lateness")
    )

