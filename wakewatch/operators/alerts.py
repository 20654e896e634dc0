"""Composite alerts: event A of a vessel followed later by its event B.

`followed_by` is a forward as-of join: each A pairs with the same vessel's first B whose closing report
`(ts_end, id_end)` comes strictly after A's.  Several As can share one B; an A without a later B gives no
row; a time limit is optional.  It runs per `(mmsi, time chunk of ts_end)` with a descending window that
carries the nearest later B, and each chunk's earliest event supplies the nearest B of later chunks, so a
vessel with very many events is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakewatch.operators.tracks import DEFAULT_CHUNK_SECONDS, chunk_of
from wakewatch.schema import ALERT_COLUMNS
from wakewatch.session import stored

_UP = Window.unboundedPreceding

# The composite alerts: event A, then event B.
ALERT_PAIRS = {
    "illegal_fishing_turn": ("protected_area", "turn"),
    "illegal_fishing_low_speed": ("protected_area", "low_speed"),
    "illegal_fishing_gap": ("protected_area", "gap"),
    "stop_and_turn": ("stopped", "turn"),
    "suspicious_stop": ("stopped_after_moving", "gap"),
}


def union_events(*events: DataFrame) -> DataFrame:
    """Bag union of event tables (by column name)."""
    out = events[0]
    for e in events[1:]:
        out = out.unionByName(e, allowMissingColumns=True)
    return out


def followed_by(a: DataFrame, b: DataFrame, alert_type: str,
                chunk_seconds: int = DEFAULT_CHUNK_SECONDS * 4, within: int | None = None) -> DataFrame:
    """Pair each A event with the vessel's first later B event (as-of join, see module docstring).

    With `within`, an A whose B comes more than so many seconds later gives no row.
    """
    cols = ["mmsi", "ts_end", "id_end", "lat", "lon"]
    events = a.select(F.lit("a").alias("event_type"), *cols).unionByName(b.select(F.lit("b").alias("event_type"), *cols))
    return all_followed_by(events, {alert_type: ("a", "b")}, chunk_seconds, within)


def all_followed_by(events: DataFrame, pairs: dict[str, tuple[str, str]], chunk_seconds: int = DEFAULT_CHUNK_SECONDS * 4,
                    within: int | None = None) -> DataFrame:
    """`followed_by` for every alert of `pairs` (kinds of its A and its B), with all events dealt out once."""
    firsts, seconds = {a for a, _ in pairs.values()}, sorted({b for _, b in pairs.values()})
    events = events.select("event_type", "mmsi", "ts_end", "id_end", "lat", "lon", chunk_of(F.col("ts_end"), chunk_seconds).alias("_chunk"))
    is_second = F.col("event_type").isin(seconds)
    rows = events.where(is_second | F.col("event_type").isin(list(firsts))).withColumn("_side", F.when(is_second, 0).otherwise(1))
    if both := firsts.intersection(seconds):  # a kind that is A of one alert and B of another takes part as both
        rows = rows.union(events.where(F.col("event_type").isin(list(both))).withColumn("_side", F.lit(1)))
    place = F.struct(F.col("ts_end").alias("ts"), F.col("id_end").alias("id"), "lat", "lon")
    found = {k: F.when((F.col("_side") == 0) & (F.col("event_type") == k), place) for k in seconds}
    w = Window.partitionBy("mmsi", "_chunk").orderBy(F.desc("ts_end"), F.desc("id_end"), F.desc("_side"))
    # A events and each chunk's earliest event are written to the shared folder, so all events are sorted only once.
    nearest = [F.last(found[k], ignorenulls=True).over(w.rowsBetween(_UP, -1)).alias(f"_next_{k}") for k in seconds]
    marked = stored(rows.select("*", *nearest, F.lead(F.lit(1)).over(w).isNull().alias("_earliest")).where("_side = 1 or _earliest"), "paired_events")
    local = marked.where("_side = 1")
    # What later chunks hold first of each kind.
    opening = marked.where("_earliest").select("mmsi", "_chunk", *[F.coalesce(found[k], f"_next_{k}").alias(k) for k in seconds])
    later = Window.partitionBy("mmsi").orderBy(F.desc("_chunk")).rowsBetween(_UP, -1)
    carried = opening.select("mmsi", "_chunk", *[F.last(k, ignorenulls=True).over(later).alias(f"_later_{k}") for k in seconds])
    alerts = F.array(*[
        F.when(F.col("event_type") == a, F.struct(F.lit(name).alias("alert_type"), F.coalesce(f"_next_{b}", f"_later_{b}").alias("b"))) for name, (a, b) in pairs.items()
    ])
    out = local.join(carried, ["mmsi", "_chunk"], "left").withColumn("_alert", F.explode(alerts)).where("_alert.b is not null")
    if within is not None:
        out = out.where(F.col("_alert.b.ts") - F.col("ts_end") <= within)
    return out.select(
        "_alert.alert_type", "mmsi",
        F.col("ts_end").alias("a_ts"), F.col("id_end").alias("a_id"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"),
        *[F.col(f"_alert.b.{c}").alias(f"b_{c}") for c in ("ts", "id", "lat", "lon")],
    ).select(*ALERT_COLUMNS)


def alert_incidents(alerts: DataFrame, within: int = 21600, pause: int = 3600, chunk_seconds: int = DEFAULT_CHUNK_SECONDS * 4) -> DataFrame:
    """Alerts merged into one incident per vessel and occasion, as a work list for the watch.

    An alert lasts from its first event to its second, at most `within` seconds; longer ones and those of vessel 0, a lost id,
    are left out.  Alerts that overlap or lie at most `pause` seconds apart belong to one incident.  They are merged within time
    chunks first, and the merged spans once more across chunks.
    """
    first = F.struct("ts_start", "a_id", "alert_type", "lat", "lon")
    spans = alerts.where((F.col("b_ts") - F.col("a_ts") <= within) & (F.col("mmsi") != 0)).select(
        "mmsi", "alert_type", "a_id", F.col("a_ts").alias("ts_start"), F.col("b_ts").alias("ts_end"), F.col("a_lat").alias("lat"), F.col("a_lon").alias("lon")
    ).select("mmsi", "ts_start", "ts_end", F.lit(1).cast("long").alias("n_alerts"), F.array("alert_type").alias("types"), first.alias("first"))

    def merged(df: DataFrame, *keys: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy("ts_start", "first")
        apart = F.col("ts_start") - F.max("ts_end").over(w.rowsBetween(_UP, -1)) > pause
        numbered = df.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_n", F.sum("_new").over(w.rowsBetween(_UP, 0)))
        return numbered.groupBy(*keys, "_n").agg(
            F.min("ts_start").alias("ts_start"), F.max("ts_end").alias("ts_end"), F.sum("n_alerts").alias("n_alerts"),
            F.array_distinct(F.flatten(F.collect_set("types"))).alias("types"), F.min("first").alias("first"),
        ).drop("_n")

    in_chunks = merged(spans.withColumn("_chunk", chunk_of(F.col("ts_start"), chunk_seconds)), "mmsi", "_chunk").drop("_chunk")
    return merged(in_chunks, "mmsi").select(
        "mmsi", "ts_start", "ts_end", "n_alerts", F.array_join(F.array_sort("types"), ",").alias("alert_types"), "first.lat", "first.lon"
    )
