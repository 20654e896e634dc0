"""Column layouts shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored position report, as in the `ais_positions` table.
POSITION_COLUMNS = ["id", "mmsi", "status", "turn", "speed", "course", "heading", "lon", "lat", "ts"]

POSITION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("mmsi", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("turn", T.IntegerType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("course", T.DoubleType()),
        T.StructField("heading", T.IntegerType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

# One vessel event: its first report (position, cell, start) and the report that completes it (end).
EVENT_COLUMNS = [
    "event_type", "mmsi", "grid_id", "lat", "lon", "ts_start", "ts_end", "id_start", "id_end", "n_points", "measure",
]
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("mmsi", T.IntegerType()),
        T.StructField("grid_id", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("ts_start", T.LongType()),
        T.StructField("ts_end", T.LongType()),
        T.StructField("id_start", T.LongType()),
        T.StructField("id_end", T.LongType()),
        T.StructField("n_points", T.IntegerType()),
        T.StructField("measure", T.DoubleType()),
    ]
)
# Two-vessel events also name the vessel of the completing report.
ENCOUNTER_COLUMNS = EVENT_COLUMNS + ["other_mmsi"]
ENCOUNTER_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("other_mmsi", T.IntegerType())])

# A composite alert: event A of a vessel followed by its event B.
ALERT_COLUMNS = ["alert_type", "mmsi", "a_ts", "a_id", "a_lat", "a_lon", "b_ts", "b_id", "b_lat", "b_lon"]
ALERT_SCHEMA = T.StructType(
    [T.StructField("alert_type", T.StringType()), T.StructField("mmsi", T.IntegerType())]
    + [T.StructField(f"{event}_{name}", kind()) for event in "ab" for name, kind in (("ts", T.LongType), ("id", T.LongType), ("lat", T.DoubleType), ("lon", T.DoubleType))]
)
ARRIVAL_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("mmsi", T.IntegerType()), T.StructField("ts", T.LongType()),
     T.StructField("grid_id", T.IntegerType()), T.StructField("prev_ts", T.LongType())]
)
