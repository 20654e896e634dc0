"""Position reports made up for tests."""

POSITION_DDL = (
    "id bigint, mmsi int, status int, turn int, speed double, course double, heading int, lon double, lat double, ts bigint"
)


def make_positions(spark, rows):
    """Positions from dicts (missing fields: status 0, turn 0, speed 1, course 0, heading 0, one cell)."""
    def num(v, kind):
        return None if v is None else kind(v)

    full = []
    for i, r in enumerate(rows):
        full.append((
            r.get("id", i), r.get("mmsi", 1), r.get("status", 0), r.get("turn", 0), num(r.get("speed", 1.0), float),
            num(r.get("course", 0.0), float), num(r.get("heading", 0), int), float(r.get("lon", -4.5)),
            float(r.get("lat", 48.3)), r.get("ts", 10 * i),
        ))
    return spark.createDataFrame(full, POSITION_DDL)
