"""Compare a Spark result with reference SQL run by DuckDB over the same stored tables."""

from __future__ import annotations

import math
from pathlib import Path

TABLES = ["ais_positions", "ais_feed", "ais_static", "ship_type_codes", "mid_countries", "port_points",
          "protected_sites", "fishing_zones", "coast_polygons"]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _key(row: tuple) -> tuple:
    return tuple("<f>" if isinstance(v, float) else (v.isoformat() if hasattr(v, "isoformat") else v) for v in row)


def _close(x, y, rel: float, abs_: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_)
    return x == y


def same_rows(spark_rows: list[tuple], ref_rows: list[tuple], rel: float = 1e-9, abs_: float = 1e-9):
    """Bag equality with doubles compared within a tolerance; returns (equal, only_in_spark, only_in_ref)."""
    from collections import defaultdict

    groups = defaultdict(list)
    for r in ref_rows:
        groups[_key(r)].append(r)
    extra = []
    for r in spark_rows:
        cand = groups.get(_key(r), [])
        hit = next((i for i, c in enumerate(cand) if all(_close(x, y, rel, abs_) for x, y in zip(r, c))), None)
        if hit is None:
            extra.append(r)
        else:
            cand.pop(hit)
    missing = [r for g in groups.values() for r in g]
    return not extra and not missing, extra[:5], missing[:5]
