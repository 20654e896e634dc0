"""Single-vessel behaviour detectors.

Each detector reads position reports and returns events, one row per match, in the shared event layout
(`wakewatch.schema.EVENT_COLUMNS`): the match's first report gives `mmsi, grid_id, lat, lon, ts_start,
id_start`; the report that completes it gives `ts_end, id_end`.  A track is one vessel's reports ordered by
`(ts, id)`; repeated receptions stay separate reports, and null speed, course and heading read as 0.

* adjacent pairs (`acceleration`, `speed_change`, `reporting_gap`, `sharp_turn`) compare a report with
  the previous one;
* runs (`stopped`, `stopped_after_moving`, `low_speed`, `under_way`, `drift`) are one or more adjacent run
  reports followed directly by a closing report; a closing report is consumed by its match;
* `slow_motion` cuts streaks into blocks of ten; `increasing_speed` emits every start and length of a
  speed-up sequence.

All of them run on time-chunked tracks (`wakewatch.operators.tracks`), so a vessel with a huge number of
reports is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakewatch.functions.grid import grid_id
from wakewatch.operators.tracks import (
    DEFAULT_CHUNK_SECONDS,
    exclusive_matches,
    fold_by_key,
    group_bounds,
    map_sorted_groups,
    numbered_with_previous,
    run_matches,
    streak_rows,
    with_previous,
)
from wakewatch.schema import EVENT_COLUMNS, EVENT_SCHEMA


def prepare_reports(pos: DataFrame) -> DataFrame:
    """Reports with their grid cell and null speed, course and heading read as 0.

    A stream's `event_time` stays, and so does the order of reports from `sequenced`.
    """
    if "_ghost" in pos.columns:
        return pos
    return pos.select(
        *[c for c in pos.columns if c == "event_time"],
        "id", "mmsi", "ts", "lat", "lon",
        grid_id("lon", "lat").alias("grid_id"),
        F.coalesce(F.col("speed"), F.lit(0.0)).alias("speed"),
        F.coalesce(F.col("course"), F.lit(0.0)).alias("course"),
        F.coalesce(F.col("heading"), F.lit(0)).alias("heading"),
    )


# ------------------------------------------------------------------------------------------ adjacent pairs


def _pairs(pos: DataFrame, chunk_seconds: int) -> DataFrame:
    rep = prepare_reports(pos)
    cols = ["id", "ts", "lat", "lon", "grid_id", "speed", "course", "heading"]
    return with_previous(rep, "mmsi", cols, chunk_seconds).where(F.col("prev").isNotNull())


def _pair_events(pairs: DataFrame, event_type: str, cond: Column, measure: Column) -> DataFrame:
    a = F.col("prev")
    return pairs.where(cond).select(
        F.lit(event_type).alias("event_type"),
        F.col("mmsi"),
        a["grid_id"].alias("grid_id"), a["lat"].alias("lat"), a["lon"].alias("lon"),
        a["ts"].alias("ts_start"), F.col("ts").alias("ts_end"),
        a["id"].alias("id_start"), F.col("id").alias("id_end"),
        F.lit(2).alias("n_points"),
        measure.cast("double").alias("measure"),
    )


def acceleration(pos: DataFrame, min_speed: float = 0.1, rate: float = 0.25,
                 chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Speed-ups: previous speed above `min_speed` and a rise of at least `rate` knots per second.

    Two reports with the same time match exactly when the speed rises; their rate is null.
    """
    p = _pairs(pos, chunk_seconds)
    dv = F.col("speed") - F.col("prev.speed")
    dt = F.col("ts") - F.col("prev.ts")
    r = F.when(dt != 0, dv / dt)
    cond = (F.col("prev.speed") > min_speed) & F.when(dt == 0, dv > 0).otherwise(r >= rate)
    return _pair_events(p, "acceleration", cond, r)


def speed_change(pos: DataFrame, lo: float = 5.0, hi: float = 70.0,
                 chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Speed changes strictly between `lo` and `hi` knots; the measure is the signed change."""
    p = _pairs(pos, chunk_seconds)
    dv = F.col("speed") - F.col("prev.speed")
    return _pair_events(p, "speed_change", (F.abs(dv) > lo) & (F.abs(dv) < hi), dv)


def reporting_gap(pos: DataFrame, seconds: int = 1200, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Communication gaps of at least `seconds` between consecutive reports; the measure is the silence."""
    p = _pairs(pos, chunk_seconds)
    dt = F.col("ts") - F.col("prev.ts")
    return _pair_events(p, "gap", dt >= seconds, dt)


def angle_between(a: Column, b: Column) -> Column:
    """Smallest angle between two headings in degrees (359 and 1 are 2 apart)."""
    d = F.abs(a - b) % 360
    return F.least(d, F.lit(360) - d)


def sharp_turn(pos: DataFrame, degrees: int = 15, circular: bool = False, skip_unavailable: bool = False,
               chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Heading changes above `degrees` after a moving report.

    By default angles do not wrap (359 to 1 is a 358-degree turn) and the "not available" heading 511 is a
    number; `circular=True` measures the smaller angle and `skip_unavailable=True` ignores pairs with 511.
    """
    p = _pairs(pos, chunk_seconds)
    h, ph = F.col("heading"), F.col("prev.heading")
    d = angle_between(h, ph) if circular else F.abs(h - ph)
    cond = (F.col("prev.speed") > 0) & (d > degrees)
    if skip_unavailable:
        cond = cond & (h != 511) & (ph != 511)
    return _pair_events(p, "turn", cond, d)


# ---------------------------------------------------------------------------------------------------- runs


def _run_events(pos: DataFrame, event_type: str, key: str, run: Column, close: Column, m0: Column,
                measure: str, chunk_seconds: int, value: Column | None = None, exclusive: bool = False) -> DataFrame:
    """Events of a run pattern; `exclusive` says that no report can both belong to a run and close one."""
    rep = prepare_reports(pos)
    m = (exclusive_matches if exclusive else run_matches)(rep, key, run, close, m0, value=value, chunk_seconds=chunk_seconds)
    if measure == "first":
        meas = F.col("s_m0")
    elif measure == "mean":
        meas = F.col("v_sum") / F.col("n_points")
    elif measure == "duration":
        meas = (F.col("ts") - F.col("s_ts")).cast("double")
    else:
        raise ValueError(measure)
    cols = [
        F.lit(event_type).alias("event_type"),
        F.col("s_mmsi").alias("mmsi"), F.col("s_grid_id").alias("grid_id"),
        F.col("s_lat").alias("lat"), F.col("s_lon").alias("lon"),
        F.col("s_ts").alias("ts_start"), F.col("ts").alias("ts_end"),
        F.col("s_id").alias("id_start"), F.col("id").alias("id_end"),
        F.col("n_points"), meas.cast("double").alias("measure"),
    ]
    if key == "grid_id":
        cols.append(F.col("mmsi").alias("other_mmsi"))
    return m.select(*cols)


def stopped(pos: DataFrame, below: float = 0.5, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Stops: reports below `below` knots closed by one above it (exactly `below` breaks the run)."""
    s = F.col("speed")
    return _run_events(pos, "stopped", "mmsi", s < below, s > below, s, "first", chunk_seconds, exclusive=True)


def stopped_after_moving(pos: DataFrame, moving: float = 5.0, below: float = 0.5,
                         chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Abrupt stops: reports above `moving` knots followed directly by one below `below`."""
    s = F.col("speed")
    return _run_events(pos, "stopped_after_moving", "mmsi", s > moving, s < below, s, "first", chunk_seconds, exclusive=below <= moving)


def low_speed(pos: DataFrame, lo: float = 0.5, hi: float = 5.0,
              chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Low-speed periods in [lo, hi), closed below `lo` or above `hi`; measure is the mean speed incl. close."""
    s = F.col("speed")
    return _run_events(pos, "low_speed", "mmsi", (s >= lo) & (s < hi), (s < lo) | (s > hi), s, "mean",
                       chunk_seconds, value=s, exclusive=True)


def under_way(pos: DataFrame, lo: float = 2.7, hi: float = 50.0,
              chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Passages under way: runs in [lo, hi) knots closed when the speed leaves that band."""
    s = F.col("speed")
    return _run_events(pos, "under_way", "mmsi", (s >= lo) & (s < hi), (s < lo) | (s > hi), s, "first",
                       chunk_seconds, exclusive=True)


def drift_angle() -> Column:
    """Angle between heading and course folded to [0, 180]; heading 511 counts as a number."""
    d = F.abs(F.col("heading").cast("double") - F.col("course"))
    return F.when(d > 180, F.lit(360.0) - d).otherwise(d)


def within_gap(max_gap: int | None) -> Column:
    """Whether a report comes at most `max_gap` seconds after the one before it; always true without a limit."""
    return F.lit(True) if max_gap is None else F.col("ts") - F.col("prev.ts") <= max_gap


def drift(pos: DataFrame, angle: float = 45.0, speed: float = 5.0, skip_unavailable: bool = False, max_gap: int | None = None,
          chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Drifting: heading and course differ by more than `angle`, closed by the next report above `speed`.

    `skip_unavailable=True` does not count a report with heading 511 or course 360 as drifting.  With `max_gap`, the
    closing report must follow the one before it within so many seconds.
    """
    a = drift_angle()
    run = a > angle
    if skip_unavailable:
        run = run & (F.col("heading") != 511) & (F.col("course") != 360)
    return _run_events(pos, "drift", "mmsi", run, (F.col("speed") > speed) & within_gap(max_gap), a, "first", chunk_seconds)


# ------------------------------------------------------------------------------------------- slow motion


def slow_motion(pos: DataFrame, lo: float = 0.5, hi: float = 1.0, n: int = 10,
                chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Blocks of ten adjacent reports between `lo` and `hi` knots; each streak is cut from its start."""
    if n != 10:
        raise ValueError("blocks are ten reports long")
    rep = prepare_reports(pos)
    s = F.col("speed")
    rows = streak_rows(rep, "mmsi", (s >= lo) & (s <= hi), ["id", "ts", "grid_id", "lat", "lon", "speed"],
                       chunk_seconds)
    b = F.col("_back9")
    return rows.where(F.col("_pos") % 10 == 9).select(
        F.lit("slow_motion").alias("event_type"), F.col("mmsi"),
        b["grid_id"].alias("grid_id"), b["lat"].alias("lat"), b["lon"].alias("lon"),
        b["ts"].alias("ts_start"), F.col("ts").alias("ts_end"),
        b["id"].alias("id_start"), F.col("id").alias("id_end"),
        F.lit(10).alias("n_points"), b["speed"].cast("double").alias("measure"),
    )


# -------------------------------------------------------------------------------------- increasing speed


def next_not_above(s: np.ndarray) -> np.ndarray:
    """For each p, the first k > p with s[k] <= s[p] (len(s) when none), vectorised.

    Range minima over power-of-two blocks let every position jump, from the largest block down, over
    blocks whose minimum is still above its value (binary lifting): O(n log n) numpy work.
    """
    n = len(s)
    mins = [s.astype(float)]
    width = 1
    while width * 2 <= n:
        prev = mins[-1]
        nxt = np.full(n, np.inf)
        nxt[: n - width] = np.minimum(prev[: n - width], prev[width:])
        mins.append(nxt)
        width *= 2
    pos = np.arange(1, n + 1)
    for lvl in range(len(mins) - 1, -1, -1):
        step = 1 << lvl
        ok = pos + step <= n
        idx = np.where(ok, pos, 0)
        jump = ok & (mins[lvl][idx] > s)
        pos = np.where(jump, pos + step, pos)
    return pos


_FIRST = ["id", "ts", "grid_id", "lat", "lon", "speed"]


def _increasing_in_chunks(n: int):
    """Matches that end in complete chunks (rows sorted by vessel, chunk and place), vectorised across chunks.

    A chunk's rows follow those that earlier chunks have left open: rows which a match's later speeds must exceed.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        _, begin, end = group_bounds(pdf, ["mmsi", "_chunk"])
        s, g, carried = pdf["speed"].to_numpy(dtype=float), pdf["_g"].to_numpy(), pdf["_carried"].to_numpy(dtype=bool)
        before = np.concatenate([[0], np.cumsum(carried)])
        own = begin + before[end] - before[begin]  # the chunk's first row of its own
        first_speed = pdf["first_speed"].to_numpy(dtype=float)
        second = np.flatnonzero((own < end) & (carried | (first_speed > 0) & (s > first_speed)))
        stop = np.minimum(next_not_above(s)[second], end[second])
        at = own[second]
        first = at + np.maximum(g[second] + n - 1 - g[at], 0)
        count = np.maximum(stop - first, 0)
        k = np.repeat(second, count)
        last = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        start = {c: pdf[f"first_{c}"].to_numpy()[k] for c in _FIRST}
        return pd.DataFrame(
            {
                "event_type": "increasing_speed",
                "mmsi": pdf["mmsi"].to_numpy()[k].astype("int32"),
                "grid_id": pd.array(start["grid_id"], dtype="Int32"),
                "lat": start["lat"],
                "lon": start["lon"],
                "ts_start": start["ts"].astype("int64"),
                "ts_end": pdf["ts"].to_numpy()[last].astype("int64"),
                "id_start": start["id"].astype("int64"),
                "id_end": pdf["id"].to_numpy()[last].astype("int64"),
                "n_points": (g[last] - g[k] + 2).astype("int32"),
                "measure": s[last],
            }
        )

    return run


def _carry_open(state: list, row: dict) -> tuple[dict, list]:
    """What a chunk inherits, and what is still open after it: each slower speed in it closes the faster ones."""
    return {"mmsi": row["mmsi"], "_chunk": row["_chunk"], "open": state}, [o for o in state if o["speed"] < row["lowest"]] + row["open"]


def increasing_speed(pos: DataFrame, n: int = 5, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Speed-up sequences s0..sk, k >= `n`, with 0 < s0 < s1 and s2..sk all above s1; every start and length.

    A start stays open while later speeds exceed its s1.  Open starts have ever higher s1, so there are never more than
    distinct speeds; they are handed from chunk to chunk, and no task holds more than a chunk of a track.  The output
    grows with the square of a sequence's length.
    """
    rep = prepare_reports(pos)
    rep = rep.select("mmsi", *_FIRST, *[c for c in ("_chunk", "_ghost") if c in rep.columns])
    rows = numbered_with_previous(rep, "mmsi", _FIRST, chunk_seconds)
    # Python would turn a column of ids with nulls into floats, so missing ids and times are 0; nothing reads those.
    first = [F.coalesce(F.col("prev")[c], F.lit(0)).alias(f"first_{c}") if c in ("id", "ts") else F.col("prev")[c].alias(f"first_{c}") for c in _FIRST]
    rows = rows.select("mmsi", "_chunk", "_rn", "_g", "id", "ts", "speed", *first)
    later = Window.partitionBy("mmsi", "_chunk").orderBy(F.desc("_g")).rowsBetween(Window.unboundedPreceding, -1)
    is_open = (F.col("first_speed") > 0) & (F.col("speed") > F.col("first_speed")) & F.coalesce(F.min("speed").over(later) > F.col("speed"), F.lit(True))
    opened = rows.withColumn("is_open", is_open)
    fields = ["_g", "speed", *[f"first_{c}" for c in _FIRST]]
    summary = opened.groupBy("mmsi", "_chunk").agg(
        F.min("speed").alias("lowest"), F.sort_array(F.collect_list(F.when(F.col("is_open"), F.struct(*fields)))).alias("open")
    )
    schema = T.StructType([summary.schema[c] for c in ("mmsi", "_chunk", "open")])
    carried = fold_by_key(summary, "mmsi", _carry_open, list, schema).where(F.size("open") > 0)
    # A chunk's first row brings along the starts that earlier chunks have left open.
    none = F.lit(0).cast("bigint")
    own = F.struct(*[F.col(c) for c in fields], "id", "ts", F.lit(False).alias("_carried"))
    earlier = F.transform("open", lambda o: F.struct(*[o[c].alias(c) for c in fields], none.alias("id"), none.alias("ts"), F.lit(True).alias("_carried")))
    both = rows.join(carried, ["mmsi", "_chunk"], "left").select(
        "mmsi", "_chunk", F.inline(F.when(F.col("_rn") == 1, F.concat(F.coalesce(earlier, F.array()), F.array(own))).otherwise(F.array(own)))
    )
    return map_sorted_groups(both, ["mmsi", "_chunk"], ["_g"], _increasing_in_chunks(n), EVENT_SCHEMA)


__all__ = [
    "prepare_reports", "acceleration", "speed_change", "reporting_gap", "sharp_turn", "stopped",
    "stopped_after_moving", "low_speed", "under_way", "drift", "slow_motion", "increasing_speed",
    "EVENT_COLUMNS",
]
