"""The detectors as sequences: what each remembers between two reports of a vessel or a grid cell.

They match the batch detectors of `wakewatch.operators`, report by report and with bounded memory, for streams that hand
on reports in order (`wakewatch.streaming.ordered`).
"""

from __future__ import annotations

from wakewatch.operators.alerts import ALERT_PAIRS

Report = dict


def angle(r: Report) -> float:
    d = abs(r["heading"] - r["course"])
    return 360.0 - d if d > 180 else d


# Of each run detector: whether a report belongs to the run, whether it closes it (given the run's first report), and
# what is measured of the first report.
VESSEL_RUNS = {
    "stopped": (lambda r: r["speed"] < 0.5, lambda r, first: r["speed"] > 0.5, lambda r: r["speed"]),
    "stopped_after_moving": (lambda r: r["speed"] > 5, lambda r, first: r["speed"] < 0.5, lambda r: r["speed"]),
    "low_speed": (lambda r: 0.5 <= r["speed"] < 5, lambda r, first: r["speed"] < 0.5 or r["speed"] > 5, None),
    "under_way": (lambda r: 2.7 <= r["speed"] < 50, lambda r, first: r["speed"] < 2.7 or r["speed"] > 50, lambda r: r["speed"]),
    "drift": (lambda r: angle(r) > 45, lambda r, first: r["speed"] > 5, angle),
}


def event(kind: str, first: Report, last: Report, n: int, measure: float | None, *more) -> tuple:
    return (kind, first["mmsi"], first["grid_id"], first["lat"], first["lon"], first["ts"], last["ts"], first["id"], last["id"], n, measure, *more)


def _pairs(a: Report, b: Report, kinds: set[str]) -> list[tuple]:
    """Events of two adjacent reports."""
    out, dv, dt = [], b["speed"] - a["speed"], b["ts"] - a["ts"]
    if "acceleration" in kinds and a["speed"] > 0.1 and (dv > 0 if dt == 0 else dv / dt >= 0.25):
        out.append(event("acceleration", a, b, 2, dv / dt if dt else None))
    if "speed_change" in kinds and 5 < abs(dv) < 70:
        out.append(event("speed_change", a, b, 2, dv))
    if "gap" in kinds and dt >= 1200:
        out.append(event("gap", a, b, 2, float(dt)))
    if "turn" in kinds and a["speed"] > 0 and abs(b["heading"] - a["heading"]) > 15:
        out.append(event("turn", a, b, 2, float(abs(b["heading"] - a["heading"]))))
    return out


def _slow_motion(m: dict, r: Report) -> list[tuple]:
    """Blocks of ten slow reports."""
    if not 0.5 <= r["speed"] <= 1:
        m["slow"] = None
        return []
    first, n = m.get("slow") or (r, 0)
    m["slow"] = [first, n + 1] if n < 9 else None
    return [event("slow_motion", first, r, 10, first["speed"])] if n == 9 else []


def _increasing_speed(m: dict, r: Report) -> list[tuple]:
    """Every start whose second speed all later ones exceed stays open; from the sixth report on it gives an event each time."""
    still = [[first, least, n + 1] for first, least, n in m.get("rising", []) if r["speed"] > least]
    out = [event("increasing_speed", first, r, n, r["speed"]) for first, _, n in still if n >= 6]
    before = m["last"]
    m["rising"] = still + ([[before, r["speed"], 2]] if before and 0 < before["speed"] < r["speed"] else [])
    return out


def vessel_events(kinds: set[str]):
    """Sequence of a vessel's events of the given kinds; reports carry `in_area` for protected areas."""

    def step(memory: dict | None, r: Report) -> tuple[list[tuple], dict]:
        m = memory or {"last": None, "runs": {}}
        out = _pairs(m["last"], r, kinds) if m["last"] else []
        for kind in VESSEL_RUNS.keys() & kinds:
            belongs, closes, measure = VESSEL_RUNS[kind]
            first, n, total = m["runs"].get(kind) or (None, 0, 0.0)
            if first and closes(r, first):
                out.append(event(kind, first, r, n + 1, measure(first) if measure else (total + r["speed"]) / (n + 1)))
                m["runs"][kind] = None
            else:
                m["runs"][kind] = [first or r, n + 1, total + r["speed"]] if belongs(r) else None
        if "slow_motion" in kinds:
            out += _slow_motion(m, r)
        if "increasing_speed" in kinds:
            out += _increasing_speed(m, r)
        if "protected_area" in kinds and r["in_area"]:
            out.append(event("protected_area", r, r, 1, None))
        m["last"] = r
        return out, m

    return step


def cell_encounters(memory: dict | None, r: Report) -> tuple[list[tuple], dict]:
    """Sequence of a grid cell's meetings and followings."""
    m, out = memory or {"still": None, "fast": None}, []
    first, n = m["still"] or (None, 0)
    if first and r["speed"] < 0.5 and r["mmsi"] != first["mmsi"]:
        out.append(event("rendezvous", first, r, n + 1, float(r["ts"] - first["ts"]), r["mmsi"]))
        m["still"] = None
    else:
        m["still"] = [first or r, n + 1] if r["speed"] < 0.5 else None
    first, n, recent = m["fast"] or (None, 0, [])
    recent = [e for e in recent if r["ts"] - e["ts"] < 120]
    if any(e["mmsi"] != r["mmsi"] and r["speed"] - e["speed"] > 5 and abs(r["course"] - e["course"]) <= 5 for e in recent):
        out.append(event("following", first, r, n + 1, r["speed"], r["mmsi"]))
        m["fast"] = None
    else:
        m["fast"] = [first or r, n + 1, [*recent, r]] if r["speed"] > 15 else None
    return out, m


def vessel_alerts(within: int | None = None):
    """Sequence of a vessel's composite alerts: first events wait for the next second event that a later report completes.

    With `within`, they wait no longer than so many seconds, which also bounds the memory.
    """
    detect = vessel_events({kind for pair in ALERT_PAIRS.values() for kind in pair})

    def step(memory: dict | None, r: Report) -> tuple[list[tuple], dict]:
        m = memory or {"events": None, "waiting": {}}
        found, m["events"] = detect(m["events"], r)
        by_kind: dict[str, list[tuple]] = {}
        for e in found:
            by_kind.setdefault(e[0], []).append(e)
        out = []
        for name, (a, b) in ALERT_PAIRS.items():
            waiting = [w for w in m["waiting"].get(name, []) if within is None or r["ts"] - w[0] <= within]
            if b in by_kind:
                second = by_kind[b][0]
                out += [(name, r["mmsi"], *w, second[6], second[8], second[3], second[4]) for w in waiting]
                waiting = []
            m["waiting"][name] = waiting + [[e[6], e[8], e[3], e[4]] for e in by_kind.get(a, [])]
        return out, m

    return step


def port_arrivals(memory: dict | None, r: Report) -> tuple[list[tuple], dict]:
    """Sequence of a vessel's arrivals: reports in port after one that was not."""
    arrived = memory is not None and r["in_port"] and not memory["in_port"]
    return [(r["id"], r["mmsi"], r["ts"], r["grid_id"], memory["ts"])] if arrived else [], {"in_port": r["in_port"], "ts": r["ts"]}
