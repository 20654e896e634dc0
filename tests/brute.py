"""Brute-force matchers: plain Python state machines over sorted sequences, used to check the Spark jobs."""

import math


def grid(lon, lat):
    return math.floor((9.713331 - abs(lon)) / 0.0054) + 1666 * math.floor((50.887634 - lat) / 0.00525)


def normalise(rows):
    out = []
    for r in rows:
        r = dict(r)
        r["speed"] = 0.0 if r["speed"] is None else r["speed"]
        r["course"] = 0.0 if r["course"] is None else r["course"]
        r["heading"] = 0 if r["heading"] is None else r["heading"]
        r["grid_id"] = grid(r["lon"], r["lat"])
        out.append(r)
    return out


def sequences(rows, key):
    d = {}
    for r in rows:
        d.setdefault(r[key], []).append(r)
    for k in d:
        d[k].sort(key=lambda r: (r["ts"], r["id"]))
    return d


def run_matches(seq, run, close):
    """(start, end) index pairs: a run opens on a run row, closes (consumed) on a close row, breaks otherwise."""
    out, start = [], None
    for i, x in enumerate(seq):
        if start is not None:
            if close(x, seq, start):
                out.append((start, i))
                start = None
                continue
            if run(x):
                continue
            start = None
            continue
        if run(x):
            start = i
    return out


def angle(x):
    d = abs(x["heading"] - x["course"])
    return 360 - d if d > 180 else d


RUN_SPECS = {
    "stopped": ("mmsi", lambda x: x["speed"] < 0.5, lambda x, s, st: x["speed"] > 0.5),
    "stopped_after_moving": ("mmsi", lambda x: x["speed"] > 5, lambda x, s, st: x["speed"] < 0.5),
    "low_speed": ("mmsi", lambda x: 0.5 <= x["speed"] < 5, lambda x, s, st: x["speed"] < 0.5 or x["speed"] > 5),
    "under_way": ("mmsi", lambda x: 2.7 <= x["speed"] < 50, lambda x, s, st: x["speed"] < 2.7 or x["speed"] > 50),
    "drift": ("mmsi", lambda x: angle(x) > 45, lambda x, s, st: x["speed"] > 5),
    "rendezvous": ("grid_id", lambda x: x["speed"] < 0.5,
                   lambda x, s, st: x["speed"] < 0.5 and x["mmsi"] != s[st]["mmsi"]),
}


def expected_runs(rows, name):
    key, run, close = RUN_SPECS[name]
    out = {}
    for seq in sequences(rows, key).values():
        for s, e in run_matches(seq, run, close):
            mean = sum(seq[j]["speed"] for j in range(s, e + 1)) / (e - s + 1)
            out[seq[e]["id"]] = (seq[s]["id"], e - s + 1, mean)
    return out


def expected_pairs(rows, cond):
    out = set()
    for seq in sequences(rows, "mmsi").values():
        for i in range(1, len(seq)):
            if cond(seq[i - 1], seq[i]):
                out.add((seq[i - 1]["id"], seq[i]["id"]))
    return out


def expected_slow_motion(rows):
    out = set()
    for seq in sequences(rows, "mmsi").values():
        n = 0
        for i, x in enumerate(seq):
            n = n + 1 if 0.5 <= x["speed"] <= 1 else 0
            if n and n % 10 == 0:
                out.add((seq[i - 9]["id"], x["id"]))
    return out


def expected_increasing(rows):
    out = set()
    for seq in sequences(rows, "mmsi").values():
        sp = [x["speed"] for x in seq]
        for i in range(len(seq) - 1):
            if 0 < sp[i] < sp[i + 1]:
                k = i + 2
                while k < len(seq) and sp[k] > sp[i + 1]:
                    if k - i >= 5:
                        out.add((seq[i]["id"], seq[k]["id"]))
                    k += 1
    return out


def expected_following(rows):
    out = set()
    for seq in sequences(rows, "grid_id").values():
        start = None
        for i, b in enumerate(seq):
            if start is not None:
                if any(abs(seq[e]["ts"] - b["ts"]) < 120 and seq[e]["mmsi"] != b["mmsi"]
                       and b["speed"] - seq[e]["speed"] > 5 and abs(b["course"] - seq[e]["course"]) <= 5
                       for e in range(start, i)):
                    out.add((seq[start]["id"], b["id"]))
                    start = None
                    continue
                if b["speed"] > 15:
                    continue
                start = None
                continue
            if b["speed"] > 15:
                start = i
    return out
