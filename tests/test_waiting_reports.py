"""Reports of a stream that wait for the watermark: they go out in order, and few are in memory at once."""

import json
import random
from types import SimpleNamespace

from pyspark.sql import types as T

from wakewatch.streaming import ordered

REPORTS = T.StructType([T.StructField(name, T.LongType()) for name in ("ts", "id", "mmsi")])


class Kept(dict):
    """Keyed state as Spark offers it, in memory."""

    def __init__(self):
        super().__init__()
        self.updateValue, self.getValue, self.removeKey = self.__setitem__, self.__getitem__, self.__delitem__
        self.value = None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def waiting(sequence):
    kept, timers = {}, []
    handle = SimpleNamespace(registerTimer=timers.append)
    handle.getMapState = handle.getValueState = lambda name, *schema: kept.setdefault(name, Kept())
    processor = ordered.InOrder(sequence, REPORTS, T.StructType([T.StructField("id", T.LongType())]))
    processor.init(handle)
    return processor, kept["waiting"], timers


def release(processor, ts):
    return processor.handleExpiredTimer((7,), SimpleNamespace(getCurrentWatermarkInMs=lambda: 1000 * ts), None)


def test_one_piece_is_read_at_a_time():
    processor, pieces, _ = waiting(lambda memory, r: ([(r["id"],)], r["id"]))
    n = 4 * ordered.PIECE
    processor.handleInputRows((7,), iter([(ts, ts, 7) for ts in range(n)]), None)
    assert len(pieces) == 4
    out = release(processor, n)
    assert next(out).id == 0
    assert len(pieces) == 3
    assert [r.id for r in out] == list(range(1, n)) and not pieces


def test_late_reports_find_their_place_and_later_ones_wait(monkeypatch):
    monkeypatch.setattr(ordered, "PIECE", 3)
    monkeypatch.setattr(ordered, "SORTED", 7)
    processor, pieces, timers = waiting(lambda memory, r: ([(r["id"],)], r["id"]))
    reports = [(i // 2, i, 7) for i in range(100)]
    random.Random(3).shuffle(reports)
    for part in (reports[:40], reports[40:]):
        processor.handleInputRows((7,), iter(part), None)
    assert [r.id for r in release(processor, 20)] == list(range(42))
    assert timers[-1] == 21_000 and pieces
    assert [r.id for r in release(processor, 60)] == list(range(42, 100))


def test_reports_travel_in_packs(spark):
    """A busy key's made-up reports reach its state in few rows, and those that the watermark has passed are left out."""
    reports = spark.range(3000).selectExpr("3000 - id as ts", "id", "cast(id % 3 as int) as mmsi").coalesce(1)
    packs = ordered.packed(ordered.with_event_time(reports), "mmsi", REPORTS.names).collect()
    assert sorted(pack.mmsi for pack in packs) == [0, 1, 2]
    assert {tuple(r) for pack in packs for r in json.loads(pack.reports)} == {tuple(r) for r in reports.collect()}
    kept, timers = Kept(), []
    processor = ordered.PackedInOrder(lambda memory, r: ([], r), REPORTS, REPORTS)
    processor.init(SimpleNamespace(registerTimer=timers.append, getMapState=lambda *_: kept, getValueState=lambda *_: Kept()))
    processor.handleInputRows((0,), iter(pack for pack in packs if pack.mmsi == 0), SimpleNamespace(getCurrentWatermarkInMs=lambda: 2_000_000))
    waiting_now = [r for (text,) in kept.values() for r in json.loads(text)]
    assert [r[0] for r in waiting_now] == [ts for ts in range(2001, 3001) if (3000 - ts) % 3 == 0] and timers == [1000 * waiting_now[0][0]]
