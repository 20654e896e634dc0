"""Reports of a live stream handed on in time order, key by key, with Spark's own keyed state.

Reports arrive hours late, but sequences need them by `(ts, id)`.  So each key's reports wait in state until the watermark
passes them: then no earlier one can still come.  A timer releases them, and a `Sequence` turns them into results with the
little that it remembers of the reports before.

Reports wait in packed pieces, each a stretch of time.  A piece is read when the turn of its first report comes, so a task
holds the reports of a few pieces, however many its busiest key has.  They also travel in packs, as Spark hands rows to
keyed state one value at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from heapq import heappop, heappush, heapreplace
from itertools import chain, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

# Given what is remembered (None at first) and the next report: result rows, and what to remember from then on.
Sequence = Callable[[dict | None, dict], tuple[list[tuple], dict]]

DAY = 86400
STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Reports in a piece, and how many are sorted at once before they are cut into pieces.
PIECE, SORTED = 5_000, 50_000
# Reports of all keys that are packed at once.
PACKED = 200_000


class InOrder(StatefulProcessor):
    """Runs a `Sequence` over each key's reports in the order of `(ts, id)`; rows begin with the fields of `reports`, `ts` and `id` first."""

    def __init__(self, sequence: Sequence, reports: T.StructType, results: T.StructType):
        self.sequence, self.names, self.results = sequence, reports.names, results.names

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "first bigint, number bigint", "reports string")
        self.remembered = handle.getValueState("remembered", "text string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        width, earliest = len(self.names), []
        while new := [row[:width] for row in islice(rows, SORTED)]:
            earliest.append(self._keep(sorted(new, key=_place)))
        if earliest:
            self.handle.registerTimer(1000 * min(earliest))
        return iter([])

    def _keep(self, reports: list) -> int:
        """Let sorted reports wait; returns the time of the first."""
        for at in range(0, len(reports), PIECE):
            piece = reports[at:at + PIECE]
            self.waiting.updateValue((piece[0][0], uuid.uuid4().int >> 65), (json.dumps(piece),))
        return reports[0][0]

    def _due(self, passed: int) -> Iterator[list]:
        """Waiting reports up to the time `passed`, in order; the later ones go on waiting."""
        pieces = sorted(tuple(piece) for piece in self.waiting.keys())
        later = next((first for first, _ in pieces if first > passed), None)
        opened = []  # a heap of sorted pieces: the place of the next report of each, and the rest
        for number, piece in enumerate(pieces):
            if piece[0] > passed:
                break
            yield from _merged(opened, piece[0])
            reports = iter(json.loads(self.waiting.getValue(piece)[0]))
            self.waiting.removeKey(piece)
            report = next(reports)
            heappush(opened, (*_place(report), number, report, reports))
        yield from _merged(opened, passed + 1)
        if opened:
            rest = sorted(chain.from_iterable([report, *reports] for *_, report, reports in opened), key=_place)
            later = min(self._keep(rest), later or rest[0][0])
        if pieces and later is not None:
            self.handle.registerTimer(1000 * later)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        result, memory, before = Row(*self.results), None, self.remembered.get()
        if before is not None:
            memory = json.loads(before[0])
        changed = False
        for report in self._due(timerValues.getCurrentWatermarkInMs() // 1000):
            found, memory = self.sequence(memory, dict(zip(self.names, report)))
            changed = True
            for values in found:
                yield result(*values)
        if changed:
            self.remembered.update((json.dumps(memory),))

    def close(self) -> None:
        pass


class PackedInOrder(InOrder):
    """`InOrder` for the packs of `packed`; reports that come after the watermark has passed them are left out."""

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        passed = timerValues.getCurrentWatermarkInMs() // 1000
        return super().handleInputRows(key, (report for row in rows for report in json.loads(row.reports) if report[0] > passed), timerValues)


def _place(report) -> tuple[int, int]:
    return report[0], report[1]


def _merged(opened: list, before: int) -> Iterator[list]:
    """Takes the reports before a time from a heap of sorted pieces, in order."""
    while opened and opened[0][0] < before:
        _, _, number, report, reports = opened[0]
        yield report
        report = next(reports, None)
        if report is None:
            heappop(opened)
        else:
            heapreplace(opened, (*_place(report), number, report, reports))


def _values(column: pa.ChunkedArray) -> list:
    return column.to_pylist() if column.null_count else column.to_numpy().tolist()


def packed(stream: DataFrame, key: str, names: list[str]) -> DataFrame:
    """Packs of reports: `key`, the `event_time` of the latest one, and the fields `names` of all, `ts` and `id` first, as text.

    A pack holds what a task reads of one key at a time, so a busy key arrives in few rows.
    """
    # The field of the event time carries the watermark.
    schema = T.StructType([stream.schema[key], stream.schema["event_time"], T.StructField("reports", T.StringType())])

    def pack(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        table = table.take(pc.sort_indices(table, [(key, "ascending"), ("ts", "ascending")]))
        keys, fields = _values(table[key]), [_values(table[name]) for name in names]
        ends = [*(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        texts = [json.dumps(list(zip(*(field[begin:end] for field in fields)))) for begin, end in zip([0, *ends], ends)]
        latest = table.select([key, "event_time"]).take([end - 1 for end in ends]).combine_chunks()
        return latest.append_column("reports", pa.array(texts, pa.string())).to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= PACKED:
                yield pack(held)
                held = []
        if sum(map(len, held)):
            yield pack(held)

    return stream.mapInArrow(run, schema)


def with_event_time(stream: DataFrame, allowance_s: int = DAY) -> DataFrame:
    """The stream with `event_time` and a watermark: reports up to `allowance_s` older than the latest one still count."""
    return stream.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", f"{allowance_s + 1} seconds")


def in_order(stream: DataFrame, key: str, sequence: Sequence, results: T.StructType) -> DataFrame:
    """Results of `sequence` over each key's reports; `stream` comes from `with_event_time`."""
    stream.sparkSession.conf.set(STORE, ROCKS_DB)  # the only store that keeps timers
    names = ["ts", "id", *[name for name in stream.columns if name not in ("ts", "id", "event_time")]]
    reports = T.StructType([stream.schema[name] for name in names])
    return packed(stream, key, names).groupBy(key).transformWithState(PackedInOrder(sequence, reports, results), results, "Append", "EventTime")


def append_table(results: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start the stream and append its results to the table at `out_dir`, each row once whatever fails in between."""
    writer = results.writeStream.format("parquet").outputMode("append").option("path", out_dir).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
