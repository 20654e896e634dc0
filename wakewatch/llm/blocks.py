"""Comparing the members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, group: str, size: Column, row: str, most: int, turn: int | None = None) -> DataFrame:
    """Deal the members of each group to blocks of about `most`, and each pair of blocks to one place.

    Adds `place`, a key of what must meet, and `block_a` and `side`: a member of an off-diagonal place meets those
    of the other `side` only.  With a `turn`, blocks are compared only within themselves, and members are dealt anew
    for each group and turn, so that two whom one group parts can meet in another.
    """
    dealt_by = F.xxhash64(F.col(row), F.lit(17)) if turn is None else F.xxhash64(F.col(row), F.col(group), F.lit(turn))
    dealt = members.withColumn("__blocks", F.ceil(size / most).cast("int")).withColumn("__own", F.pmod(dealt_by, F.col("__blocks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("__blocks") - 1) if turn is None else F.array("__own")
    met = dealt.withColumn("__other", F.explode(others))
    a, b = F.least("__own", "__other"), F.greatest("__own", "__other")
    return met.withColumns({"place": F.xxhash64(group, a, b), "side": F.when(a == b, 0).when(F.col("__own") == a, 1).otherwise(2)}).drop("__blocks", "__own", "__other")


def map_places(dealt: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply `function` to the rows of each place, all places of a task in one pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        out: list[pa.RecordBatch] = []

        def done(batch: pa.RecordBatch) -> None:
            if batch.num_rows > 1 and (found := function(batch)) is not None:
                out.append(found)

        for batch in batches:
            if not batch.num_rows:
                continue
            places = batch.column("place").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(places)]
            if rest and rest[-1].column("place")[0].as_py() != places[0]:
                done(pa.concat_batches(rest))
                rest = []
            for begin, end in zip(edges[:-2], edges[1:-1]):
                piece = batch.slice(begin, end - begin)
                done(pa.concat_batches([*rest, piece]) if rest else piece)
                rest = []
            rest.append(batch.slice(edges[-2]))
            if sum(b.num_rows for b in out) > 10_000:
                yield pa.concat_batches(out)
                out.clear()
        if rest:
            done(pa.concat_batches(rest))
        if out:
            yield pa.concat_batches(out)

    return dealt.repartition("place").sortWithinPartitions("place").mapInArrow(run, schema)


def meeting(side: np.ndarray) -> np.ndarray:
    """For each pair of a place's rows, whether they are to be compared: a matrix without its diagonal."""
    meet = (side[:, None] == 0) | (side[:, None] != side[None, :])
    np.fill_diagonal(meet, False)
    return meet


def smallest_linked(linked: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row the smallest row that it is connected with, itself included."""
    label = rows.copy()
    a, b = np.nonzero(linked)
    while len(a):
        new = label.copy()
        np.minimum.at(new, a, label[b])
        if (new == label).all():
            break
        label = new
    return label
