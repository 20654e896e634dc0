"""Ordered sequences (vessel tracks, cell sequences) processed in time chunks.

Every detector reads a sequence: one key's reports (a vessel's, or a grid cell's) ordered by `(ts, id)`.
A plain `Window.partitionBy(key)` would put each key into one task, and the data is skewed: one harbour
ferry can send a large share of all reports and one anchorage cell holds a large share of the traffic.  So
sequences are cut into time chunks, `_chunk = floor(ts / chunk_seconds)`, and windows run per
`(key, _chunk)`.  What crosses a chunk boundary is carried explicitly:

* **ghost rows** - each chunk receives the key's previous report (the last row of the previous non-empty
  chunk) as a leading row flagged `_ghost`, so `lag` is exact for every real row;
* **chunk summaries** - one row per chunk (taken from its last row, after the local windows), folded per
  key in chunk order by a small Python step.  The fold sees only one row per chunk, so even a very hot key
  is a few thousand summary rows;
* **two hypotheses** - where a chunk's result depends on the state left by earlier chunks (is a run open
  at the chunk start?), the local windows compute both answers and the fold picks one.

Only closing rows (and streak rows for grouped detectors) meet the summaries in a join; the bulk of the
reports never moves after the single `(key, _chunk)` exchange.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wakewatch.session import stored

# Default chunk length: six hours of reports per key and task.
DEFAULT_CHUNK_SECONDS = 6 * 3600

_UP = Window.unboundedPreceding


def chunk_of(ts: Column, chunk_seconds: int) -> Column:
    return F.floor(ts / F.lit(chunk_seconds)).cast("long")


def with_ghosts(df: DataFrame, key: str, chunk_seconds: int) -> DataFrame:
    """Rows plus, per non-first chunk of a key, the key's previous row as a leading `_ghost` row.

    Rows that come from `sequenced` have theirs already.
    """
    if "_ghost" in df.columns:
        return df
    cols = [c for c in df.columns]
    base = df.withColumn("_chunk", chunk_of(F.col("ts"), chunk_seconds)).withColumn("_ghost", F.lit(False))
    last = base.groupBy(key, "_chunk").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols if c != key]), F.struct("ts", "id")).alias("_r")
    )
    nxt = F.lead("_chunk").over(Window.partitionBy(key).orderBy("_chunk"))
    ghosts = (
        last.withColumn("_next", nxt)
        .where(F.col("_next").isNotNull())
        .select(F.col(key), F.col("_next").alias("_chunk"), F.col("_r.*"))
        .withColumn("_ghost", F.lit(True))
    )
    return base.unionByName(ghosts.select(*base.columns))


@contextmanager
def sequenced(df: DataFrame, key: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> Iterator[DataFrame]:
    """The sequences of `key`, dealt out and sorted once for all detectors that run inside the `with` block.

    Detectors take the result in place of reports; their windows then need no exchange of their own.  Executors keep it on
    disk until the block ends, so results must be written within it.
    """
    rows = with_ghosts(df, key, chunk_seconds).repartition(key, "_chunk").sortWithinPartitions(key, "_chunk", "ts", "id")
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        rows.count()  # later plans can rely on the partitions that this leaves
        yield rows
    finally:
        rows.unpersist()


def in_chunks(df: DataFrame, chunk_seconds: int) -> DataFrame:
    """Rows with their `_chunk`, without ghosts."""
    return df.where(~F.col("_ghost")) if "_ghost" in df.columns else df.withColumn("_chunk", chunk_of(F.col("ts"), chunk_seconds))


def local_window(key: str) -> Window:
    return Window.partitionBy(key, "_chunk").orderBy("ts", "id")


def with_previous(df: DataFrame, key: str, cols: Iterable[str], chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Every row with `prev`, the struct of `cols` of the key's previous report (null for the first)."""
    w = local_window(key)
    g = with_ghosts(df, key, chunk_seconds)
    return (
        g.withColumn("prev", F.lag(F.struct(*[F.col(c) for c in cols])).over(w))
        .where(~F.col("_ghost"))
        .drop("_ghost")
    )


def chunk_offsets(base: DataFrame, key: str) -> DataFrame:
    """For each chunk of a key, `_offset`: how many of the key's rows lie in earlier chunks."""
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(_UP, -1)
    return base.groupBy(key, "_chunk").count().select(key, "_chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))


def with_latest(df: DataFrame, facts: DataFrame, key: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Every row of `df` (with `key` and `ts`) and `latest`: the `value` of its key's latest fact up to then, or null.

    `facts` holds `key`, `ts`, `id` (the greater one wins at equal times) and `value`, which is not null.
    """
    rows = df.withColumn("_fact", F.lit(False)).unionByName(
        facts.select(key, "ts", F.col("id").alias("_order"), F.col("value").alias("latest"), F.lit(True).alias("_fact")), allowMissingColumns=True
    ).withColumn("_chunk", chunk_of(F.col("ts"), chunk_seconds))
    last = rows.groupBy(key, "_chunk").agg(F.max_by("latest", F.when(F.col("_fact"), F.struct("ts", "_order"))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(_UP, -1)
    carried = last.select(key, "_chunk", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    upto = Window.partitionBy(key, "_chunk").orderBy("ts", F.desc("_fact"), "_order").rowsBetween(_UP, 0)
    found = rows.withColumn("latest", F.last("latest", ignorenulls=True).over(upto)).where(~F.col("_fact"))
    return found.join(carried, [key, "_chunk"]).select(*df.columns, F.coalesce("latest", "_carried").alias("latest"))


def numbered_with_previous(df: DataFrame, key: str, cols: Iterable[str], chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Every row with `prev` (see `with_previous`), `_chunk`, and its 1-based places `_rn` in the chunk and `_g` in its key's sequence."""
    w, g = local_window(key), with_ghosts(df, key, chunk_seconds)
    real = ~F.col("_ghost")
    rows = g.select(
        "*", F.lag(F.struct(*[F.col(c) for c in cols])).over(w).alias("prev"), F.sum(real.cast("long")).over(w.rowsBetween(_UP, 0)).alias("_rn"),
    ).where(real)
    base = in_chunks(df, chunk_seconds)
    return rows.join(chunk_offsets(base, key), [key, "_chunk"]).withColumn("_g", F.col("_offset") + F.col("_rn")).drop("_ghost", "_offset")


def fold_by_key(summary: DataFrame, key: str, step, init, schema: T.StructType) -> DataFrame:
    """Fold one-row-per-chunk summaries in `(key, _chunk)` order, with no per-key call overhead.

    `step(state, row) -> (out_row, state)` is applied to each summary row in chunk order; `init()` gives the
    state at each key's first chunk.  Rows are hash-partitioned by key and sorted within partitions, so
    one pass over each partition's Arrow batches folds every key it holds.
    """
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        cur, state = object(), None
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if r[key] != cur:
                    cur, state = r[key], init()
                row, state = step(state, r)
                out.append(row)
            yield pa.RecordBatch.from_pylist(out, arrow_schema)

    return summary.repartition(key).sortWithinPartitions(key, "_chunk").mapInArrow(run, schema)


# ---------------------------------------------------------------------------------------------------------
# Run matching.
#
# A run detector has a run predicate R and a close predicate C.  Scanning a sequence with state none/open:
#   none: an R row opens a run at itself;
#   open: a C row closes the match (start .. row) and is consumed (state none); else an R row continues;
#         any other row breaks the run (state none).
# A row is a candidate when its predecessor is R and it is C.  Candidates in a streak of adjacent
# candidates alternate: the first of a streak is accepted (closes a match), the next is not, and so on.
# Only the leading candidate streak of a chunk depends on the state at the chunk start, which is why the
# local pass computes acceptance under both entry states, N (none) and O (open).
# ---------------------------------------------------------------------------------------------------------

_START_FIELDS = ["id", "ts", "mmsi", "grid_id", "lat", "lon", "m0"]
_START_TYPES = {
    "id": T.LongType(), "ts": T.LongType(), "mmsi": T.IntegerType(), "grid_id": T.IntegerType(),
    "lat": T.DoubleType(), "lon": T.DoubleType(), "m0": T.DoubleType(),
}


def _start_struct() -> Column:
    return F.struct(
        *[F.col(c) for c in _START_FIELDS], F.col("_rn").alias("rn"), F.col("_pb").alias("pb")
    )


def _fold_schema(key: str, key_type: T.DataType) -> T.StructType:
    fields = [
        T.StructField(key, key_type), T.StructField("_chunk", T.LongType()),
        T.StructField("_entry", T.StringType()), T.StructField("_offset", T.LongType()),
        T.StructField("_c_g", T.LongType()), T.StructField("_c_sum", T.DoubleType()),
    ]
    fields += [T.StructField(f"_c_{c}", _START_TYPES[c]) for c in _START_FIELDS]
    return T.StructType(fields)


def _run_step(key: str):
    def step(st, r):
        state, payload, offset = st
        row = {key: r[key], "_chunk": r["_chunk"], "_entry": state, "_offset": offset}
        if payload is not None:
            row["_c_g"], row["_c_sum"] = payload["g"], payload["sum"]
            for c in _START_FIELDS:
                row[f"_c_{c}"] = payload[c]
        kind = r["kind_n"] if state == "N" else r["kind_o"]
        if kind == "N":
            state, payload = "N", None
        elif kind == "L":
            h = "n" if state == "N" else "o"
            payload = {c: r[f"x{h}_{c}"] for c in _START_FIELDS}
            payload["g"] = offset + int(r[f"x{h}_rn"])
            payload["sum"] = float(r["total"]) - float(r[f"x{h}_pb"])
            state = "O"
        else:  # carried: the open run continues through the whole chunk
            payload = dict(payload, sum=payload["sum"] + float(r["total"]))
            state = "O"
        return row, (state, payload, offset + int(r["n"]))

    return step


def run_matches(
    df: DataFrame,
    key: str,
    run: Column,
    close: Column,
    m0: Column,
    value: Column | None = None,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Matches of a run pattern on the sequences of `key`.

    `df` holds `id, ts, mmsi, grid_id, lat, lon` and whatever `run`, `close`, `m0` and `value` read.  `close`
    may read `prev` (struct of the previous row's `mmsi` and `ts`).  `m0` is the per-row value reported for a match's
    first row; `value` (optional) is summed over the match's rows.  Result: one row per match with the first
    row's fields (`s_*`), the closing row's fields, `n_points` and `v_sum`.
    """
    w = local_window(key)
    val = value if value is not None else F.lit(0.0)
    prepared = df.select(
        "*",
        m0.cast("double").alias("m0"),
        F.coalesce(val.cast("double"), F.lit(0.0)).alias("_v"),
        F.coalesce(run, F.lit(False)).alias("_R"),
    )

    g = with_ghosts(prepared, key, chunk_seconds)
    real = ~F.col("_ghost")
    upto = w.rowsBetween(_UP, 0)
    before = w.rowsBetween(_UP, -1)
    # Level 1: place in chunk, prefix sums, previous row, first row.
    g = g.select(
        "*",
        F.sum(F.when(real, 1).otherwise(0)).over(upto).alias("_rn"),
        F.sum(F.when(real, F.col("_v")).otherwise(0.0)).over(upto).alias("_P"),
        F.lag(F.struct("mmsi", "ts", "_R")).over(w).alias("prev"),
    ).withColumn("_pb", F.col("_P") - F.col("_v"))
    g = g.withColumn("_C", F.coalesce(close, F.lit(False)))
    g = g.withColumn("_cand", real & F.coalesce(F.col("prev._R"), F.lit(False)) & F.col("_C"))
    # Level 2: last breaking row, last non-candidate, the row after a break, the chunk's first row.
    after_nr = F.when(real & (F.col("_rn") >= 2) & ~F.coalesce(F.col("prev._R"), F.lit(True)), _start_struct())
    g = g.select(
        "*",
        F.max(F.when(real & ~F.col("_R"), F.col("_rn"))).over(before).alias("_lnr"),
        F.max(F.when(real & ~F.col("_cand"), F.col("_rn"))).over(upto).alias("_lnc"),
        F.last(after_nr, ignorenulls=True).over(upto).alias("_snr"),
        F.first(F.when(real, _start_struct()), ignorenulls=True).over(upto).alias("_first"),
    )
    lead_par = (F.col("_rn") - 1) % 2
    in_par = (F.col("_rn") - F.col("_lnc") - 1) % 2 == 0
    g = g.withColumn(
        "_acc_n", F.col("_cand") & F.when(F.col("_lnc").isNotNull(), in_par).otherwise(lead_par == 1)
    ).withColumn(
        "_acc_o", F.col("_cand") & F.when(F.col("_lnc").isNotNull(), in_par).otherwise(lead_par == 0)
    )
    # Level 3: last accepted close before each row, and whether the previous row was one.
    g = g.select(
        "*",
        *[F.max(F.when(F.col(f"_acc_{h}"), F.col("_rn"))).over(before).alias(f"_lacc_{h}") for h in ("n", "o")],
        *[F.coalesce(F.lag(f"_acc_{h}").over(w), F.lit(False)).alias(f"_pacc_{h}") for h in ("n", "o")],
    )
    # Level 4: the row after the last accepted close; then the start of the run each row belongs to.
    g = g.select(
        "*",
        *[F.last(F.when(F.col(f"_pacc_{h}"), _start_struct()), ignorenulls=True).over(upto).alias(f"_sacc_{h}")
          for h in ("n", "o")],
    )
    for h in ("n", "o"):
        s_nr = F.col("_lnr") + 1
        s_acc = F.col(f"_lacc_{h}") + 1
        g = g.withColumn(
            f"_start_{h}",
            F.when(s_nr.isNull() & s_acc.isNull(), F.lit(None))
            .when(s_acc.isNull() | (s_nr.isNotNull() & (s_nr >= s_acc)), F.col("_snr"))
            .otherwise(F.col(f"_sacc_{h}")),
        )
    g = g.where(real)

    # Chunk summaries from each chunk's last row.
    is_last = F.lead(F.lit(1)).over(w).isNull()
    # Both the chunk summaries and the closing rows come from the same windowed rows; those few are written to
    # the shared folder, so the windows run once and each call reads its input anew.
    marked = (
        g.withColumn("_is_last", is_last)
        .where(F.col("_is_last") | F.col("_acc_n") | F.col("_acc_o"))
        .select(*dict.fromkeys([key, "_chunk", *_START_FIELDS]), "_rn", "_P", "_R", "_acc_n", "_acc_o", "_start_n", "_start_o", "_first", "_is_last")
    )
    marked = stored(marked, "marked_reports")
    last_rows = marked.where("_is_last")

    def exit_kind(h: str) -> Column:
        open_after = F.col("_R") & ~F.col(f"_acc_{h}")
        k = F.when(~open_after, F.lit("N")).when(F.col(f"_start_{h}").isNotNull(), F.lit("L"))
        return k.otherwise(F.lit("L") if h == "n" else F.lit("C"))

    def exit_struct(h: str) -> Column:
        if h == "n":
            return F.coalesce(F.col("_start_n"), F.col("_first"))
        return F.col("_start_o")

    summary = last_rows.select(
        F.col(key), F.col("_chunk"), F.col("_rn").alias("n"), F.col("_P").alias("total"),
        exit_kind("n").alias("kind_n"), exit_kind("o").alias("kind_o"),
        *[exit_struct(h)[c].alias(f"x{h}_{c}") for h in ("n", "o") for c in _START_FIELDS + ["rn", "pb"]],
    )
    key_type = prepared.schema[key].dataType
    entry = fold_by_key(summary, key, _run_step(key), lambda: ("N", None, 0), _fold_schema(key, key_type))

    closes = marked.where(F.col("_acc_n") | F.col("_acc_o")).select(
        F.col(key), "_chunk", "_rn", "_P", "_acc_n", "_acc_o", "_start_n", "_start_o", "_first",
        *[F.col(c).alias(f"e_{c}") for c in _START_FIELDS if c != "m0"],
        F.col("m0").alias("e_m0"),
    )
    j = closes.join(entry, [key, "_chunk"], "inner")
    is_o = F.col("_entry") == "O"
    j = j.where(F.when(is_o, F.col("_acc_o")).otherwise(F.col("_acc_n")))
    local = F.when(is_o, F.col("_start_o")).otherwise(F.coalesce(F.col("_start_n"), F.col("_first")))
    j = j.withColumn("_ls", local)
    has_local = F.col("_ls").isNotNull()
    out = j.select(
        *[F.when(has_local, F.col(f"_ls.{c}")).otherwise(F.col(f"_c_{c}")).alias(f"s_{c}") for c in _START_FIELDS],
        *[F.col(f"e_{c}").alias(c) for c in _START_FIELDS if c != "m0"],
        F.col("e_m0").alias("m_end"),
        F.when(has_local, F.col("_rn") - F.col("_ls.rn") + 1)
        .otherwise(F.col("_offset") + F.col("_rn") - F.col("_c_g") + 1)
        .cast("int")
        .alias("n_points"),
        F.when(has_local, F.col("_P") - F.col("_ls.pb")).otherwise(F.col("_c_sum") + F.col("_P")).alias("v_sum"),
    )
    return out


def exclusive_matches(
    df: DataFrame, key: str, run: Column, close: Column, m0: Column, value: Column | None = None, chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """`run_matches` for patterns whose `close` never holds for a `run` report.

    Then every closing report right after a run ends a match, whatever came before, and only runs that cross a chunk's
    boundary leave their chunk.
    """
    w, real = local_window(key), ~F.col("_ghost")
    upto = w.rowsBetween(_UP, 0)
    prepared = df.select(
        "*", m0.cast("double").alias("m0"), F.coalesce(value.cast("double") if value is not None else F.lit(0.0), F.lit(0.0)).alias("_v"),
        F.coalesce(run, F.lit(False)).alias("_R"),
    )
    g = with_ghosts(prepared, key, chunk_seconds).select(
        "*", F.sum(real.cast("long")).over(upto).alias("_rn"), F.sum(F.when(real, F.col("_v")).otherwise(0.0)).over(upto).alias("_P"),
        F.lag(F.struct("mmsi", "ts", "_R")).over(w).alias("prev"), F.lead(F.lit(1)).over(w).isNull().alias("_is_last"),
    ).withColumn("_pb", F.col("_P") - F.col("_v"))
    after_run = F.coalesce(F.col("prev._R"), F.lit(False))
    begins = real & F.col("_R") & ~after_run
    g = g.select("*", F.last(F.when(begins, _start_struct()), ignorenulls=True).over(upto).alias("_start"), (after_run & F.coalesce(close, F.lit(False))).alias("_closes"))
    known = F.col(key).isNotNull() & F.col("_chunk").isNotNull()  # a report without key or time belongs to no sequence
    marked = g.where(known & real & (F.col("_closes") | F.col("_is_last") & F.col("_R"))).select(
        *dict.fromkeys([key, "_chunk", *_START_FIELDS]), "_rn", "_P", "_closes", "_start"
    )
    marked = stored(marked, "marked_reports")

    # A run that crosses boundaries: its first chunk has its start, and its later ones belong to it up to the closing report.
    local = F.col("_start").isNotNull()
    w = Window.partitionBy(key).orderBy("_chunk", "_rn")
    crossing = marked.where(~F.col("_closes") | ~local).withColumn("_run", F.count(F.when(~F.col("_closes"), F.col("_start"))).over(w))
    earlier = Window.partitionBy(key, "_run").orderBy("_chunk", "_rn").rowsBetween(_UP, -1)
    crossing = crossing.select(
        "*", F.first("_start").over(earlier).alias("_s"),
        F.sum(F.when(local, F.col("_rn") - F.col("_start.rn") + 1).otherwise(F.col("_rn"))).over(earlier).alias("_n_before"),
        F.sum(F.when(local, F.col("_P") - F.col("_start.pb")).otherwise(F.col("_P"))).over(earlier).alias("_v_before"),
    ).where("_closes")

    def result(rows: DataFrame, start: str, n: Column, total: Column) -> DataFrame:
        return rows.select(
            *[F.col(f"{start}.{c}").alias(f"s_{c}") for c in _START_FIELDS], *[c for c in _START_FIELDS if c != "m0"],
            F.col("m0").alias("m_end"), n.cast("int").alias("n_points"), total.alias("v_sum"),
        )

    within = result(marked.where(F.col("_closes") & local), "_start", F.col("_rn") - F.col("_start.rn") + 1, F.col("_P") - F.col("_start.pb"))
    return within.unionByName(result(crossing, "_s", F.col("_n_before") + F.col("_rn"), F.col("_v_before") + F.col("_P")))


# ---------------------------------------------------------------------------------------------------------
# Streaks: maximal runs of adjacent rows meeting a predicate.
# ---------------------------------------------------------------------------------------------------------


def _streak_schema(key: str, key_type: T.DataType, tail_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField(key, key_type), T.StructField("_chunk", T.LongType()),
            T.StructField("_offset", T.LongType()), T.StructField("_p", T.LongType()),
            T.StructField("_sg", T.LongType()), T.StructField("_last9", T.ArrayType(tail_type)),
        ]
    )


def _streak_step(key: str):
    def step(st, r):
        p, sg, last9, offset = st
        row = {key: r[key], "_chunk": r["_chunk"], "_offset": offset, "_p": p, "_sg": sg, "_last9": list(last9)}
        n, trail = int(r["n"]), int(r["trail"])
        tail = list(r["tail"]) if r["tail"] is not None else []
        if r["has_break"]:
            p = trail
            sg = offset + n - trail + 1 if trail > 0 else None
            last9 = tail[len(tail) - min(9, trail):] if trail > 0 else []
        else:
            if p == 0:
                sg = offset + 1
            p = p + n
            last9 = (last9 + tail)[-9:]
        return row, (p, sg, last9, offset + n)

    return step


def streak_rows(
    df: DataFrame,
    key: str,
    pred: Column,
    tail_cols: list[str],
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Rows meeting `pred`, each with its streak's id and its place in the streak.

    Adds `_streak` (global row number of the streak's first row within the key's sequence), `_pos` (0-based
    place in the streak), `_g` (global row number) and `_back9`, the struct of `tail_cols` of the row nine
    places earlier when that row belongs to the streak (null otherwise).
    """
    w = local_window(key)
    g = with_ghosts(df.withColumn("_S", F.coalesce(pred, F.lit(False))), key, chunk_seconds)
    real = ~F.col("_ghost")
    tail = F.struct(*[F.col(c) for c in tail_cols])
    g = (
        g.withColumn("_rn", F.sum(F.when(real, 1).otherwise(0)).over(w.rowsBetween(_UP, 0)))
        .withColumn("_lnb", F.max(F.when(real & ~F.col("_S"), F.col("_rn"))).over(w.rowsBetween(_UP, 0)))
        .withColumn("_lag9", F.lag(tail, 9).over(w))
        .withColumn("_tail", F.collect_list(F.when(real, tail)).over(w.rowsBetween(-8, 0)))
        .where(real)
    )
    is_last = F.lead(F.lit(1)).over(w).isNull()
    summary = g.withColumn("_is_last", is_last).where("_is_last").select(
        F.col(key), "_chunk", F.col("_rn").alias("n"),
        F.col("_lnb").isNotNull().alias("has_break"),
        F.when(F.col("_lnb").isNotNull(), F.col("_rn") - F.col("_lnb")).otherwise(F.col("_rn")).alias("trail"),
        F.col("_tail").alias("tail"),
    )
    key_type = df.schema[key].dataType
    tail_type = g.schema["_lag9"].dataType
    entry = fold_by_key(summary, key, _streak_step(key), lambda: (0, None, [], 0),
                        _streak_schema(key, key_type, tail_type))
    rows = g.where(F.col("_S")).join(entry, [key, "_chunk"], "inner")
    local = F.col("_lnb").isNotNull()
    pos = F.when(local, F.col("_rn") - F.col("_lnb") - 1).otherwise(F.col("_p") + F.col("_rn") - 1)
    streak = F.when(local, F.col("_offset") + F.col("_lnb") + 1).otherwise(
        F.when(F.col("_p") > 0, F.col("_sg")).otherwise(F.col("_offset") + 1)
    )
    back_idx = F.size("_last9") - (F.lit(10) - F.col("_rn")) + 1
    back9 = F.when(
        F.col("_rn") >= 10, F.col("_lag9")
    ).otherwise(F.when(back_idx >= 1, F.element_at(F.col("_last9"), back_idx.cast("int"))))
    return (
        rows.withColumn("_pos", pos.cast("long"))
        .withColumn("_streak", streak.cast("long"))
        .withColumn("_g", (F.col("_offset") + F.col("_rn")).cast("long"))
        .withColumn("_back9", F.when(F.col("_pos") >= 9, back9))
        .drop("_S", "_lnb", "_lag9", "_tail", "_offset", "_p", "_sg", "_last9", "_ghost")
    )


def global_row_numbers(df: DataFrame, key: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Every row with `_g`, its 1-based place in its key's `(ts, id)` order, without a per-key window."""
    w = local_window(key)
    base = in_chunks(df, chunk_seconds)
    return (
        base.withColumn("_rn", F.row_number().over(w))
        .join(chunk_offsets(base, key), [key, "_chunk"], "inner")
        .withColumn("_g", (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_offset", "_rn")
    )


def map_sorted_groups(df: DataFrame, keys: list[str], order: list[str], fn, schema: T.StructType) -> DataFrame:
    """Apply `fn(rows) -> rows` to complete groups of `keys`, rows sorted by `keys` then `order`.

    Like `groupBy(keys).applyInPandas`, but `fn` receives many complete groups at once (one Arrow batch's
    worth), so it can work across groups with vectorised numpy; `group_bounds` gives each row's group.  A
    group split across batches is held back until it is complete, so groups must be bounded, such as a key's
    rows in one time chunk.
    """
    names = [f.name for f in schema.fields]

    def run(batches):
        pending = None
        for pdf in batches:
            if pdf.empty:
                continue
            if pending is not None and len(pending):
                pdf = pd.concat([pending, pdf], ignore_index=True)
            k = pdf[keys]
            last = k.iloc[-1]
            in_last = (k == last).all(axis=1).to_numpy()
            pending = pdf[in_last].reset_index(drop=True)
            done = pdf[~in_last].reset_index(drop=True)
            if len(done):
                out = fn(done)
                if len(out):
                    yield out[names]
        if pending is not None and len(pending):
            out = fn(pending)
            if len(out):
                yield out[names]

    # The window brings complete groups together, with an exchange only if the rows need one.
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", place).mapInPandas(run, schema)


def group_bounds(pdf: pd.DataFrame, keys: list[str]):
    """For rows sorted by `keys`: (group number, first row index, end row index) of each row's group."""
    import numpy as np

    n = len(pdf)
    change = (pdf[keys] != pdf[keys].shift()).any(axis=1).to_numpy()
    if n:
        change[0] = True
    gno = np.cumsum(change) - 1
    firsts = np.nonzero(change)[0]
    ends = np.append(firsts[1:], n)
    return gno, firsts[gno], ends[gno]
