"""Static and voyage reports: one current row per vessel, its identity changes, and merging batches.

Static reports repeat (many per vessel, exact repeats included), so every join with position reports goes
through `current_vessel_static`, which keeps one row per vessel: the report with the greatest `t`, ties
broken by the greatest `static_id`.  It is a `max_by` aggregate, so partial aggregation keeps a vessel with
very many reports cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakewatch.operators.tracks import with_previous
from wakewatch.session import write_once

CURRENT_COLUMNS = ["mmsi", "static_id", "t", "imonumber", "callsign", "shipname", "shiptype", "draught", "destination"]


def clean_name(c: Column) -> Column:
    """Ship name without trailing '@' or blank characters and leading blanks; empty becomes null."""
    s = F.regexp_replace(F.regexp_replace(c, r"[@\s]+$", ""), r"^\s+", "")
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def clean_destination(c: Column) -> Column:
    """Destination without surrounding blanks, in upper case; empty becomes null."""
    s = F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def current_vessel_static(static: DataFrame) -> DataFrame:
    """One row per vessel from its latest static report (greatest `t`, then greatest `static_id`)."""
    payload = F.struct(
        "static_id", "t", "imonumber", "callsign", clean_name(F.col("shipname")).alias("shipname"),
        "shiptype", "draught", "destination",
    )
    return (
        static.groupBy(F.col("sourcemmsi").alias("mmsi"))
        .agg(F.max_by(payload, F.struct("t", "static_id")).alias("r"))
        .select("mmsi", "r.*")
        .select(*CURRENT_COLUMNS)
    )


def vessel_static_changes(static: DataFrame, chunk_seconds: int = 30 * 86400) -> DataFrame:
    """One row per report and field (shipname, shiptype, destination) whose value differs from the
    vessel's previous report; values as text, nulls equal to each other."""
    v = static.select(
        F.col("sourcemmsi").alias("mmsi"), F.col("static_id").alias("id"), F.col("t").alias("ts"),
        clean_name(F.col("shipname")).alias("shipname"),
        F.col("shiptype").cast("string").alias("shiptype"),
        clean_destination(F.col("destination")).alias("destination"),
    )
    p = with_previous(v, "mmsi", ["shipname", "shiptype", "destination"], chunk_seconds).where(
        F.col("prev").isNotNull()
    )
    fields = ["shipname", "shiptype", "destination"]
    changes = F.array(
        *[
            F.when(
                ~F.col(f).eqNullSafe(F.col(f"prev.{f}")),
                F.struct(F.lit(f).alias("field"), F.col(f"prev.{f}").alias("old_value"), F.col(f).alias("new_value")),
            )
            for f in fields
        ]
    )
    return (
        p.select("mmsi", F.col("id").alias("static_id"), F.col("ts").alias("t"), F.explode(changes).alias("c"))
        .where(F.col("c").isNotNull())
        .select("mmsi", "static_id", "t", "c.field", "c.old_value", "c.new_value")
    )


# ------------------------------------------------------------------------------------------------- upsert


def _latest_version(spark: SparkSession, table_path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    versions = sorted(
        s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory() and s.getPath().getName().startswith("v=")
    )
    done = [v for v in versions if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_path}/{v}/_SUCCESS"))]
    return f"{table_path}/{done[-1]}" if done else None


def read_vessel_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest committed version of a vessel table written by `upsert_vessel_static`."""
    v = _latest_version(spark, table_path)
    return spark.read.parquet(v) if v else None


def upsert_vessel_static(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of static reports into the vessel table at `table_path`, keyed by mmsi.

    A report replaces a vessel's row only when its `(t, static_id)` is greater, so batches can be merged in
    any order and merging one again changes nothing.  Each merge writes a new version folder
    (`v=<n>`) next to the previous ones and is committed by its `_SUCCESS` marker, so readers never see a
    half-written table and a failed merge leaves the last good version in place.
    """
    incoming = current_vessel_static(batch)
    cur_path = _latest_version(spark, table_path)
    merged = incoming
    if cur_path:
        cur = spark.read.parquet(cur_path).select(*CURRENT_COLUMNS)
        both = cur.unionByName(incoming)
        merged = (
            both.groupBy("mmsi")
            .agg(F.max_by(F.struct(*CURRENT_COLUMNS[1:]), F.struct("t", "static_id")).alias("r"))
            .select("mmsi", "r.*")
        )
    n = int(cur_path.rsplit("v=", 1)[1]) + 1 if cur_path else 1
    out = f"{table_path.rstrip('/')}/v={n:08d}"
    write_once(merged.select(*CURRENT_COLUMNS), out)
    return spark.read.parquet(out)
