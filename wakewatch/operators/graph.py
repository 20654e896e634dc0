"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakewatch.session import scratch_path


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """`node` and `component`, the smallest node that it is connected with, for every node of the edges.

    Each round gives a node the smallest label among its neighbours and then that label's own label, so labels
    travel ever further and a chain takes about the logarithm of its length.  Rounds go on until no label
    changes.  Labels are written to the session's shared folder after each, which keeps plans short and survives
    lost executors.  Edges with a null end are ignored.
    """
    spark, folder = edges.sparkSession, scratch_path(edges.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    links = stored(ends.union(ends.select("b", "a")).distinct(), "links")
    labels, rounds = stored(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "round=0"), 0
    while True:
        rounds += 1
        near = links.join(labels, links.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        hop = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("hop"))
        far = labels.select(F.col("node").alias("hop"), F.col("component").alias("far"))
        moved = stored(hop.join(far, "hop").select("node", "old", F.least("hop", "far").alias("component")), f"round={rounds}")
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels


def encounter_groups(encounters: DataFrame) -> DataFrame:
    """Vessels linked directly or through others by encounters: `mmsi, group_id, group_size`."""
    groups = connected_components(encounters.where("mmsi <> other_mmsi"), "mmsi", "other_mmsi")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").cast("int").alias("mmsi"), F.col("component").cast("int").alias("group_id"), "group_size")
