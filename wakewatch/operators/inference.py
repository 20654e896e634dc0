"""Ship type group inference from movement behaviour.

Vessels with a usable static type label a training set; vessels without one (no static report, null,
0 or a code without a name) get a predicted type group.  Features are per-vessel aggregates of their
reports and events, computed by Spark; the model is a Spark ML random forest, trained and applied on the
cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakewatch.operators.reports import SPEED_UNAVAILABLE, type_group, vessel_types

FEATURES = [
    "n_reports", "mean_speed", "max_speed", "stopped_share", "slow_share", "fast_share", "sd_speed",
    "lat_span", "lon_span", "mean_turn", "heading_na_share", "active_days",
]


def movement_features(pos: DataFrame) -> DataFrame:
    """Per-vessel behaviour features (one aggregate pass over the reports)."""
    s = F.when(F.col("speed") < SPEED_UNAVAILABLE, F.col("speed"))
    return pos.groupBy("mmsi").agg(
        F.count(F.lit(1)).cast("double").alias("n_reports"),
        F.coalesce(F.avg(s), F.lit(0.0)).alias("mean_speed"),
        F.coalesce(F.max(s), F.lit(0.0)).alias("max_speed"),
        F.avg(F.when(s < 0.5, 1.0).otherwise(0.0)).alias("stopped_share"),
        F.avg(F.when((s >= 0.5) & (s < 5), 1.0).otherwise(0.0)).alias("slow_share"),
        F.avg(F.when(s >= 15, 1.0).otherwise(0.0)).alias("fast_share"),
        F.coalesce(F.stddev_pop(s), F.lit(0.0)).alias("sd_speed"),
        (F.max(F.when(F.col("lat") < 90, F.col("lat"))) - F.min(F.col("lat"))).alias("lat_span"),
        (F.max(F.when(F.col("lon") < 180, F.col("lon"))) - F.min(F.col("lon"))).alias("lon_span"),
        F.coalesce(F.avg(F.abs(F.when(F.col("turn") != -128, F.col("turn")))), F.lit(0.0)).alias("mean_turn"),
        F.avg(F.when(F.col("heading") == 511, 1.0).otherwise(0.0)).alias("heading_na_share"),
        F.countDistinct(F.floor(F.col("ts") / 86400)).cast("double").alias("active_days"),
    ).na.fill(0.0)


def labelled_vessels(pos: DataFrame, static: DataFrame, types: DataFrame) -> DataFrame:
    """Features with `type_group` (null when the vessel has no usable static type)."""
    vt = vessel_types(static, types).select(
        "mmsi", F.when(F.col("shiptype") > 0, type_group(F.col("type_name"))).alias("type_group")
    )
    return movement_features(pos).join(vt, "mmsi", "left")


def fit_type_model(train: DataFrame, seed: int = 7, num_trees: int = 40):
    """Fit the feature assembler and a random forest on labelled vessels; returns a PipelineModel whose
    output has `predicted_group` and `probability`."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

    idx = StringIndexer(inputCol="type_group", outputCol="label", handleInvalid="skip").fit(train)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=6, seed=seed),
            IndexToString(inputCol="prediction", outputCol="predicted_group", labels=idx.labels),
        ]
    )
    return pipe.fit(idx.transform(train))


def vessel_type_inference(pos: DataFrame, static: DataFrame, types: DataFrame) -> DataFrame:
    """`mmsi, predicted_group, confidence` for vessels without a usable static type."""
    from pyspark.ml.functions import vector_to_array

    lv = labelled_vessels(pos, static, types).checkpoint()
    model = fit_type_model(lv.where(F.col("type_group").isNotNull()))
    pred = model.transform(lv.where(F.col("type_group").isNull()))
    return pred.select(
        "mmsi", "predicted_group", F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    )
