"""Approximate summaries, encounter groups, type inference, static merges and table laws."""

import os

import pytest
from pyspark.sql import functions as F

from positions import make_positions
from wakewatch.functions.grid import grid_id
from wakewatch.operators import graph, inference
from wakewatch.operators import reports as R
from wakewatch.operators import static as ST
from wakewatch.plans import catalog


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_vessels_per_cell_within_five_percent(spark, folder):
    got = catalog.approx_vessels_per_cell(spark, folder)
    exact = catalog.messages_per_cell(spark, folder)
    j = got.join(exact, "grid_id", "full")
    assert j.where(F.col("est_vessels").isNull() | F.col("n_vessels").isNull()).count() == 0
    assert j.where(F.abs(F.col("est_vessels") - F.col("n_vessels")) > 0.05 * F.col("n_vessels")).count() == 0


def test_speed_quantiles_within_rank_bounds(spark, folder):
    pos = spark.read.parquet(f"{folder}/ais_positions.parquet")
    static = spark.read.parquet(f"{folder}/ais_static.parquet")
    types = spark.read.parquet(f"{folder}/ship_type_codes.parquet")
    got = {r["type_name"]: r for r in catalog.approx_speed_quantiles_per_type(spark, folder).collect()}
    vt = R.vessel_types(static, types).select("mmsi", "type_name")
    speeds = pos.where(F.col("speed") < 102.3).join(vt, "mmsi", "left").select("type_name", "speed").collect()
    groups = {}
    for t, s in speeds:
        groups.setdefault(t, []).append(s)
    assert set(groups) == set(got)
    for t, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[t]["n_speeds"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            import math

            rank = math.ceil(q * n)
            v = got[t][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - rank) for r in ranks) <= 0.01 * n + 1


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 8), (8, 9), (9, 7), (10, 3)]
    df = spark.createDataFrame(edges, "mmsi int, other_mmsi int")
    got = {r["mmsi"]: (r["group_id"], r["group_size"]) for r in graph.encounter_groups(df).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 10: (1, 4), 4: (4, 2), 5: (4, 2), 7: (7, 3), 8: (7, 3), 9: (7, 3)}


def test_a_long_chain_is_one_group(spark):
    df = spark.createDataFrame([(k, k + 1) for k in range(1, 150)], "mmsi int, other_mmsi int")
    assert {(r["group_id"], r["group_size"]) for r in graph.encounter_groups(df).collect()} == {(1, 150)}


def test_type_inference_beats_majority_on_held_out_vessels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    pos = spark.read.parquet(f"{folder}/ais_positions.parquet")
    static = spark.read.parquet(f"{folder}/ais_static.parquet")
    types = spark.read.parquet(f"{folder}/ship_type_codes.parquet")
    lv = inference.labelled_vessels(pos, static, types).where(F.col("type_group").isNotNull()).cache()
    train, test = lv.randomSplit([0.7, 0.3], seed=3)
    model = inference.fit_type_model(train)
    pred = model.transform(test).select("type_group", "predicted_group").collect()
    majority = train.groupBy("type_group").count().orderBy(F.desc("count")).first()["type_group"]
    acc = sum(p == t for t, p in pred) / max(len(pred), 1)
    base = sum(t == majority for t, _ in pred) / max(len(pred), 1)
    assert len(pred) > 0 and acc >= base


def test_upsert_in_any_order_equals_current(spark, data_dir, tmp_path):
    static = spark.read.parquet(os.path.join(data_dir, "sf0.01", "ais_static.parquet"))
    bounds = static.selectExpr("percentile(static_id, array(0.33, 0.66))").first()[0]
    b1 = static.where(F.col("static_id") <= bounds[0])
    b2 = static.where((F.col("static_id") > bounds[0]) & (F.col("static_id") <= bounds[1]))
    b3 = static.where(F.col("static_id") > bounds[1])
    path = str(tmp_path / "vessels")
    for b in (b3, b1, b3, b2, b1):
        table = ST.upsert_vessel_static(spark, path, b)
    cur = ST.current_vessel_static(static)
    assert table.exceptAll(cur).count() == 0 and cur.exceptAll(table).count() == 0


def test_dedup_laws(spark, data_dir):
    pos = spark.read.parquet(os.path.join(data_dir, "odd", "ais_positions.parquet"))
    d = R.dedup_positions(pos)
    assert d.agg(F.sum("n_copies")).first()[0] == pos.count()
    again = R.dedup_positions(d.drop("n_copies"))
    assert again.where(F.col("n_copies") != 1).count() == 0 and again.count() == d.count()


def test_message_shares_sum_to_100(spark, data_dir):
    total = catalog.message_share_per_type(spark, os.path.join(data_dir, "odd")).agg(F.sum("percentage")).first()[0]
    assert total == pytest.approx(100.0)


def test_port_calls_last_until_the_first_report_outside(spark):
    # Longitudes of two port cells and of open water, in one made-up track.
    cells = make_positions(spark, [{"lon": -4.5}, {"lon": -4.6}]).select(grid_id("lon", "lat").alias("grid_id"))
    track = [-4.5, -4.9, -4.5, -4.6, -4.9, -4.9, -4.5]
    pos = make_positions(spark, [{"lon": x, "ts": 40_000 * k} for k, x in enumerate(track)])
    got = R.port_dwell_times(pos, cells).select("id", "departure_id", "dwell_s").collect()
    assert sorted(map(tuple, got)) == [(2, 4, 80_000), (6, None, None)]


def test_pairs_count_once_a_day_outside_ports(spark):
    cells = spark.createDataFrame([(5,)], "grid_id int")
    # Made-up encounters: one pair in both orders, a lost id, one in port, and the first pair on the next day.
    met = [(1, 2, 1, 10), (2, 1, 2, 20), (0, 3, 1, 30), (1, 3, 5, 40), (1, 3, 1, 50), (1, 2, 1, 86_400)]
    days = R.encounter_pairs_per_day(spark.createDataFrame(met, "mmsi int, other_mmsi int, grid_id int, ts_end bigint"), cells)
    assert sorted((str(r.day), r.n_pairs) for r in days.collect()) == [("1970-01-01", 2), ("1970-01-02", 1)]
