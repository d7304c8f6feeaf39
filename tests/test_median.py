"""Exact medians: the distributed selection equals the in-memory aggregate and plain Python."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from zonal.operators.median import grouped_medians, median_by


def _python_medians(rows):
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    return {k: statistics.median(vs) for k, vs in groups.items()}


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_median_matches_python(spark, reuse):
    rnd = random.Random(7)
    rows = []
    for k in [None, 1, 2, 3, 4]:
        n = {None: 5, 1: 1, 2: 2, 3: 1000, 4: 37}[k]
        for _ in range(n):
            rows.append((k, float(rnd.choice([rnd.randint(0, 50), rnd.random() * 1e6]))))
    rows += [(2, None), (5, None)]  # a group with only NULL values has no median
    rows += [(3, 7.0)] * 400  # a hot repeated value
    df = spark.createDataFrame(rows, "k int, v double")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = {r.k: r.m for r in median_by(df, ["k"], {"m": "v"}).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    expected = _python_medians(rows)
    assert set(got) == set(expected)
    for k, m in expected.items():
        assert got[k] == pytest.approx(m, rel=1e-12)


def test_median_of_1_2_3_10_interpolates(spark):
    df = spark.createDataFrame([(1, x) for x in (1.0, 2.0, 3.0, 10.0)], "k int, v double")
    assert median_by(df, ["k"], {"m": "v"}).first().m == 2.5


def test_several_medians_and_filters_in_one_pass(spark):
    rows = [(k, y, float(v)) for k in (1, 2) for y in (2021, 2024) for v in range(k * 10 + y % 7)]
    df = spark.createDataFrame(rows, "k int, y int, v double")
    spec = {"all": F.col("v"), "y21": F.when(F.col("y") == 2021, F.col("v")), "double": F.col("v") * 2}
    got = {r.k: r for r in median_by(df, ["k"], spec).collect()}
    for k in (1, 2):
        vals = [v for kk, _, v in rows if kk == k]
        assert got[k]["all"] == statistics.median(vals)
        assert got[k]["y21"] == statistics.median([v for kk, y, v in rows if kk == k and y == 2021])
        assert got[k]["double"] == statistics.median([2 * v for v in vals])


def test_global_median(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1, 102)], "v double")
    assert median_by(df, [], {"m": "v"}).first().m == 51.0


def test_median_of_many_values_equals_the_built_in_aggregate(spark):
    wide = spark.range(400_000).select((F.col("id") % 3).alias("k"), F.rand(5).alias("v"))
    skewed = wide.select(F.lit(9).cast("long").alias("k"), F.floor(F.col("v") * 4).cast("double").alias("v"))
    df = wide.union(skewed)
    got = {r.k: r.m for r in median_by(df, ["k"], {"m": "v"}).collect()}
    assert got == {r.k: r.m for r in df.groupBy("k").agg(F.median("v").alias("m")).collect()}


def test_medians_and_other_aggregates_of_groups_with_and_without_values(spark):
    rows = [(1, 2.0, 5), (1, 4.0, 6), (None, 3.0, 1), (2, None, 7), (2, None, 9)]
    df = spark.createDataFrame(rows, "k int, v double, w int")
    got = grouped_medians(df, ["k"], {"v_mid": "v", "w_mid": "w"}, [F.count("*").alias("n"), F.max("w").alias("top")])
    assert got.columns == ["k", "n", "top", "v_mid", "w_mid"]
    assert {tuple(r) for r in got.collect()} == {(1, 2, 6, 3.0, 5.5), (None, 1, 1, 3.0, 1.0), (2, 2, 9, None, 8.0)}
    assert median_by(df.where("k = 9"), [], {"m": "v"}).first().m is None


def test_input_is_read_twice_for_any_number_of_medians(spark, tmp_path):
    spark.range(100).selectExpr("id % 3 as k", "id as v").write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t")
    got = grouped_medians(df, ["k"], {"a": "v", "b": F.col("v") * 2}, [F.count("*").alias("n")])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2
