"""Check that the skew-safe operators match their naive equivalents."""

from bisect import bisect_left
from datetime import date, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, rank, spark_partition_id

from barwright.operators import skew
from barwright.operators.calendar import MarketCalendar
from barwright.operators.components import find_connected_components
from barwright.operators.ordering import OrderedGroups
from barwright.operators.rolling import with_rolling_moments
from barwright.runtime.literals import literal_frame
from barwright.runtime.sizing import ROWS_PER_TASK_SETTING
from tests.rows import values


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose keys are one-third zero, one-third null and otherwise uniform."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id DIV 6 END AS key"
    return spark.range(300).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_huge, how):
    right_df = spark.range(40).selectExpr("id DIV 2 AS key", "id AS other_id")
    joined_df = skew.salted_join(skewed, right_df, ["key"], how)
    assert values(joined_df) == values(skewed.join(right_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, as_if_huge, set_conf
):
    set_conf("spark.sql.shuffle.partitions", 16)
    set_conf("spark.sql.adaptive.enabled", "false")
    joined_df = skew.salted_join(skewed, spark.range(1).toDF("key"), ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 102 and max(partition_sizes) < 34


@pytest.mark.parametrize("join", [skew.salted_join, skew.lookup_join])
def test_join_uses_requested_partition_count(spark, skewed, as_if_huge, join):
    right_df = spark.range(40).selectExpr("id DIV 2 AS key", "id AS other_id")
    joined_df = join(skewed, right_df, ["key"], "left", tasks=23)
    assert joined_df.rdd.getNumPartitions() == 23
    assert values(joined_df) == values(skewed.join(right_df, "key", "left"))


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_thousands_of_hot_keys_are_all_salted(spark, set_conf, threshold):
    set_conf(ROWS_PER_TASK_SETTING, 8)
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = spark.range(100_000).selectExpr("id % 5000 AS key", "id")
    hot_keys = skew.HotKeys.among(df, ["key"])
    salted_keys_df = (
        hot_keys.salt(df, by=["id"]).select(*hot_keys.salted_keys).distinct()
    )
    assert salted_keys_df.groupBy("key").count().filter("count > 1").count() == 5000
    assert (
        "Broadcast" in salted_keys_df._jdf.queryExecution().executedPlan().toString()
    ) == (threshold != "-1")


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed, set_conf):
    set_conf(ROWS_PER_TASK_SETTING, 8)

    def get_join_plan() -> str:
        joined_df = skew.lookup_join(skewed, spark.range(50).toDF("key"), ["key"])
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "hashpartitioning" not in get_join_plan()
    set_conf("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "_salt" in get_join_plan()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_uniform_salted_join_distributes_hot_key_even_for_small_tables(
    spark, set_conf, how
):
    set_conf("spark.sql.shuffle.partitions", 16)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(900).selectExpr("if(id % 3 = 0, 0, nullif(id, 7)) AS key", "id")
    lookup_df = spark.range(0, 900, 2).selectExpr("id AS key", "-id AS answer")
    joined_df = skew.uniform_salted_join(df, lookup_df, ["key"], how)
    assert values(joined_df) == values(df.join(lookup_df, ["key"], how))
    assignments = joined_df.selectExpr("key", "spark_partition_id() AS task").collect()
    partition_ids = [row.task for row in assignments if row.key == 0]
    assert max(map(partition_ids.count, partition_ids)) < len(partition_ids) / 3


def test_rank_with_ties_matches_window_rank(skewed, as_if_huge):
    df = skewed.dropna().withColumn("score", col("id") % 17)
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*", rank().over(window.orderBy("score")), count("*").over(window)
    )
    groups = OrderedGroups(("key",), ("score",))
    assert values(groups.rank(df)) == values(expected_df)
    assert values(groups.rank_with_ties(df, unique="id")) == values(expected_df)


def test_finds_connected_components_of_long_shuffled_chains(spark):
    nodes = list(range(120))
    Random(1).shuffle(nodes)
    chains = [nodes[:90], nodes[90:118], nodes[118:]]
    edges = [{"node": a, "to": b} for chain in chains for a, b in pairwise(chain)]
    edges += [*edges[:5], {"node": 500, "to": 500}]
    roots_df = find_connected_components(
        literal_frame(spark, edges, {"node": "int", "to": "int"})
    )
    assert values(roots_df) == sorted(
        (n, min(c)) for c in chains for n in c if n != min(c)
    )


def test_calendar_indexes_days_across_blocks_and_before_unix_epoch(spark):
    all_dates = [date(1969, 6, 1) + timedelta(n) for n in range(600)]
    market_days = sorted(Random(2).sample(all_dates[70:250] + all_dates[400:530], 200))
    calendar = MarketCalendar(tuple(market_days))
    dates_df = literal_frame(spark, [{"date": d} for d in all_dates], {"date": "date"})
    indexed_df = dates_df.withColumn("day", calendar.day_of("date"))
    day_indices = [bisect_left(market_days, d) for d in all_dates]
    expected = [
        (d, n, [*market_days, None][n])
        for d, n in zip(all_dates, day_indices, strict=True)
    ]
    assert (
        values(indexed_df.withColumn("market_day", calendar.date_of("day"))) == expected
    )


@pytest.mark.parametrize("size", [5, 12, 22, 63])
def test_rolling_moments_are_stable_after_outlier_and_exact_for_constants(spark, size):
    x, y = np.random.default_rng(3).normal(0, 0.01, (2, 220))
    x[10], x[150:] = 1e9, 0.1
    records = [{"key": 0, "n": n, "x": x[n], "y": y[n]} for n in range(len(x))]
    df = literal_frame(
        spark, records, {"key": "int", "n": "int", "x": "double", "y": "double"}
    )
    window = Window.partitionBy("key").orderBy("n")
    moments_df = with_rolling_moments(df, "m", "x", "y", window, size)
    for n, variance, covariance in values(moments_df, "n", "m_xx", "m_xy"):
        window_start = n + 1 - size
        if window_start < 0:
            assert variance is None
        elif window_start >= 150:
            assert variance == 0
        else:
            expected = np.cov(
                x[window_start : n + 1], y[window_start : n + 1], bias=True
            )[0]
            assert (variance, covariance) == pytest.approx(expected, rel=1e-9)
