"""Tests for skew-safe joins, the shared directory and concurrent actions."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, col, least, lit, repeat, when

from tests.compare import assert_same_rows, collect_plan_row_counts
from tiltbook.execution import session_settings, get_shared_dir, run_concurrently
from tiltbook.operators.joins import (
    HOT_KEY_ROWS,
    MAX_BROADCAST_ROWS,
    can_broadcast,
    skew_safe_join,
    salted_join,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_joins_match_standard_join(spark, how):
    skewed_df = spark.range(3000).withColumn(
        "key", when(col("id") % 7 > 0, least(col("id") % 20, lit(5)))
    )
    lookup_df = spark.range(2, 9).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    expected = skewed_df.join(lookup_df, "key", how).collect()
    assert_same_rows(skew_safe_join(skewed_df, lookup_df, ["key"], "id", how), expected)
    with session_settings(spark, {MAX_BROADCAST_ROWS: "6", HOT_KEY_ROWS: "200"}):
        salted_df = skew_safe_join(skewed_df, lookup_df, ["key"], "id", how)
    assert "_salt" in salted_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(salted_df, expected)


def test_salted_join_replicates_lookup_rows_only_for_hot_keys(spark):
    skewed_df = spark.range(3000).withColumn("key", least("id", lit(999)))
    with session_settings(spark, {HOT_KEY_ROWS: "200"}):
        joined_df = salted_join(skewed_df, spark.range(1000).toDF("key"), ["key"], "id")
    assert [
        row_count
        for name, row_count in collect_plan_row_counts(joined_df)
        if name == "Generate"
    ] == [999 + 4]


def test_wide_rows_are_not_broadcast_despite_low_row_count(spark):
    assert can_broadcast(spark.range(40).select(repeat(lit("x"), 1000).alias("text")))
    assert not can_broadcast(
        spark.range(40).select(array(repeat(lit("x"), 1_000_000)).alias("texts"))
    )


def test_shared_dir_does_not_fall_back_to_temp_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
