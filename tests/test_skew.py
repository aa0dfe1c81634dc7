"""Hot keys are detected and salted without changing query results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from funnelwright.declarations import SESSIONS
from funnelwright.operators.skew import (
    HotKeys,
    skew_inner_join,
    skew_left_join,
    lookup,
    collapse_hot_duplicates,
)
from funnelwright.operators.versions import current_rows, mark_current
from funnelwright.session import temporary_settings
from funnelwright.sources.dataset import Dataset
from tests.comparison import assert_same_rows

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """A third of the rows are exact duplicates sharing one key, a sixth have a null key, and the rest are unique."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id) END AS key"
    )
    return spark.range(60_000, numPartitions=48).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS value"
    )


@pytest.fixture
def one_per_key(spark):
    return spark.range(30_000).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS found"
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_salt_bucket_count_is_proportional_to_key_frequency(skewed, one_per_key):
    skewed_hot_keys, uniform_hot_keys = HotKeys.find_each(
        (skewed, "key"), (one_per_key, "key")
    )
    assert skewed_hot_keys.slices == {
        "hot": pytest.approx(32 / 3, abs=3),
        None: pytest.approx(32 / 6, abs=2),
    }
    assert not uniform_hot_keys


def test_salting_spreads_hot_key_across_tasks_on_either_join_side(
    spark, skewed, one_per_key
):
    hot_keys = HotKeys.find(skewed, "key")
    with temporary_settings(spark, CLUSTER_LIKE_CONF):
        assert largest_task_share(skewed.join(one_per_key, "key", "left")) > 1 / 3
        assert largest_task_share(lookup(skewed, one_per_key, hot_keys)) < 1 / 4
        assert (
            largest_task_share(
                skew_left_join(one_per_key, skewed, HotKeys("key"), hot_keys)
            )
            < 1 / 4
        )
        assert largest_task_share(one_per_key.join(skewed, "key")) > 1 / 2
        assert (
            largest_task_share(
                skew_inner_join(one_per_key, skewed, HotKeys("key"), hot_keys)
            )
            < 1 / 3
        )


@pytest.fixture
def sides(spark):
    left_keys = "'both', 'left', 'right', 'lonely', 'cold', NULL"
    right_keys = "'both', 'left', 'right', 'unused', NULL"
    left = spark.range(10).selectExpr(
        f"explode(array({left_keys})) AS key", "id % 2 AS a"
    )
    right = spark.range(3).selectExpr(f"explode(array({right_keys})) AS key", "id AS b")
    return left, right, HotKeys("key", {"both": 3, "left": 4, "lonely": 2, None: 3})


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(sides, how):
    left, right, hot_keys = sides
    assert_same_rows(lookup(left, right, hot_keys, how), left.join(right, "key", how))


def test_join_salted_on_both_sides_matches_plain_join(sides):
    left, right, left_hot_keys = sides
    right_hot_keys = HotKeys("key", {"both": 2, "right": 9, "unused": 2, None: 4})
    assert_same_rows(
        skew_left_join(left, right, left_hot_keys, right_hot_keys),
        left.join(right, "key", "left"),
    )
    assert_same_rows(
        skew_inner_join(left, right, left_hot_keys, right_hot_keys),
        left.join(right, "key"),
    )


def test_collapse_hot_duplicates_preserves_row_count_in_weights(skewed):
    weighted_df = collapse_hot_duplicates(skewed, HotKeys("key", {"hot": 2}), "rows")
    assert weighted_df.agg(F.sum("rows"), count_if(col("key") == "hot")).first() == (
        60_000,
        1,
    )


def test_salted_mark_current_matches_current_rows(spark, awkward_data):
    sessions_df = Dataset(spark, awkward_data).raw(SESSIONS)
    marked_df = mark_current(
        sessions_df, SESSIONS, HotKeys("session_id", {"s0": 7, None: 3})
    )
    assert_same_rows(marked_df.drop("is_current"), sessions_df)
    current_df = current_rows(sessions_df, SESSIONS).select(*sessions_df.columns)
    assert_same_rows(marked_df.filter("is_current").drop("is_current"), current_df)
