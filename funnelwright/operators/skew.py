"""Salted joins for tables with skewed join keys.

Most jobs aggregate before joining, which reduces a hot key to a few rows. Jobs that need every row use
this module. Spark's adaptive (AQE) skew handling is not enough for them: it does not apply when the other
side of the join is an aggregate, and it never splits the right side of a left join.

Hot keys are detected from a small sample. The sample affects only partitioning, never the results,
and a table without hot keys uses a plain join.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from funnelwright.functions.columns import unique_column_name
from funnelwright.session import run_concurrently, shuffle_partitions

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """A column's values that are too frequent for one task. ``slices`` maps each to its salt bucket count."""

    column: str
    slices: Mapping[str | int | None, int] = field(default_factory=dict)

    @classmethod
    def find(cls, rows: DataFrame, column: str) -> "HotKeys":
        """Sample a column to detect keys larger than one salt bucket (a quarter of a shuffle partition).

        The number of hot keys is bounded by the total bucket count, regardless of table size.
        """
        total_salts = SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
        top_counts = (
            rows.select(column)
            .sample(SAMPLE_FRACTION, seed=0)
            .rollup(column)
            .agg(expr("count(*) AS rows"), expr("grouping_id() AS is_total"))
            .filter(f"rows >= {MIN_SAMPLED_ROWS}")
            .orderBy("is_total", "rows", ascending=False)
            .take(1 + total_salts)
        )
        salt_counts = {
            row[column]: math.ceil(total_salts * row.rows / top_counts[0].rows)
            for row in top_counts[1:]
        }
        return cls(
            column,
            {key: num_salts for key, num_salts in salt_counts.items() if num_salts > 1},
        )

    @classmethod
    def find_each(cls, *targets: tuple[DataFrame, str]) -> list["HotKeys"]:
        """Run ``find`` concurrently for several (DataFrame, column) pairs."""
        return run_concurrently(
            targets[0][0].sparkSession,
            *[partial(cls.find, *target) for target in targets],
        )

    def __bool__(self) -> bool:
        return bool(self.slices)

    def slice_count(self) -> Column:
        """Return the number of salt buckets for a row's key, which is 1 unless the key is hot."""
        key = col(self.column)
        non_null_keys = {
            value: num_salts
            for value, num_salts in self.slices.items()
            if value is not None
        }
        count = when(key.isNull(), self.slices.get(None, 1))
        if non_null_keys:
            count_by_key = map_from_arrays(
                lit(list(non_null_keys)), lit(list(non_null_keys.values()))
            )
            count = count.when(
                key.isin(list(non_null_keys)), element_at(count_by_key, key)
            )
        return count.otherwise(1)

    def one_slice(self, columns: Sequence[str]) -> Column:
        """Return a deterministic salt for each row.

        The salt is derived from the row's values and its input partition id, which also spreads exact duplicates.
        Unlike a random salt it is independent of row order, so a retried task assigns the same salts.
        """
        count = self.slice_count()
        return when(
            count > 1, (pmod(F.hash(*columns), count) + spark_partition_id()) % count
        ).otherwise(0)

    def every_slice(self) -> Column:
        """Replicate a row once for each salt of its key."""
        return explode(sequence(lit(0), self.slice_count() - 1))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    hot: HotKeys,
    how: str = "left",
    also_on: Sequence[str] = (),
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join the skewed ``rows`` to a lookup ``table`` that has few rows per key.

    Hot keys are salted using the ``spread_by`` columns, or all columns by default.
    """
    join_keys = [hot.column, *also_on]
    if not hot:
        return rows.join(table, join_keys, how)
    salt_column = unique_column_name(rows, "slice")
    salted = rows.withColumn(salt_column, hot.one_slice(spread_by or rows.columns))
    return salted.join(
        table.withColumn(salt_column, hot.every_slice()), [*join_keys, salt_column], how
    ).drop(salt_column)


def skew_inner_join(
    left: DataFrame,
    right: DataFrame,
    left_hot: HotKeys,
    right_hot: HotKeys,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on either or both sides."""
    if not right_hot:
        return lookup(left, right, left_hot, "inner", also_on)
    right = right.withColumn("_right_slice", right_hot.one_slice(right.columns))
    left = left.withColumn("_right_slice", right_hot.every_slice())
    return lookup(left, right, left_hot, "inner", [*also_on, "_right_slice"]).drop(
        "_right_slice"
    )


def skew_left_join(
    left: DataFrame, right: DataFrame, left_hot: HotKeys, right_hot: HotKeys
) -> DataFrame:
    """Left join two DataFrames, salting hot keys on either or both sides."""
    if not right_hot:
        return lookup(left, right, left_hot)
    # A key that is hot on the right always has a match, so its left rows are replicated for every
    # salt and the unmatched copies can safely be dropped. Null keys never match, so they are excluded.
    right_hot = HotKeys(
        right_hot.column,
        {key: n for key, n in right_hot.slices.items() if key is not None},
    )
    right = right.withColumns(
        {"_right_slice": right_hot.one_slice(right.columns), "_matched": lit(True)}
    )
    left = left.withColumn("_right_slice", right_hot.every_slice())
    joined = lookup(left, right, left_hot, also_on=["_right_slice"])
    return joined.filter(col("_matched") | (right_hot.slice_count() == 1)).drop(
        "_right_slice", "_matched"
    )


def collapse_hot_duplicates(
    rows: DataFrame, hot: HotKeys, weight_column: str
) -> DataFrame:
    """Deduplicate identical rows of hot keys, storing the original row count in ``weight_column``.

    All other rows pass through with weight 1. This avoids a shuffle that would not shrink a table
    whose keys are nearly unique.
    """
    weighted = rows.withColumn(weight_column, lit(1).cast("long"))
    if not hot:
        return weighted
    is_hot = hot.slice_count() > 1
    deduplicated = (
        rows.filter(is_hot)
        .groupBy(*rows.columns)
        .agg(F.count("*").alias(weight_column))
    )
    return weighted.filter(~is_hot).unionByName(deduplicated)
