"""Join and union helpers that the DataFrame API has no shorthand for."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_indexed_df(
    spark: SparkSession, rows: Sequence[tuple], *columns: str
) -> DataFrame:
    """Create a small lookup DataFrame with a zero-based index as its first column, for joining to report metrics."""
    return spark.createDataFrame(
        pa.table(
            [list(range(len(rows))), *map(list, zip(*rows, strict=True))], list(columns)
        )
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping only the left side's join key columns."""
    right_keys = {key: f"_right_{key}" for key in on}
    conditions = [
        col(left_key).eqNullSafe(col(right_key))
        for left_key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
