"""Deduplication: resolve the current version among rows that share an id.

The most recently loaded row is current. Ties are broken by the greatest raw string values, column by
column with nulls lowest, so the result never depends on read order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct, when

from funnelwright.declarations import Source
from funnelwright.operators.skew import HotKeys


def _version_order_columns(source: Source) -> list[str]:
    return ["loaded_at", *source.value_columns]


def current_rows(raw: DataFrame, source: Source) -> DataFrame:
    """Return the latest raw row for each non-null id, with the id's earliest load time as ``first_loaded_at``.

    The result can be unioned with newer rows and passed in again. Partial aggregation reduces rows before
    the shuffle, so heavily duplicated ids do not cause skew.
    """
    load_time_column = (
        "first_loaded_at" if "first_loaded_at" in raw.columns else "loaded_at"
    )
    return (
        raw.filter(col(source.id_column).isNotNull())
        .groupBy(source.id_column)
        .agg(
            F.max(struct(*_version_order_columns(source))).alias("winner"),
            F.min(load_time_column).alias("first_loaded_at"),
        )
        .select(source.id_column, "winner.*", "first_loaded_at")
    )


def mark_current(raw: DataFrame, source: Source, hot_ids: HotKeys) -> DataFrame:
    """Add an ``is_current`` flag that is true for exactly one row per non-null id."""
    latest_first = [desc(column) for column in _version_order_columns(source)]

    def is_latest(*extra_keys: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy(source.id_column, *extra_keys).orderBy(*latest_first)
            )
            == 1
        )

    has_id = col(source.id_column).isNotNull()
    if not hot_ids:
        return raw.withColumn("is_current", has_id & is_latest())
    # Rank hot ids in two stages: within each salt bucket (``_heat``), then across the buckets' latest rows.
    candidate_salt = -1
    return (
        raw.withColumn("_heat", hot_ids.one_slice(raw.columns))
        .withColumn(
            "_heat", when(is_latest("_heat"), candidate_salt).otherwise(col("_heat"))
        )
        .withColumn(
            "is_current", has_id & (col("_heat") == candidate_salt) & is_latest("_heat")
        )
        .drop("_heat")
    )
