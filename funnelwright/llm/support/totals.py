"""Running totals over tables that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from funnelwright.functions.columns import unique_column_name

# Use more blocks than partitions so that hash partitioning distributes them evenly.
BLOCKS_PER_PARTITION = 16


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_column: str,
    weight: Column,
    block_column: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``weight`` over all preceding rows in the same ``within`` group as ``output_column``.

    Rows are ordered by ``block_column``, then by ``order_by``. Each block is summed by one task, and only the block
    totals are shuffled to a single partition per group. ``block_column`` and ``within`` must not contain nulls.
    """
    keys = [*within, block_column]
    offset_column = unique_column_name(df, "earlier_blocks")
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    block_total = F.sum(weight)
    running_total = F.sum(block_total).over(
        running_window.partitionBy(*within).orderBy(block_column)
    )
    block_offsets = df.groupBy(*keys).agg(
        (running_total - block_total).alias(offset_column)
    )
    local_prefix_sum = (
        F.sum(weight).over(running_window.partitionBy(*keys).orderBy(*order_by))
        - weight
    )
    joined = df.withColumn(output_column, local_prefix_sum).join(
        block_offsets, keys, "left"
    )
    return joined.withColumn(
        output_column, col(output_column) + col(offset_column)
    ).drop(offset_column)
