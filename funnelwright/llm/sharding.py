"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so there is no hash ring or lookup table to maintain. Adding
a shard moves an equal fraction of rows from each existing shard to the new one, and no other rows move.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, shiftright, xxhash64

from funnelwright.functions.columns import unique_column_name
from funnelwright.llm.support.totals import (
    BLOCKS_PER_PARTITION,
    with_exclusive_prefix_sum,
)
from funnelwright.session import shuffle_partitions

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key, which is its last jump target below ``num_shards``."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices, state = np.arange(len(keys)), keys
    while len(active_indices):
        state = state * _MULTIPLIER + np.uint64(1)
        next_shards = (shard_ids[active_indices] + 1.0) * (
            float(1 << 31) / ((state >> np.uint64(33)) + np.uint64(1))
        )
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the zero-based shard for a key column. Keys hash as strings, so 7 and '7' match; null is a valid key."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    # Coalesce marks the shard as non-nullable, so joins don't evaluate the UDF a second time for a null check.
    return coalesce(jump_hash_udf(xxhash64(col(key).cast("string"))), lit(0))


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", id_column: str = "doc_id"
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Rows with the same key, including null, share a shard. Slots are ordered by a hash of ``id_column``, which gives a
    deterministic pseudo-random order and lets tasks number a shard in parallel, even if it holds a single hot key.
    Duplicate rows get adjacent slots. Empty input returns an empty DataFrame.
    """
    block_column = unique_column_name(df, "block")
    rank_column = unique_column_name(df, "rank")
    blocks_per_shard = (
        BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession) / num_shards
    )
    # A key other than the id may be skewed, putting most rows in one shard.
    block_bits = max(
        1,
        math.ceil(
            math.log2(blocks_per_shard * (1 if key == id_column else num_shards))
        ),
    )
    id_hash = xxhash64(lit("slot"), col(id_column).cast("string"))
    sharded_df = df.withColumns(
        {
            rank_column: id_hash,
            block_column: shiftright(id_hash, 64 - block_bits),
            "shard": shard_for_key(key, num_shards),
        }
    )
    return with_exclusive_prefix_sum(
        sharded_df, "slot", lit(1), block_column, [rank_column], within=["shard"]
    ).drop(block_column, rank_column)


def find_rows_to_reshard(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their ``shard`` and ``new_shard``."""
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "new_shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded_df.filter("shard <> new_shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new Parquet directory partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
