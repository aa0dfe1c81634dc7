"""Tiled pairwise comparison within groups, for skewed data where some groups are too large for one task.

An oversized group is hash-partitioned into slices, with one tile per slice and one per pair of slices. Each pair of
rows belongs to exactly one tile, and a task holds only one tile at a time. All other groups form a single tile each.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from funnelwright.operators.skew import HotKeys, lookup
from funnelwright.session import shuffle_partitions
from funnelwright.storage.scratch import ScratchDir

_TILE_KEY_COLUMNS = ("group", "low_slice", "high_slice")
_MAX_BROADCAST_GROUPS = 1_000_000


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per tile from a partition sorted by tile key."""
    current_key, chunks = None, []
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEY_COLUMNS])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
            key = keys[start].tolist()
            if chunks and key != current_key:
                yield pa.concat_batches(chunks) if len(chunks) > 1 else chunks[0]
                chunks = []
            current_key = key
            chunks.append(batch.slice(start, end - start))
    if chunks:
        yield pa.concat_batches(chunks)


def compare_in_tiles(
    df: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    output_schema: str,
    tile_rows: int,
    scratch: ScratchDir,
    min_tile_rows: int | None = None,
) -> DataFrame:
    """Call ``compare`` on each tile with at least two rows. Tiles are limited to roughly ``tile_rows`` rows.

    ``df`` must have bigint columns ``group`` and ``id``, and is read twice. Each tile is sorted by id and has the
    additional columns ``slice``, ``low_slice`` and ``high_slice``. When the last two differ, only cross-slice pairs
    belong to the tile.

    If a few groups account for most pairs, the tile size shrinks towards ``min_tile_rows`` to balance the partitions.
    """
    min_rows = min(min_tile_rows or tile_rows, tile_rows)
    large_groups = df.groupBy("group").count().filter(col("count") > min_rows)
    large_groups = scratch.materialize(large_groups, f"large-groups-{uuid.uuid4().hex}")
    if min_rows < tile_rows:
        num_pairs = large_groups.agg(F.sum(F.pow("count", 2))).first()[0] or 0
        tile_rows = min(
            max(math.sqrt(num_pairs / shuffle_partitions(df.sparkSession)), min_rows),
            tile_rows,
        )
    num_slices = ceil(2 * col("count") / tile_rows).cast("int")
    oversized_groups = large_groups.filter(col("count") > tile_rows).select(
        "group", num_slices.alias("slices")
    )
    if oversized_groups.count() <= _MAX_BROADCAST_GROUPS:
        joined_df = df.join(broadcast(oversized_groups), "group", "left")
    else:
        joined_df = lookup(
            df, oversized_groups, HotKeys.find(df, "group"), spread_by=["id"]
        )
    num_slices = coalesce("slices", lit(1))
    replicated_df = joined_df.select(
        *df.columns,
        pmod(F.hash("id"), num_slices).alias("slice"),
        explode(sequence(lit(0), num_slices - 1)),
    )
    tiled_df = replicated_df.withColumns(
        {"low_slice": least("slice", "col"), "high_slice": greatest("slice", "col")}
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (compare(tile) for tile in _iter_tiles(batches) if len(tile) > 1)
        return (result for result in results if result)

    return (
        tiled_df.drop("col")
        .repartition(*_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, "id")
        .mapInArrow(compare_partition, output_schema)
    )
