"""Near-duplicate detection using SimHash fingerprints and exact search with vantage-point (VP) trees.

Each tree node partitions fingerprints by their Hamming distance to a vantage point. By the triangle inequality, this
distance differs by at most ``radius`` for two fingerprints within ``radius`` of each other. Extending the inner branch
``radius`` past the split threshold therefore keeps every close pair together in a branch, so no cross-branch
comparisons are needed.

Random 64-bit fingerprints are roughly equidistant from any point, so with a radius of several bits the branches would
overlap almost entirely. The search therefore uses several trees, each on a disjoint subset of the bits. A close pair
differs by at most one bit in some subset, so the corresponding tree finds it with an overlap of one.

The top tree levels partition the fingerprints into shards. Each task builds the lower levels locally from its shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
    sequence,
)
from xxhash import xxh64_intdigest

from funnelwright.functions.columns import unique_column_name
from funnelwright.llm.support.batches import Texts, map_texts
from funnelwright.llm.support.components import (
    connected_components,
    local_connected_components,
)
from funnelwright.llm.support.tiles import compare_in_tiles
from funnelwright.operators.joins import union_all
from funnelwright.operators.skew import HotKeys, lookup
from funnelwright.storage.scratch import ScratchDir, materialize

HASH_SEED = 42
_ALL_BITS = (1 << 64) - 1
_SHINGLES_PER_BLOCK = 50_000
_MIN_SHARD_LEVELS = 3
_LEAF_SIZE = 256
_VANTAGE_POINT_ATTEMPTS = 3
_COMPARISONS_PER_BLOCK = 1 << 20


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(block := np.fromiter(islice(hashes, _SHINGLES_PER_BLOCK), "<u8")):
        bit_counts += (
            np.unpackbits(block.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(block)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of each text as a bigint.

    Texts are ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64 hashes of more than
    half of the shingles, counting duplicates. A text with fewer than ``shingle_words`` words forms a single shingle,
    and a text with no words hashes to 0.
    """

    def compute_fingerprints(texts: Texts) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in texts], pa.int64()
        )

    return map_texts(text, compute_fingerprints, "long")


@dataclass(frozen=True)
class _HammingMetric:
    """Hamming distance over the bits in ``mask``. Pairs within ``radius`` must share a branch."""

    mask: int
    radius: int

    @property
    def median_cut(self) -> int:
        """The split threshold that balances random fingerprints between the two overlapping branches."""
        return (self.mask.bit_count() - self.radius - 1) // 2

    def branch_share(self) -> float:
        """Return the expected fraction of random fingerprints per branch when splitting at ``median_cut``."""
        num_bits = self.mask.bit_count()
        threshold = self.median_cut
        return (
            1
            + sum(
                math.comb(num_bits, threshold + offset + 1)
                for offset in range(self.radius)
            )
            / 2**num_bits
        ) / 2

    def vantage_points(self, levels: int) -> list[int]:
        """Pick one point per level, preferring candidates that differ from earlier points in about half the bits."""
        candidates = np.random.default_rng(HASH_SEED).integers(
            0, 1 << 64, 4096, np.uint64
        ) & np.uint64(self.mask)
        penalties, points = np.zeros(len(candidates)), []
        for _ in range(levels):
            points.append(int(candidates[penalties.argmin()]))
            penalties += (
                np.bitwise_count(candidates ^ np.uint64(points[-1]))
                - self.mask.bit_count() / 2
            ) ** 2
        return points

    def branches(
        self, fingerprints: np.ndarray, vantage_point: np.uint64
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the inner and outer branch masks for the best split, or None if no split saves comparisons."""
        distances = np.bitwise_count(
            (fingerprints ^ vantage_point) & np.uint64(self.mask)
        )
        cumulative_counts = np.bincount(distances, minlength=65 + self.radius).cumsum()
        costs = (
            cumulative_counts[self.radius :] ** 2
            + (len(distances) - cumulative_counts[:65]) ** 2
        )
        threshold = int(costs.argmin())
        return (
            (distances <= threshold + self.radius, distances > threshold)
            if costs[threshold] < 0.98 * len(distances) ** 2
            else None
        )


def _build_forest_metrics(max_distance: int) -> list[_HammingMetric]:
    num_trees = max_distance // 2 + 1
    return [
        _HammingMetric(
            sum(1 << bit for bit in range(tree_index, 64, num_trees)),
            max_distance // num_trees,
        )
        for tree_index in range(num_trees)
    ]


def _bigint_literal(bits: int) -> Column:
    return lit(bits - (bits >> 63 << 64)).cast("long")


def _replicate_to_shards(
    distinct_df: DataFrame, forest: list[_HammingMetric], target_shards: float
) -> DataFrame:
    """Emit one row per fingerprint and shard it is routed to. ``group`` modulo the tree count is the tree index."""
    routed_dfs = []
    for tree_index, metric in enumerate(forest):
        levels = max(
            _MIN_SHARD_LEVELS,
            math.ceil(math.log(max(target_shards, 1), 1 / metric.branch_share())),
        )
        routed_df = distinct_df.withColumn("path", lit(0).cast("long"))
        for vantage_point in metric.vantage_points(
            min(levels, metric.mask.bit_count())
        ):
            distance = bit_count(
                col("fingerprint")
                .bitwiseAND(_bigint_literal(metric.mask))
                .bitwiseXOR(_bigint_literal(vantage_point))
            )
            first_branch = distance > metric.median_cut + metric.radius
            last_branch = distance > metric.median_cut
            children = sequence(
                2 * col("path") + first_branch.cast("long"),
                2 * col("path") + last_branch.cast("long"),
            )
            routed_df = routed_df.withColumn("path", explode(children))
        routed_dfs.append(
            routed_df.select(
                (col("path") * len(forest) + tree_index).alias("group"),
                "id",
                "fingerprint",
            )
        )
    return union_all(routed_dfs)


def _iter_vp_tree_leaves(
    fingerprints: np.ndarray, metrics: list[_HammingMetric]
) -> Iterator[np.ndarray]:
    """Yield each leaf's indices. Nodes split on sampled members, using the first metric that gives a useful split."""
    stack = [np.arange(len(fingerprints))]
    rng = np.random.default_rng(HASH_SEED)
    while stack:
        indices = stack.pop()
        node_hashes = fingerprints[indices]
        vantage_points = (
            node_hashes[rng.integers(len(node_hashes), size=_VANTAGE_POINT_ATTEMPTS)]
            if len(node_hashes) > _LEAF_SIZE
            else []
        )
        splits = (
            metric.branches(node_hashes, point)
            for metric in metrics
            for point in vantage_points
        )
        if branches := next(filter(None, splits), None):
            stack += [indices[branch] for branch in branches]
        else:
            yield indices


def _find_close_pairs(
    fingerprints: np.ndarray, metric: _HammingMetric, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for indices in _iter_vp_tree_leaves(
        fingerprints, [metric, _HammingMetric(_ALL_BITS, max_distance)]
    ):
        leaf_hashes = fingerprints[indices]
        step = 1 + _COMPARISONS_PER_BLOCK // (1 + len(indices))
        for start in range(0, len(leaf_hashes), step):
            is_close = (
                np.bitwise_count(
                    leaf_hashes[start : start + step, None] ^ leaf_hashes[start:]
                )
                <= max_distance
            )
            if np.count_nonzero(is_close) > len(is_close):
                left, right = np.nonzero(is_close)
                yield indices[start + left[left < right]], indices[
                    start + right[left < right]
                ]


def _find_shard_components(
    shard: pa.RecordBatch, forest: list[_HammingMetric], max_distance: int
) -> pa.RecordBatch:
    """Emit an edge from each non-root fingerprint to its component root within a shard, instead of all close pairs."""
    ids = shard["id"].to_numpy()
    fingerprints = shard["fingerprint"].to_numpy().view(np.uint64)
    metric = forest[shard["group"][0].as_py() % len(forest)]
    parents = ids[
        local_connected_components(
            len(ids), _find_close_pairs(fingerprints, metric, max_distance)
        )
    ]
    return pa.record_batch(
        {"id": ids[ids != parents], "parent": parents[ids != parents]}
    )


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 4, shard_rows: int = 500_000
) -> DataFrame:
    """Add ``component_id``, the minimum id in the connected component, to bigint ``(id, fingerprint)`` rows.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and are deduplicated before the search.
    ``shard_rows`` only controls task size; the result is exact for any value.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("The distance must be from 0 to 31 bits")
    forest = _build_forest_metrics(max_distance)
    with ScratchDir(fingerprints.sparkSession, "simhash") as scratch:
        fingerprints = scratch.materialize(
            fingerprints.select("id", "fingerprint"), "fingerprints"
        )
        non_null_df = fingerprints.filter("id IS NOT NULL")
        distinct_df = non_null_df.groupBy("fingerprint").agg(
            F.min("id").alias("id"), expr("count(*) > 1 AS has_copies")
        )
        distinct_df = scratch.materialize(distinct_df, "distinct")
        sharded_df = _replicate_to_shards(
            distinct_df, forest, distinct_df.count() / shard_rows
        )
        find_components = partial(
            _find_shard_components, forest=forest, max_distance=max_distance
        )
        near_edges = compare_in_tiles(
            sharded_df, find_components, "id long, parent long", 4 * shard_rows, scratch
        )
        near_edges = scratch.materialize(near_edges, "near")
        canonical_df = distinct_df.filter("has_copies").selectExpr(
            "fingerprint", "id AS parent"
        )
        exact_edges = lookup(
            non_null_df, canonical_df, HotKeys.find(non_null_df, "fingerprint"), "inner"
        ).select("id", "parent")
        components_df = non_null_df.join(
            connected_components(near_edges.union(exact_edges), scratch), "id", "left"
        )
        result_df = union_all([components_df, fingerprints.filter("id IS NULL")])
        return materialize(
            result_df.selectExpr(
                "id", "fingerprint", "coalesce(parent, id) AS component_id"
            ),
            "groups",
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null, empty and blank texts have fingerprint 0 and are matched like any other text. Long texts are not truncated.
    Rows that share an id are treated as one document with multiple texts. Rows with a null id match nothing and get
    a null component. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    fingerprints = documents.select(
        col(id_column).cast("long").alias("id"),
        simhash(text_column, shingle_words).alias("fingerprint"),
    )
    return fingerprint_components(fingerprints, max_distance).withColumnRenamed(
        "id", id_column
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each group from ``find_near_duplicate_groups``, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    Documents are joined only against the ids with rows to drop, so texts are not shuffled as long as Spark can
    broadcast those ids.
    """
    groups_df = find_near_duplicate_groups(
        documents, shingle_words, max_distance, id_column, text_column
    )
    join_key = unique_column_name(documents, "id")
    row_number_column = unique_column_name(documents, "number")
    is_canonical = col(id_column) == col("component_id")
    id_counts = (
        groups_df.filter(isnotnull(id_column))
        .groupBy(col(id_column).alias(join_key), is_canonical.alias("is_first"))
        .count()
    )
    duplicate_ids = materialize(
        id_counts.filter("NOT is_first OR count > 1").drop("count"), "copies"
    )

    keyed_df = documents.withColumn(join_key, col(id_column).cast("long"))
    join_documents = partial(
        lookup, keyed_df, hot=HotKeys.find(keyed_df, join_key), spread_by=[text_column]
    )
    deduplicated_df = join_documents(duplicate_ids, how="left_anti")
    tied_ids = duplicate_ids.filter("is_first")
    if not tied_ids.isEmpty():
        window = Window.partitionBy(join_key).orderBy(text_column)
        ranked_df = join_documents(tied_ids, how="left_semi").withColumn(
            row_number_column, row_number().over(window)
        )
        deduplicated_df = deduplicated_df.unionByName(
            ranked_df.filter(col(row_number_column) == 1).drop(row_number_column)
        )
    return deduplicated_df.drop(join_key)
