"""Near-duplicate detection for embeddings using multi-probe locality-sensitive hashing (LSH) on the E8 lattice.

Each hash table randomly projects the unit vectors onto 8-dimensional blocks and quantises them to the nearest E8
point. E8 cells are more spherical than cubes, so they split fewer similar pairs. Each vector is assigned to that home
cell and also probes the nearest neighbouring cells. Within a cell, the residents (vectors whose home cell it is) are
compared with all other vectors, including those that only probe it.

The search runs in two passes. Candidate generation shuffles only compact random-hyperplane signatures, which prune
the many vectors with no near neighbour. Verification then shuffles the full candidate vectors and computes their
exact cosine similarity.

A pair is counted only in the first cell where it collides, so tasks can return edge counts and one edge per vector
instead of all pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    forall,
    isnotnull,
    isnull,
    lit,
    posexplode,
    xxhash64,
)

from funnelwright.llm.support.batches import Texts, splitmix64_hash
from funnelwright.llm.support.components import (
    connected_components,
    local_connected_components,
)
from funnelwright.llm.support.tiles import compare_in_tiles
from funnelwright.operators.joins import union_all
from funnelwright.operators.skew import HotKeys, lookup
from funnelwright.storage.scratch import ScratchDir, materialize

# The 240 shortest vectors of E8, i.e. the offsets from a cell to its neighbours.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if root.count(0) == 6]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)
VECTORS_PER_CELL = 1000
_MIN_CELLS, _MAX_CELLS_PER_BLOCK = 100, 4000
_TRIAL_PAIRS = 4000
_SIGNATURE_BITS = 256
_MIN_TILE_ROWS = 200
_VALUES_PER_BLOCK = 1 << 20
# The low bits of a cell key store the index of its hash table.
_TABLE_MASK = (1 << 12) - 1


def nearest_e8_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point along the last axis (Conway and Sloane, 1982).

    E8 consists of the integer points with an even sum (D8), plus the same points shifted by 0.5 in every coordinate.
    """

    def nearest_d8_point(points: np.ndarray) -> np.ndarray:
        rounded = np.rint(points)
        error = points - rounded
        is_max_error = np.abs(error).argmax(axis=-1, keepdims=True) == np.arange(8)
        return rounded + is_max_error * (
            rounded.sum(axis=-1, keepdims=True) % 2
        ) * np.copysign(1, error)

    integer_points = nearest_d8_point(points)
    half_points = nearest_d8_point(points - 0.5) + 0.5
    is_integer_closer = (
        (points - integer_points) ** 2 - (points - half_points) ** 2
    ).sum(axis=-1, keepdims=True) <= 0
    return np.where(is_integer_closer, integer_points, half_points)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH: ``tables`` hash functions, each with ``blocks`` lattices of ``width`` and ``probes`` probes."""

    tables: int
    blocks: int
    width: float
    probes: int = 2
    seed: int = 0
    _drawn: dict[int, tuple[np.ndarray, ...]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float
    ) -> "LatticeHash":
        """Size the cells for ``num_vectors`` and choose enough tables to reach ``recall`` for pairs at the threshold.

        Recall is higher for more similar pairs.
        """
        num_cells = max(_MIN_CELLS, num_vectors / VECTORS_PER_CELL)
        blocks = math.ceil(math.log(num_cells, _MAX_CELLS_PER_BLOCK))
        # Two unrelated vectors collide in one block with a probability of about (width^2 / (4 * pi))^4.
        trial = cls(1, blocks, math.sqrt(4 * math.pi) / num_cells ** (1 / 8 / blocks))
        rng = np.random.default_rng(trial.seed)
        points = rng.uniform(0, 2, (_TRIAL_PAIRS, 1, blocks, 8))
        neighbours = points + rng.normal(
            0, math.sqrt(2 - 2 * threshold) / trial.width, points.shape
        )
        miss_rate = (
            1
            - _cells_collide(
                trial._cells_of(points, 0)[:, 0], trial._cells_of(neighbours, 0)[:, 0]
            ).mean()
        )
        tables = math.ceil(
            math.log(1 - recall)
            / math.log(np.clip(miss_rate, 0.01, 1 - 1 / _TRIAL_PAIRS))
        )
        if tables > _TABLE_MASK:
            raise ValueError(
                f"A cosine of {threshold} is too low to be found by hashing among {num_vectors} vectors"
            )
        return replace(trial, tables=tables)

    def cells(self, unit_vectors: np.ndarray, tables: int | None = None) -> np.ndarray:
        """Return each vector's home cell key, followed by its probe keys, in each of the first ``tables`` tables."""
        dimensions, tables = unit_vectors.shape[1], tables or self.tables
        if dimensions not in self._drawn:
            rng = np.random.default_rng([self.seed, dimensions])
            output_dims = self.tables * self.blocks * 8
            self._drawn[dimensions] = rng.normal(
                size=(output_dims, dimensions)
            ), rng.uniform(0, 2, output_dims)
        projection, shift = (
            cached[: tables * self.blocks * 8] for cached in self._drawn[dimensions]
        )
        points = (unit_vectors @ projection.T / self.width + shift).reshape(
            len(unit_vectors), tables, self.blocks, 8
        )
        chunks = np.array_split(
            points, 1 + points.size // 8 * len(E8_ROOTS) // _VALUES_PER_BLOCK
        )
        return np.concatenate([self._cells_of(chunk, dimensions) for chunk in chunks])

    def _cells_of(self, points: np.ndarray, salt: int) -> np.ndarray:
        # Before the final hash, keys are linear in the lattice point, so a neighbour's key takes a single addition.
        factors = (
            splitmix64_hash(np.arange(1, self.blocks * 8 + 1, dtype=np.uint64))
            .view(np.int64)
            .reshape(self.blocks, 8)
        )
        key_offsets = (factors @ (2 * E8_ROOTS).astype(np.int64).T).ravel()
        nearest = nearest_e8_point(points)
        home_keys = ((2 * nearest).astype(np.int64) * factors).sum(axis=(2, 3))[
            ..., None
        ] + salt
        probe_scores = ((points - nearest).reshape(-1, 8) @ E8_ROOTS.T).reshape(
            *points.shape[:2], len(key_offsets)
        )
        probe_keys = (
            home_keys
            + key_offsets[
                np.argpartition(-probe_scores, self.probes)[..., : self.probes]
            ]
        )
        keys = splitmix64_hash(
            np.concatenate([home_keys, probe_keys], axis=-1).view(np.uint64)
        ).view(np.int64)
        return keys & ~_TABLE_MASK | np.arange(points.shape[1])[:, None]


def _cells_collide(left_cells: np.ndarray, right_cells: np.ndarray) -> np.ndarray:
    """Return, for each pair in one table, whether either vector's home cell is a home or probe cell of the other."""
    return (left_cells[:, :1] == right_cells).any(axis=1) | (
        right_cells[:, :1] == left_cells
    ).any(axis=1)


def _unit_vectors_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalised float64 vectors."""
    lengths = np.diff(vectors.offsets.to_numpy())
    for length in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == length)
        selected = (
            vectors if len(row_indices) == len(vectors) else vectors.take(row_indices)
        )
        matrix = (
            pc.list_flatten(selected).to_numpy().reshape(-1, length).astype(np.float64)
        )
        # Scaling by a power of two is exact and prevents overflow or underflow when the components are squared.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield row_indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _explode_to_cells(
    vectors: DataFrame, hashing: LatticeHash, *extra_columns: str
) -> DataFrame:
    """Explode each vector's id and ``extra_columns`` to one row per home or probe cell, keyed by ``group``."""

    @arrow_udf("array<long>")
    def compute_cell_keys(column: pa.Array) -> pa.Array:
        keys = np.empty((len(column), hashing.tables, hashing.probes + 1), np.int64)
        for row_indices, unit_vectors in _unit_vectors_by_dimension(column):
            keys[row_indices] = hashing.cells(unit_vectors)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys[0].size, keys.ravel()
        )

    hashed = vectors.select(
        "id",
        *extra_columns,
        posexplode(compute_cell_keys("vector")).alias("place", "group"),
    )
    return hashed.withColumn(
        "is_resident", col("place") % (hashing.probes + 1) == 0
    ).drop("place")


def _hyperplane_signature(vector_column: str) -> Column:
    """Compute a signature with one bit per random hyperplane, indicating which side of it the vector is on."""

    @arrow_udf("binary")
    def compute_signatures(column: pa.Array) -> pa.Array:
        bits = np.empty((len(column), _SIGNATURE_BITS), bool)
        for row_indices, unit_vectors in _unit_vectors_by_dimension(column):
            bits[row_indices] = (
                unit_vectors
                @ np.random.default_rng(0).normal(
                    size=(unit_vectors.shape[1], _SIGNATURE_BITS)
                )
                > 0
            )
        return (
            Texts(np.packbits(bits), np.arange(len(bits) + 1) * (_SIGNATURE_BITS // 8))
            .to_arrow()
            .cast(pa.binary())
        )

    return compute_signatures(vector_column)


def _max_hamming_distance(threshold: float, risk: float) -> int:
    """Return the Hamming distance that a pair at the threshold exceeds with probability at most ``risk``."""
    flip_prob = math.acos(threshold) / math.pi
    bits = _SIGNATURE_BITS
    binomial_pmf = (
        math.comb(bits, k) * flip_prob**k * (1 - flip_prob) ** (bits - k)
        for k in range(bits + 1)
    )
    return sum(cdf < 1 - risk for cdf in accumulate(binomial_pmf))


def _find_tile_candidates(tile: pa.RecordBatch, max_bits: int) -> pa.RecordBatch:
    """Return the ids from all pairs that include a resident and whose signatures differ in at most ``max_bits``."""
    words = (
        Texts.of(tile["sketch"]).data.view(np.uint64).reshape(len(tile), -1).T.copy()
    )
    residents = np.flatnonzero(tile["is_resident"].to_numpy(zero_copy_only=False))
    is_candidate = np.zeros(len(tile), bool)
    block_size = 1 + _VALUES_PER_BLOCK // words.nbytes
    for start in range(0, len(residents), block_size):
        block = residents[start : start + block_size]
        is_close = (
            np.bitwise_count(words[:, block, None] ^ words[:, None]).sum(
                axis=0, dtype=np.uint16
            )
            <= max_bits
        )
        is_close[np.arange(len(block)), block] = False
        is_candidate[block] |= is_close.any(axis=1)
        is_candidate |= is_close.any(axis=0)
    return pa.record_batch({"id": tile["id"].filter(is_candidate)})


def _find_tile_edges(
    tile: pa.RecordBatch, hashing: LatticeHash, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of row index pairs that meet the similarity threshold and do not collide in an earlier cell."""
    if not (is_resident := tile["is_resident"].to_numpy(zero_copy_only=False)).any():
        return
    for row_indices, unit_vectors in _unit_vectors_by_dimension(tile["vector"]):
        residents = np.flatnonzero(is_resident[row_indices])
        block_size = 1 + _VALUES_PER_BLOCK // len(row_indices)
        for start in range(0, len(residents), block_size):
            block = residents[start : start + block_size]
            left, right = np.nonzero(unit_vectors[block] @ unit_vectors.T >= threshold)
            left = block[left]
            is_new = (left < right) | ~is_resident[row_indices[right]]
            if is_new.any() and tile["low_slice"][0] != tile["high_slice"][0]:
                slices = tile["slice"].to_numpy()[row_indices]
                is_new &= slices[left] != slices[right]
            if is_new.any():
                left, right = _filter_first_collisions(
                    unit_vectors,
                    left[is_new],
                    right[is_new],
                    tile["group"][0].as_py(),
                    hashing,
                )
                yield row_indices[left], row_indices[right]


def _filter_first_collisions(
    unit_vectors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    cell: int,
    hashing: LatticeHash,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the pairs whose first collision is in ``cell``, the home cell of their left vectors."""
    table = cell & _TABLE_MASK
    paired_indices = np.flatnonzero(np.bincount(np.concatenate([left, right])))
    cells = np.zeros((len(unit_vectors), table + 1, hashing.probes + 1), np.int64)
    cells[paired_indices] = hashing.cells(unit_vectors[paired_indices], table + 1)
    for earlier_table in range(table):
        no_collision = ~_cells_collide(
            cells[left, earlier_table], cells[right, earlier_table]
        )
        left = left[no_collision]
        right = right[no_collision]
    # If two vectors probe each other's home cells, break the tie in favour of the lower cell key.
    right_home_cell = cells[right, table, :1]
    is_first = ~(
        (right_home_cell < cell) & (right_home_cell == cells[left, table])
    ).any(axis=1)
    return left[is_first], right[is_first]


def _summarise_tile(
    tile: pa.RecordBatch, hashing: LatticeHash, threshold: float
) -> pa.RecordBatch | None:
    """Return the number of linked rows and the local component root for each linked vector in a tile."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)

    def count_and_yield_edges() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for left, right in _find_tile_edges(tile, hashing, threshold):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            yield left, right

    parents = ids[local_connected_components(len(tile), count_and_yield_edges())]
    linked = np.flatnonzero(link_counts)
    if not len(linked):
        return None
    return pa.record_batch(
        {"id": ids[linked], "parent": parents[linked], "links": link_counts[linked]}
    )


def _search_similar_vectors(
    distinct: DataFrame,
    threshold: float,
    recall: float,
    tile_rows: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Generate candidates among distinct vectors, verify them and return the ``_summarise_tile`` rows of all cells."""
    hashing = LatticeHash.sized_for(distinct.count(), threshold, recall)
    signatures = _explode_to_cells(
        distinct.withColumn("sketch", _hyperplane_signature("vector")),
        hashing,
        "sketch",
    )
    find_candidates = partial(
        _find_tile_candidates,
        max_bits=_max_hamming_distance(threshold, risk=(1 - recall) / 100),
    )
    candidates = compare_in_tiles(
        signatures, find_candidates, "id long", tile_rows, scratch
    )
    candidates = scratch.materialize(candidates.distinct(), "suspect-ids")
    candidates = scratch.materialize(
        distinct.join(candidates, "id", "left_semi"), "suspects"
    )
    vectors = _explode_to_cells(candidates, hashing, "vector", "copies")
    verify = partial(_summarise_tile, hashing=hashing, threshold=threshold)
    return compare_in_tiles(
        vectors,
        verify,
        "id long, parent long, links long",
        tile_rows,
        scratch,
        _MIN_TILE_ROWS,
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.9999,
    tile_rows: int = 8000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors and return each row's integer id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their cosine similarity, in double precision, is at least ``threshold``. A pair exactly at the
    threshold is found with probability ``recall`` regardless of table size, and exact duplicates are always found.
    ``n_links`` is the number of other rows linked directly, ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true for that id.

    A row has no links if its vector is null, empty or zero, or contains a null or non-finite value. A row with a null
    id has no links and a null component. Vectors of different dimensions are never linked. Rows with the same id are
    in the same component. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    vectors = embeddings.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = coalesce(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0),
        lit(False),
    )
    # Use 128 bits of hash as the join key for exact duplicates, so the join doesn't have to shuffle the vectors.
    valid = vectors.filter(is_valid).withColumns(
        {"hash": xxhash64("vector"), "check": xxhash64(lit(1), "vector")}
    )
    with ScratchDir(embeddings.sparkSession, "lattice") as scratch:
        distinct = valid.groupBy("hash", "check", "vector").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
        distinct = scratch.materialize(distinct, "distinct")
        edges = scratch.materialize(
            _search_similar_vectors(distinct, threshold, recall, tile_rows, scratch),
            "near",
        )
        link_counts = distinct.join(
            edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        canonical = link_counts.selectExpr(
            "hash", "check", "id AS parent", "coalesce(links, 0) + copies - 1 AS links"
        )
        members = lookup(
            valid.drop("vector"),
            canonical,
            HotKeys.find(valid, "hash"),
            "inner",
            also_on=["check"],
        )
        members = scratch.materialize(
            members.select("id", "parent", "links"), "members"
        )
        components = connected_components(
            edges.union(members).select("id", "parent"), scratch
        )
        all_rows = union_all(
            [members.drop("parent"), vectors.filter(~is_valid).select("id")]
        )
        groups = all_rows.join(components, "id", "left").select(
            col("id").alias(id_column),
            coalesce("links", lit(0)).alias("n_links"),
            coalesce("parent", "id").alias("component_id"),
            isnull("parent").alias("kept"),
        )
        return materialize(groups, "groups")
