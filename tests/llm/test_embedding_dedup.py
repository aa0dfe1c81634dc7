import math

import numpy as np
import pyarrow as pa
import pytest

from funnelwright.llm import jobs
from funnelwright.llm.embedding_dedup import (
    E8_ROOTS,
    LatticeHash,
    find_near_duplicate_vectors,
    nearest_e8_point,
)
from tests.llm.corpus import (
    collect_sorted,
    reference_connected_components,
    with_conflicting_columns,
)

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_with_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + math.sqrt(1 - cosine**2) * normalize(
        noise - (noise * vectors).sum(1, keepdims=True) * vectors
    )


def table(spark, vectors, ids=None):
    ids = pa.array(list(range(len(vectors)) if ids is None else ids), pa.int64())
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
        )
    )


def test_e8_decoder_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8_point(points)
    assert len(E8_ROOTS) == 240 and ((E8_ROOTS**2).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ E8_ROOTS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("vectors", [1000, 10**6, 10**9])
def test_recall_at_threshold_holds_across_dataset_sizes(vectors):
    rng = np.random.default_rng(1)
    lattice_hash = LatticeHash.sized_for(vectors, 0.95, 0.999)
    unit_vectors = normalize(rng.normal(size=(2000, 64)))
    cells = lattice_hash.cells(unit_vectors)
    neighbour_cells = lattice_hash.cells(vectors_with_cosine(unit_vectors, 0.95, rng))
    assert (
        (cells[..., :1] == neighbour_cells) | (neighbour_cells[..., :1] == cells)
    ).any(axis=(1, 2)).mean() >= 0.995
    assert (cells[1:, :, 0] == cells[:-1, :, 0]).mean() <= max(
        0.03 if vectors == 1000 else 3000 / vectors, 1e-4
    )


@pytest.mark.parametrize("tile_rows", [8000, 60])
def test_links_and_components_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(2)
    base = normalize(rng.normal(size=(600, 32)))
    chain = [base[:1]]
    for _ in range(20):
        chain.append(vectors_with_cosine(chain[-1], 0.97, rng))
    dense_cluster = vectors_with_cosine(np.repeat(base[1:2], 400, axis=0), 0.99, rng)
    duplicates = np.repeat(dense_cluster[:1], 50, axis=0)
    vectors = np.vstack(
        [
            base,
            *chain,
            dense_cluster,
            duplicates,
            3 * base[2:9],
            vectors_with_cosine(base[10:60], 0.951, rng),
        ]
    )
    vectors = rng.permutation(
        np.vstack([vectors, vectors_with_cosine(base[60:160], 0.949, rng)])
    )
    adjacency = normalize(vectors) @ normalize(vectors).T >= 0.95
    components = reference_connected_components(
        range(len(vectors)), zip(*map(np.ndarray.tolist, np.nonzero(adjacency)))
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]
    assert (
        collect_sorted(
            find_near_duplicate_vectors(
                table(spark, vectors.tolist()), tile_rows=tile_rows
            ),
            *COLUMNS
        )
        == expected
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 0.0],
        [1.0, -0.0],
        [1e300, 1e298],
        [1e-310, 0.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
        [-1.0, 0.0],
    ]
    embeddings_df = table(
        spark, [*invalid_vectors, *valid_vectors, [1.0, 0.0]], [*range(18), 17, None]
    )
    actual = collect_sorted(
        find_near_duplicate_vectors(
            with_conflicting_columns(embeddings_df, "id", "vector", "group", "kept")
        ),
        *COLUMNS
    )
    assert actual == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id in range(12)],
        *[(vec_id, 3, 12, vec_id == 12) for vec_id in range(12, 16)],
        (16, 0, 16, True),
        *[(17, 1, 17, True)] * 2,
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, [])).count() == 0


def test_embedding_duplicates_job_matches_brute_force(spark, small_data):
    rows = sorted(jobs.read_table(spark, small_data, "embeddings").collect())
    unit_vectors = normalize(np.array([row.embedding for row in rows]))
    link_counts = (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    actual = collect_sorted(
        jobs.embedding_duplicates(spark, small_data), "vec_id", "n_links"
    )
    assert actual == [
        (row.vec_id, count) for row, count in zip(rows, link_counts, strict=True)
    ]
