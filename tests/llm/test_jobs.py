"""Test the jobs on edge-case input tables. All test data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelwright.llm import jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

ROW_PER_DOCUMENT_JOBS = [
    jobs.document_shards,
    jobs.text_duplicates,
    jobs.texts_without_boilerplate,
    jobs.document_languages,
    jobs.document_quality,
    jobs.document_licenses,
    jobs.benchmark_overlap,
]
BENCHMARK_ITEM = prose(1, 40)
HUGE_TEXTS = [
    prose(2, 20_000) * 36,
    "a\n" * 300_000,
    " " * 500_000 + "x",
    f"{BENCHMARK_ITEM} " * 3000,
]
TEXTS = dict(
    zip(
        [-(2**63), 2**63 - 1, *range(100)],
        [*EDGE_CASE_TEXTS, *HUGE_TEXTS],
        strict=False,
    )
)
CONFLICTING_COLUMNS = [
    "id",
    "size",
    "shard",
    "score",
    "held_out",
    "n_words",
    "start",
    "ids",
    "label",
    "labels",
    "language",
]


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    """Write tables with huge and edge-case texts, extreme IDs, null metadata and columns that conflict with output names."""
    data_dir = tmp_path_factory.mktemp("corpus")
    nulls = pa.nulls(len(TEXTS), pa.string())
    tables = {
        "documents": {
            "doc_id": list(TEXTS),
            "text": list(TEXTS.values()),
            "lang": nulls,
            "source": nulls,
        },
        "labels": {"doc_id": list(TEXTS), "quality": nulls.cast(pa.int32())},
        "benchmark": {"item_id": [1, None], "text": [BENCHMARK_ITEM, None]},
    }
    for name, columns in tables.items():
        extra_columns = dict.fromkeys(
            CONFLICTING_COLUMNS, ["own"] * pa.table(columns).num_rows
        )
        pq.write_table(pa.table(columns | extra_columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", ROW_PER_DOCUMENT_JOBS)
def test_returns_one_row_per_document(spark, odd_folder, job):
    assert sorted(job(spark, odd_folder).toArrow()["doc_id"].to_pylist()) == sorted(
        TEXTS
    )


def test_packs_multi_million_token_documents_without_truncation(spark, odd_folder):
    pieces_by_doc = jobs.packed_pieces(spark, odd_folder).toPandas().groupby("doc_id")
    assert (
        len(pieces_by_doc) == len(TEXTS)
        and pieces_by_doc.doc_tokens.first().max() > 2_000_000
    )
    assert pieces_by_doc.length.sum().equals(pieces_by_doc.doc_tokens.first())
