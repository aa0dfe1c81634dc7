import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from funnelwright.llm import jobs
from funnelwright.llm.packing import assemble_sequences, hilbert_keys, pack
from funnelwright.session import SHUFFLE_PARTITIONS, temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)


def sort_and_check_pieces(pieces, sequence_length):
    """Return the sorted pieces, asserting that they are contiguous and stay within sequence boundaries."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return pieces


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_packed_pieces_job_preserves_all_tokens(spark, small_data, plain_ids):
    tokens_by_doc = {
        row.doc_id: [*plain_ids(row.text), 0]
        for row in jobs.read_table(spark, small_data, "documents").collect()
    }
    packed_counts = defaultdict(int)
    for piece in sort_and_check_pieces(
        jobs.packed_pieces(spark, small_data).collect(), 1024
    ):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_edge_case_rows_round_trip_through_packed_sequences(spark, encoder, plain_ids):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    end_id = 50_000
    docs_df = documents(spark, texts, [None, *range(1, len(EDGE_CASE_TEXTS)), 99, 99])
    pieces_df = pack(
        with_conflicting_columns(
            docs_df, "tokens", "ids", "place", "range", "position"
        ),
        encoder,
        length=100,
        end_id=end_id,
    )
    sort_and_check_pieces(pieces_df.collect(), 100)
    sequences = sorted(assemble_sequences(pieces_df, encoder, 100, pad_id=7).collect())
    stream = np.frombuffer(b"".join(row.ids for row in sequences), encoder.id_type)
    total_tokens = sum(row.n_tokens for row in sequences)
    assert len(stream) == 100 * len(sequences) and set(stream[total_tokens:]) <= {7}
    unpacked = [
        part[:-1].tolist()
        for part in np.split(
            stream[:total_tokens], np.flatnonzero(stream == end_id)[:-1] + 1
        )
    ]
    assert sorted(unpacked) == sorted(map(plain_ids, texts))


def test_groups_similar_documents_and_avoids_duplicate_skew_regardless_of_partitioning(
    spark, encoder
):
    topics = [*SYLLABLES] * 100
    docs_df = documents(
        spark,
        [prose(seed, 80, topic) for seed, topic in enumerate(topics)]
        + ["a hot text"] * 600,
    )
    pieces = sort_and_check_pieces(pack(docs_df, encoder).collect(), 1024)
    topic_order = [
        topics[piece.doc_id]
        for piece in pieces
        if piece.start == 0 and piece.doc_id < len(topics)
    ]
    assert sum(left == right for left, right in pairwise(topic_order)) > 0.9 * len(
        topic_order
    )
    with temporary_settings(
        spark, {SHUFFLE_PARTITIONS: "7", "spark.sql.adaptive.enabled": "false"}
    ):
        repacked_df = pack(docs_df.repartition(5), encoder)
        assert sort_and_check_pieces(repacked_df.collect(), 1024) == pieces
        assert (
            repacked_df.selectExpr("spark_partition_id()")
            .toPandas()
            .value_counts(normalize=True)
            .max()
            < 0.33
        )


def test_handles_empty_input(spark, encoder):
    assert pack(documents(spark, []), encoder).count() == 0
