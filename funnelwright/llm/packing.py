"""Sequence packing for LLM training, with documents ordered along a Hilbert curve.

Each document's bag of tokens is reduced to a low-dimensional point by a hash-based random projection. Sorting the
points by Hilbert index places similar documents next to each other. The documents are concatenated in this order and
split into fixed-length sequences, so each sequence contains related documents and only the last one needs padding.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    rpad,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)

from funnelwright.llm.support.batches import (
    BATCH_BYTES,
    Texts,
    count_values_per_text,
    map_texts,
    lengths_to_offsets,
    splitmix64_hash,
    sum_runs,
)
from funnelwright.llm.support.tokenizer import ENCODING_BATCH_BYTES, Encoder
from funnelwright.llm.support.totals import (
    BLOCKS_PER_PARTITION,
    with_exclusive_prefix_sum,
)
from funnelwright.session import shuffle_partitions
from funnelwright.storage.scratch import materialize

DIMENSIONS = 4
BITS_PER_DIMENSION = 9
# Duplicate documents share a Hilbert key, so this many bits of the id hash break ties. Together with the Hilbert key
# that makes 52 bits, which a double represents exactly.
_TIE_BITS = 16
_SAMPLES_PER_RANGE = 16
_SEQUENCES_PER_COARSE_CUT = 128


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, using the transform of Skilling (2004)."""
    axes = [column.astype(np.int64) for column in coordinates.T]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coordinates), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


def _document_hilbert_keys(
    token_ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Project each document's L2-normalized, log-scaled token counts and return its Hilbert key."""
    num_docs = len(offsets) - 1
    tokens, counts, doc_offsets = count_values_per_text(
        token_ids, np.repeat(np.arange(num_docs), np.diff(offsets)), num_docs
    )
    weights = 1 + np.log(counts, dtype=np.float32)
    norms = np.sqrt(np.maximum(sum_runs(weights**2, doc_offsets), 1))
    points = (
        sum_runs(projection.take(tokens, axis=0) * weights[:, None], doc_offsets)
        / norms[:, None]
    )
    # Each coordinate is roughly standard normal, so map it to [0, 1] with an approximation of the normal CDF.
    cdf_values = (1 + np.tanh(0.85 * points)) / 2
    grid_size = 1 << BITS_PER_DIMENSION
    return hilbert_keys(
        np.minimum(cdf_values * grid_size, grid_size - 1), BITS_PER_DIMENSION
    )


def _encode(texts: Texts, encoder: Encoder, end_id: int) -> pa.Array:
    encoded = encoder.encode(texts)
    hashes = splitmix64_hash(
        np.arange(1, encoder.vocabulary_size * DIMENSIONS + 1, dtype=np.uint64)
    )
    projection = (
        (hashes.view(np.int64) * (math.sqrt(3) / 2**63))
        .astype(np.float32)
        .reshape(-1, DIMENSIONS)
    )
    documents = Texts(encoded.ids, encoded.text_tokens)
    keys = [
        _document_hilbert_keys(batch.data, batch.offsets, projection)
        for batch in documents.parts(BATCH_BYTES // 4)
    ]
    token_ids = np.insert(documents.data, documents.offsets[1:], end_id)
    lengths = np.diff(documents.offsets) + 1
    packed = (
        Texts(
            token_ids.view(np.uint8), lengths_to_offsets(lengths) * token_ids.itemsize
        )
        .to_arrow()
        .cast(pa.binary())
    )
    return pa.StructArray.from_arrays(
        [np.concatenate(keys), lengths, packed], ["curve_key", "doc_tokens", "ids"]
    )


def _compute_range_bounds(encoded_df: DataFrame) -> list[float]:
    """Sample bounds that split the curve into ranges of similar size. They affect partitioning, not the result."""
    sample_size = (
        _SAMPLES_PER_RANGE
        * BLOCKS_PER_PARTITION
        * shuffle_partitions(encoded_df.sparkSession)
    )
    sample = (
        encoded_df.select("place")
        .sample(sample_size / max(encoded_df.count(), sample_size), seed=0)
        .toArrow()
    )
    return sorted(
        {
            -math.inf,
            0.0,
            *np.sort(sample["place"].to_numpy())[::_SAMPLES_PER_RANGE].tolist(),
            math.inf,
        }
    )


def _split_pieces(pieces_df: DataFrame, chunk_size: int, id_bytes: int) -> DataFrame:
    """Split pieces wherever their global token ``position`` crosses a multiple of ``chunk_size``."""
    position = col("position")
    end = col("position") + col("length")

    def slice_piece(chunk_start: Column) -> Column:
        offset = greatest(chunk_start - position, lit(0))
        length = least(chunk_start + chunk_size, end) - position - offset
        return struct(
            (col("start") + offset).alias("start"),
            length.alias("length"),
            substr("ids", offset * id_bytes + 1, length * id_bytes).alias("ids"),
            (position + offset).alias("position"),
        )

    chunk_starts = sequence(position - position % chunk_size, end - 1, lit(chunk_size))
    return pieces_df.select(
        "doc_id", "doc_tokens", inline(transform(chunk_starts, slice_piece))
    )


def pack(
    documents: DataFrame,
    encoder: Encoder,
    length: int = 1024,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens, returning one row per piece of a document in a sequence.

    Each document is encoded as its token ids followed by ``end_id``, for a total of ``doc_tokens``. A piece covers
    ``length`` tokens from ``start`` in the document and begins at ``offset`` in sequence ``sequence_id``. The ``ids``
    column is binary; read it with ``numpy.frombuffer(ids, encoder.id_type)``. Sequences are numbered from 0 in Hilbert
    order, regardless of partitioning.

    A null or empty text encodes to just the end id, and a long text spans multiple sequences. Every row is packed,
    including duplicates and rows with a null ``doc_id``. Other columns are ignored. Empty input returns no rows.
    """
    if length < 1 or not 0 <= end_id < encoder.vocabulary_size:
        raise ValueError(
            "Sequences need a positive length, and the end id must be in the vocabulary"
        )
    encode = partial(_encode, encoder=encoder, end_id=end_id)
    tokens = map_texts(
        make_valid_utf8(text_column),
        encode,
        "curve_key long, doc_tokens long, ids binary",
        ENCODING_BATCH_BYTES,
    )
    encoded_df = documents.select(
        col(id_column).alias("doc_id"), tokens.alias("tokens")
    ).select("doc_id", "tokens.*")
    sort_key = shiftleft("curve_key", _TIE_BITS) + pmod(
        xxhash64("doc_id"), lit(1 << _TIE_BITS)
    )
    encoded_df = materialize(
        encoded_df.withColumn("place", sort_key.cast("double")).drop("curve_key"),
        "tokens",
    )

    bucketizer = Bucketizer(
        splits=_compute_range_bounds(encoded_df), inputCol="place", outputCol="range"
    )
    positioned_df = with_exclusive_prefix_sum(
        bucketizer.transform(encoded_df),
        "position",
        col("doc_tokens"),
        "range",
        ["place", "doc_id", "ids"],
    )
    pieces_df = positioned_df.withColumns(
        {"start": lit(0), "length": col("doc_tokens")}
    )
    # Spark copies a row's entire ids value for every slice, so split long documents into coarse chunks first.
    for chunk_size in (_SEQUENCES_PER_COARSE_CUT * length, length):
        pieces_df = _split_pieces(pieces_df, chunk_size, encoder.id_type.itemsize)
    sequence_exprs = (
        f"position DIV {length} AS sequence_id",
        f"position % {length} AS offset",
    )
    return pieces_df.selectExpr(
        "doc_id", "start", "length", "ids", "doc_tokens", *sequence_exprs
    )


def assemble_sequences(
    pieces_df: DataFrame, encoder: Encoder, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of ``pack`` into sequences with padded ``ids``, ``n_tokens`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    padding = np.array(pad_id, encoder.id_type)
    sequence_tokens = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return pieces_df.groupBy("sequence_id").agg(
        rpad(sequence_tokens, length * padding.itemsize, lit(padding.tobytes())).alias(
            "ids"
        ),
        F.sum("length").alias("n_tokens"),
        sorted_pieces["offset"].alias("offsets"),
    )
