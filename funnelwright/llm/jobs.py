"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id, embedding), ``labels`` (doc_id,
quality) and ``benchmark`` (item_id, text). Jobs return checksums and counts instead of large outputs, so that two
runs are cheap to compare.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from funnelwright.llm.boilerplate import remove_boilerplate
from funnelwright.llm.decontamination import mark_contamination
from funnelwright.llm.embedding_dedup import find_near_duplicate_vectors
from funnelwright.llm.language_id import fit_language_model, identify_languages
from funnelwright.llm.license_templates import MENTION
from funnelwright.llm.licenses import scan_licenses
from funnelwright.llm.packing import pack
from funnelwright.llm.quality import fit_quality_model, score_quality
from funnelwright.llm.sharding import assign_shards, shard_for_key
from funnelwright.llm.simhash_dedup import find_near_duplicate_groups
from funnelwright.llm.support.batches import Texts, map_texts
from funnelwright.llm.support.tokenizer import Encoder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its id, so that other systems can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % num_folds


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, and compute the shard it would map to if one more shard were added."""
    content = coalesce("text", lit("")).cast("binary")
    # The record size is the text plus an 8-byte id.
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    shard_after_resize = shard_for_key("doc_id", shards + 1).alias("grown_shard")
    return assign_shards(records, shards).select(
        *records.columns, lit("key").alias("law"), "shard", "slot", shard_after_resize
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity and mark the smallest id in each cluster as kept."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold
    )


def text_duplicates(
    spark: SparkSession, data_dir: str, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), max_distance=max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of the documents from the same source."""
    cleaned = remove_boilerplate(
        read_table(spark, data_dir, "documents"), host="source"
    )
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences, grouping related ones, and return each piece's position.

    The checksum covers a piece's token ids as little-endian 32-bit integers, regardless of vocabulary size.
    """
    encoder = Encoder(tokenizer_file)
    id_type = encoder.id_type

    def compute_checksums(pieces: Texts) -> pa.Array:
        return pa.array(
            [zlib.crc32(np.frombuffer(ids, id_type).astype("<u4")) for ids in pieces],
            pa.int64(),
        )

    pieces = pack(read_table(spark, data_dir, "documents"), encoder)
    checksummed = pieces.withColumn(
        "ids", map_texts("ids", compute_checksums, "long")
    ).withColumnRenamed("ids", "ids_crc32")
    # Rows are tiny without their token ids, so rebalance the partitions to avoid writing small files.
    return checksummed.hint("rebalance")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(
    spark: SparkSession, data_dir: str, min_score: float = 0.7
) -> DataFrame:
    """Score each document's quality, holding a quarter of the documents out of training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= min_score).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document. The base metrics cover plain mentions of MIT, Apache and GPL."""
    mentions = F.filter("matches", lambda match: match["kind"] == MENTION)
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(mentions["label"])), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        col("license_score").alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarise the matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
