"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, including extra ones. No stage truncates long texts, and empty input produces
empty output. To run the full pipeline::

    spark-submit corpus_pipeline.py <input directory> <new output directory> [--work-dir <directory>]

With a work directory, rerunning the same command resumes an interrupted run from the first incomplete stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, length, struct, when, xxhash64

from funnelwright.llm.boilerplate import remove_boilerplate
from funnelwright.llm.decontamination import decontaminate
from funnelwright.llm.jobs import read_table
from funnelwright.llm.language_id import fit_language_model, filter_by_language_score
from funnelwright.llm.packing import pack
from funnelwright.llm.simhash_dedup import drop_near_duplicates
from funnelwright.llm.support.tokenizer import Encoder
from funnelwright.session import get_session
from funnelwright.storage.scratch import ScratchDir, materialize
from funnelwright.storage.tables import StoredTable


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents with no letters or a low language score.

    Null and empty texts are dropped. Rows with a null ``lang`` and duplicate rows are scored like any other.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent within a source and update ``n_chars``. No documents are dropped.

    Null sources are grouped as one site, null texts stay null, and duplicate rows count as separate pages.
    """
    cleaned = remove_boilerplate(
        docs.select(struct("*").alias("row"), "source", "text"), host="source"
    )
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return cleaned.select(row.alias("row")).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each near-duplicate cluster.

    Texts with no words form one cluster. Duplicate rows are reduced to one, and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts count as clean. Each row is checked on its own text, regardless of its id.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into chunks packed into 1,024-token sequences, keeping related documents adjacent.

    A null or empty text encodes to a single end token. Every row is packed, and ordering ties are broken by id.
    """
    return pack(docs, Encoder())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with ScratchDir(spark, "corpus") as scratch:
        for name, stage in cleaning_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir), name)
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def _input_version(spark: SparkSession, sf_dir: str) -> str:
    """Return a hash of the input files' paths, sizes and modification times, without reading their contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(
        [f"{sf_dir}/{table}.parquet" for table in ("documents", "benchmark")]
    )
    return files.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def resume(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output under ``work_dir`` and skip completed stages.

    A stage interrupted mid-write is rerun. If the input files change, a new run starts in a separate subdirectory and
    the old one is kept. Use a new work directory after changing the stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    run_dir = f"{work_dir}/input-{_input_version(spark, sf_dir)}"
    for name, stage in STAGES:
        checkpoint = StoredTable(spark, f"{run_dir}/{name}")
        docs = (
            checkpoint.read()
            if checkpoint.exists()
            else checkpoint.replace(stage(spark, docs, sf_dir))
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work-dir",
        help="a shared folder that keeps each stage's result, to resume from",
    )
    options = parser.parse_args()
    session = get_session()
    pieces = (
        resume(session, options.tables, options.work_dir)
        if options.work_dir
        else run(session, options.tables)
    )
    pieces.write.parquet(options.output)
