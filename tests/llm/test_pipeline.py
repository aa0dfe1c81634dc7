import pytest
from pyspark.sql.functions import assert_true, isnull, length, lit

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns


def write_corpus(spark, data_dir, docs_df, benchmark_texts):
    docs_df = with_conflicting_columns(
        docs_df.withColumn("n_chars", length("text").cast("long")),
        "row",
        "score",
        "n_dropped",
        "n_hit",
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    documents(spark, benchmark_texts).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path, plain_ids):
    languages = ["aa", "bb"] * 20
    clean_texts = [
        prose(seed, 1000, language) for seed, language in enumerate(languages)
    ]
    benchmark_text = prose(100, 30)
    texts = [f"{text}\ntho ing er" for text in clean_texts]
    texts += [
        None,
        "",
        "12 + 34",
        clean_texts[0],
        clean_texts[2] + " ly",
        f"{prose(101, 200)} {benchmark_text}",
    ]
    input_df = documents(
        spark, texts, lang=languages + [None] * 6, source=["site"] * 44 + [None] * 2
    )
    data_dir = write_corpus(spark, tmp_path, input_df, [benchmark_text])

    docs_df, stage_outputs = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        stage_outputs.append(
            {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()}
        )
    assert [sorted(ids)[40:] for ids in stage_outputs] == [
        [43, 44, 45],
        [43, 44, 45],
        [45],
        [],
    ]
    assert stage_outputs[-1] == {
        doc_id: (text, len(text)) for doc_id, text in enumerate(clean_texts)
    }

    token_counts_df = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(plain_ids(text)) + 1 for doc_id, text in enumerate(clean_texts)
    }


def test_resumes_from_failed_stage_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch
):
    input_df = documents(
        spark,
        [prose(seed % 5, 50) for seed in range(6)],
        lang=["aa"] * 6,
        source=["site"] * 6,
    )
    data_dir = write_corpus(spark, tmp_path, input_df, [prose(0, 50)])
    work_dir = str(tmp_path / "work")
    called_stages = []
    failing_stages = {"decontamination"}

    def instrument_stage(name, stage):
        def run_stage(*args):
            called_stages.append(name)
            return stage(*args).filter(
                isnull(assert_true(lit(name not in failing_stages), "stopped"))
            )

        return name, run_stage

    def resume_and_get_doc_ids():
        called_stages.clear()
        return {
            piece.doc_id
            for piece in corpus_pipeline.resume(spark, data_dir, work_dir).collect()
        }

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    with pytest.raises(Exception, match="stopped"):
        resume_and_get_doc_ids()
    failing_stages.clear()
    assert resume_and_get_doc_ids() == {1, 2, 3, 4} and called_stages == [
        "decontamination",
        "packing",
    ]
    assert resume_and_get_doc_ids() == {1, 2, 3, 4} and not called_stages
    new_item_df = documents(spark, [prose(1, 50)], [1]).withColumnRenamed(
        "doc_id", "item_id"
    )
    new_item_df.write.mode("append").parquet(f"{data_dir}/benchmark.parquet")
    assert resume_and_get_doc_ids() == {2, 3, 4} and len(called_stages) == 5


def test_handles_empty_tables(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, documents(spark, [], lang=[], source=[]), []
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


@pytest.mark.parametrize(
    "name, rows_out",
    [
        ("language_id", 10),
        ("line_dedup", 14),
        ("simhash_near_dedup", 10),
        ("decontamination", 14),
    ],
)
def test_cleaning_stages_handle_edge_case_texts_duplicate_rows_and_null_ids(
    spark, tmp_path, name, rows_out
):
    texts = [*EDGE_CASE_TEXTS, "repeated", "repeated", "no id"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    input_df = documents(
        spark, texts, ids, lang=["aa", None] * 7, source=[None, "site"] * 7
    )
    data_dir = write_corpus(spark, tmp_path, input_df, [None, ""])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes and len(result_df.collect()) == rows_out
