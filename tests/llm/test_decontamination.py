import random
import re

import pytest
from pyspark.sql.functions import size

from funnelwright.llm import jobs
from funnelwright.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    decontaminate,
    mark_contamination,
)
from funnelwright.llm.definitions import BENCHMARK_OVERLAP_SQL
from tests.comparison import assert_same_rows, query
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from tests.measuring import SparkMetricsCollector


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def words_in(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_overlap(text, items, ngram_size):
    words = words_in(text)
    hit_positions = set()
    matched_items = set()
    for item_id, item_words in enumerate(map(words_in, items)):
        length = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
        }
        for start in range(len(words) if length else 0):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_items.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_items)


def test_benchmark_overlap_job_matches_reference_sql(spark, small_data):
    actual = jobs.benchmark_overlap(spark, small_data).toArrow()
    assert_same_rows(actual, query(small_data, BENCHMARK_OVERLAP_SQL))
    assert any(actual["contaminated"].to_pylist())


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 2500, 200])
def test_overlap_matches_reference_in_single_and_multiple_passes(
    spark, max_broadcast_bytes
):
    rng = random.Random(0)

    def make_random_text(min_words: int, max_words: int) -> str:
        words = rng.choices(
            ["a", "B", "b", "é", "É", "7"], k=rng.randint(min_words, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [
        None,
        "",
        "...",
        "x",
        "ÉCOLE İstanbul",
        "école",
        EDGE_CASE_TEXTS[-1][-80:],
        *[make_random_text(3, 9) for _ in range(10)],
    ]
    texts = [*EDGE_CASE_TEXTS, *[make_random_text(0, 40) for _ in range(200)]]
    docs_df = with_conflicting_columns(
        documents(spark, texts),
        "words",
        "item",
        "start",
        "n_hit",
        "_document",
        "_found",
    )
    marked_df = mark_contamination(
        docs_df,
        with_conflicting_columns(benchmark(spark, items), "words", "item"),
        4,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    expected = [
        (doc_id, *reference_overlap(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted(marked_df, "doc_id", "n_words", "n_hit", "items") == expected


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 100_000])
def test_handles_passage_shared_by_all_items_and_many_documents(
    spark, max_broadcast_bytes
):
    instruction = prose(5, 30)
    benchmark_df = benchmark(
        spark, [f"{instruction} q{item_id}" for item_id in range(3000)]
    )
    docs_df = documents(
        spark,
        [
            f"{instruction} d{doc_id} " * 10 if doc_id % 2 else "clean"
            for doc_id in range(4000)
        ],
    )
    with SparkMetricsCollector(spark) as metrics:
        marked_df = mark_contamination(
            docs_df, benchmark_df, max_broadcast_bytes=max_broadcast_bytes
        )
        counts = collect_sorted(
            marked_df.groupBy("n_hit", size("items").alias("items")).count(),
            "n_hit",
            "items",
            "count",
        )
    assert counts == [(0, 0, 2000), (300, 3000, 2000)]
    assert "Python" not in metrics.plans and "Broadcast" not in get_executed_plan(
        marked_df
    )


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = benchmark(spark, ["what is the answer", "the answer is"])
    texts = [
        "> Intro. What is the ANSWER? Is it; more! the answer is.",
        "What is the answer",
        " clean; text ",
        None,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "n_hit", "row", "pieces"
    )
    [spans] = (
        mark_contamination(docs_df, benchmark_df)
        .filter("doc_id = 0")
        .select("spans")
        .first()
    )
    assert spans == [(1, 6), (8, 11)]
    clean_rows = [(2, " clean; text "), (3, None)]
    assert (
        collect_sorted(decontaminate(docs_df, benchmark_df), "doc_id", "text")
        == clean_rows
    )
    trimmed_df = decontaminate(docs_df, benchmark_df, max_hit_share=0.8)
    assert collect_sorted(trimmed_df, "doc_id", "text") == [
        (0, "> Intro. it; more! "),
        *clean_rows,
    ]
    assert trimmed_df.dtypes == docs_df.dtypes


def test_handles_null_ids_duplicate_ids_and_empty_tables(spark):
    docs_df = documents(
        spark,
        ["leak here", "clean", "leak here", "leak here", "clean"],
        [None, None, 1, 1, 1],
    )
    benchmark_df = benchmark(spark, ["leak", "leak", "here"], [4, 4, None])
    clean = ("clean", 0, [])
    contaminated = ("leak here", 2, ["4"])
    actual = collect_sorted(
        mark_contamination(docs_df, benchmark_df), "doc_id", "text", "n_hit", "items"
    )
    assert actual == [
        (None, *clean),
        (None, *contaminated),
        (1, *clean),
        (1, *contaminated),
        (1, *contaminated),
    ]
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == 5
    assert decontaminate(docs_df.limit(0), benchmark_df).count() == 0
