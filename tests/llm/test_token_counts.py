import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from funnelwright.llm.token_counts import apply_edits, count_tokens
from funnelwright.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\xa0 'sa1.é日🙂",
    "  ",
    " the",
    " word",
    "ing",
    "'ll",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


def make_edits_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, start int, end int, replacement string"
    )


def assert_tree_sums_consistent(tree):
    for sums in tree:
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )


def test_counts_tokens_in_edge_case_texts(spark, encoder, plain_ids):
    counts_df = count_tokens(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_TEXTS), "n_tokens", "token_tree"
        ),
        encoder,
    )
    expected = [len(plain_ids(text)) for text in EDGE_CASE_TEXTS]
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == list(enumerate(expected))


def test_incremental_edits_to_persisted_trees_match_full_recount(
    spark, encoder, plain_ids, tmp_path
):
    rng = random.Random(0)

    def random_text(max_fragments: int) -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = [random_text(rng.choice([0, 5, 1000])) for _ in range(300)]
    counts_df = count_tokens(documents(spark, texts), encoder)
    for version in range(4):
        edits = []
        for doc_id, text in enumerate(texts):
            offsets = sorted(
                rng.sample(range(len(text) + 1), min(len(text) + 1, rng.randint(1, 9)))
            )
            for start, max_end in reversed(
                list(zip(offsets, [*offsets[1:], len(text)], strict=True))
            ):
                end = min(start + rng.choice([0, 1, 2, 500]), max_end)
                replacement = random_text(rng.choice([0, 1, 3, 3, 1500]))
                edits.append((doc_id, start, end, replacement))
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        apply_edits(counts_df, make_edits_df(spark, edits), encoder).write.parquet(
            str(tmp_path / str(version))
        )
        counts_df = spark.read.parquet(str(tmp_path / str(version)))
        for row in counts_df.collect():
            assert (row.text, row.n_tokens) == (
                texts[row.doc_id],
                len(plain_ids(row.text)),
            )
            assert row.token_tree.chars[1] == len(row.text)
            assert_tree_sums_consistent(row.token_tree)


def test_token_count_is_correct_for_edit_at_every_offset(spark, encoder, plain_ids):
    text = "it 's  a\nword, " * 20
    edits = [
        (start, start + length, new)
        for start in range(len(text))
        for length in (0, 1)
        for new in ("", " ", "x")
    ]
    counts_df = count_tokens(documents(spark, [text] * len(edits)), encoder)
    edited_df = apply_edits(
        counts_df,
        make_edits_df(spark, [(i, *edit) for i, edit in enumerate(edits)]),
        encoder,
    )
    expected = [
        len(plain_ids(text[:start] + new + text[end:])) for start, end, new in edits
    ]
    assert collect_sorted(edited_df, "doc_id", "n_tokens") == list(enumerate(expected))


def test_reencodes_only_text_near_edit(spark, encoder, plain_ids):
    counts_df = count_tokens(documents(spark, [prose(1, 50_000)]), encoder)
    [row] = apply_edits(
        counts_df, make_edits_df(spark, [(0, 200_000, 200_004, "new words")]), encoder
    ).collect()
    assert row.n_tokens == len(plain_ids(row.text)) and 0 < row.reencoded_chars < 700


def test_handles_edge_case_edits(spark, encoder, plain_ids):
    docs_df = documents(
        spark, [None, None, "abcdef", "abcdef", "keep", "abc"], [0, 1, 2, 2, None, 3]
    )
    edits = [
        (0, 5, 9, "from nothing"),
        *[(2, 1, 4, "X")] * 2,
        (2, 2, 5, "Y"),
        (3, -4, 1, None),
        (3, 99, 2, "!"),
        (3, None, 1, "ignored"),
        (None, 0, 1, "ignored"),
        (77, 0, 1, "ignored"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(
            docs_df, "start", "end", "_edits", "_result", "n_edits"
        ),
        encoder,
    )
    actual = collect_sorted(
        apply_edits(counts_df, make_edits_df(spark, edits), encoder),
        "doc_id",
        "text",
        "n_edits",
        "n_tokens",
    )
    expected = [
        (None, "keep", 0),
        (0, "from nothing", 1),
        (1, None, 0),
        (2, "aXYf", 2),
        (2, "aXYf", 2),
        (3, "bc!", 2),
    ]
    assert actual == [(*row, len(plain_ids(row[1]))) for row in expected]
    assert (
        apply_edits(counts_df.limit(0), make_edits_df(spark, edits), encoder).count()
        == 0
    )


def test_hot_key_edits_are_spread_across_partitions(spark, encoder):
    docs_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'page ' || id AS text"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings):
        edited_df = apply_edits(
            count_tokens(docs_df, encoder),
            make_edits_df(spark, [(0, 0, 4, "leaf")]),
            encoder,
        )
        actual = edited_df.selectExpr(
            "doc_id", "text", "spark_partition_id() AS task"
        ).toPandas()
    assert (
        len(actual) == 9000
        and (actual.text.str.startswith("leaf") == (actual.doc_id == 0)).all()
    )
    assert actual.task.value_counts().max() < 0.25 * len(actual)


def test_stale_token_tree_raises(spark, encoder):
    stale_df = count_tokens(documents(spark, ["one text"]), encoder).withColumn(
        "text", lit("quite another")
    )
    with pytest.raises(PythonException, match="has changed"):
        apply_edits(stale_df, make_edits_df(spark, [(0, 0, 1, "")]), encoder).collect()
