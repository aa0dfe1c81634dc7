import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from funnelwright.llm import jobs
from funnelwright.llm.simhash_dedup import (
    drop_near_duplicates,
    fingerprint_components,
    find_near_duplicate_groups,
)
from funnelwright.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    get_executed_plan,
    prose,
    reference_connected_components,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def all_pairs_components(fingerprints: list[int], max_distance: int = 4) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    edge_indices = np.nonzero(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return list(
        reference_connected_components(
            range(len(values)), zip(*map(np.ndarray.tolist, edge_indices))
        ).values()
    )


@pytest.mark.parametrize(
    "max_distance, shard_rows", [(4, 500_000), (4, 60), (0, 500_000), (7, 1000)]
)
def test_fingerprint_components_match_brute_force(spark, max_distance, shard_rows):
    rng = np.random.default_rng(max_distance)

    def flip_random_bits(value: int, num_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(
            1 << bit for bit in rng.choice(bit_width, num_bits, replace=False).tolist()
        )

    base = rng.integers(0, 2**64, 2500, np.uint64).tolist()
    boundary_cases = [
        flip_random_bits(value, max_distance + index % 2)
        for index, value in enumerate(base[:1500])
    ]
    dense_cluster = [flip_random_bits(base[0], 5, bit_width=40) for _ in range(800)]
    fingerprints = rng.permutation(
        np.array(
            [*base, *boundary_cases, *dense_cluster, *[base[1]] * 200, 0, 2**64 - 1],
            np.uint64,
        )
    )
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {
                "id": np.arange(len(fingerprints)),
                "fingerprint": fingerprints.view(np.int64),
            }
        )
    )
    actual = collect_sorted(
        fingerprint_components(fingerprints_df, max_distance, shard_rows),
        "id",
        "component_id",
    )
    assert actual == list(
        enumerate(all_pairs_components(fingerprints.tolist(), max_distance))
    )


def test_text_duplicates_job_matches_reference(spark, small_data):
    docs = collect_sorted(
        jobs.read_table(spark, small_data, "documents"), "doc_id", "text"
    )
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    components = all_pairs_components(fingerprints)
    expected = [
        (docs[index][0], f"{value:016x}", docs[components[index]][0])
        for index, value in enumerate(fingerprints)
    ]
    assert (
        collect_sorted(
            jobs.text_duplicates(spark, small_data),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
    assert len(set(components)) < len(components)


def test_handles_edge_case_texts(spark):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_TEXTS), "id", "fingerprint", "component_id"
        )
    )
    actual = collect_sorted(groups_df, "doc_id", "fingerprint", "component_id")
    fingerprints = [reference_fingerprint(text) for text in EDGE_CASE_TEXTS]
    assert [value % 2**64 for _, value, _ in actual] == fingerprints
    assert [component for _, _, component in actual] == all_pairs_components(
        fingerprints
    )


def test_keeps_one_row_per_duplicate_group_including_skewed_groups(spark):
    text, other_text = prose(1, 2000), prose(2, 50)
    texts = [text + " more", text, text, other_text, other_text, *["a hot text"] * 3000]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [5, 3, 3, None, None, *range(100, 3100)]),
        "_number",
        "component_id",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "_number") == [
        (None, "own"),
        (None, "own"),
        (3, "own"),
        (100, "own"),
    ]


def test_avoids_shuffling_texts_when_duplicates_are_few(spark):
    docs_df = documents(spark, [prose(seed % 40, 30) for seed in range(50)]).select(
        "text", "doc_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        "hashpartitioning" not in get_executed_plan(deduplicated_df)
        and deduplicated_df.columns == docs_df.columns
    )
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in range(40)
    ]


def test_hot_and_null_ids_do_not_skew_partitions_when_broadcast_is_disabled(spark):
    docs_df = spark.range(9000).selectExpr(
        "element_at(array(NULL, -1, id), int(id % 3) + 1) AS doc_id", "string(id) text"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings):
        deduplicated = (
            drop_near_duplicates(docs_df)
            .selectExpr("text", "spark_partition_id() AS task")
            .toPandas()
        )
    assert sorted(map(int, deduplicated.text)) == [
        index for index in range(9000) if index % 3 != 1 or index == 1
    ]
    assert deduplicated.task.value_counts().max() < 0.3 * len(deduplicated)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
