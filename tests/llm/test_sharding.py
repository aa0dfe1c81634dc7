import zlib
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from funnelwright.llm import jobs
from funnelwright.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from funnelwright.session import SHUFFLE_PARTITIONS, temporary_settings
from tests.llm.corpus import documents, collect_sorted, with_conflicting_columns


def reference_shard(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 24, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.append(
        np.random.default_rng(0).integers(0, 2**64, 300, np.uint64),
        np.array([0, 2**64 - 1], np.uint64),
    )
    assert jump_hash(keys, shards).tolist() == [
        reference_shard(key, shards) for key in keys.tolist()
    ]


def test_resharding_moves_proportional_share_of_rows_to_new_shards_only(spark):
    moved_rows = find_rows_to_reshard(spark.range(30_000), 24, 30, key="id").collect()
    assert {row.new_shard for row in moved_rows} == set(range(24, 30))
    assert len(moved_rows) / 30_000 == pytest.approx(6 / 30, abs=0.01)


def test_document_shards_job_matches_reference(spark, typical_data):
    rows = jobs.document_shards(spark, typical_data).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in jobs.read_table(spark, typical_data, "documents").collect()
    }
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert_contiguous_slots(rows)
    for row in rows:
        key = xxh64_intdigest(str(row.doc_id).encode(), 42)
        text = texts[row.doc_id]
        assert (row.shard, row.grown_shard) == (
            reference_shard(key, 24),
            reference_shard(key, 25),
        )
        assert (row.size, row.text_crc32, row.law) == (
            len(text) + 8,
            zlib.crc32(text),
            "key",
        )


def test_hot_key_slot_assignment_is_independent_of_partitioning(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS source"
    )
    baseline_rows = assign_shards(docs_df, 5, key="source").collect()
    with temporary_settings(spark, {SHUFFLE_PARTITIONS: "3"}):
        assert set(
            assign_shards(docs_df.repartition(7), 5, key="source").collect()
        ) == set(baseline_rows)
    assert_contiguous_slots(baseline_rows)
    assert len({row.shard for row in baseline_rows if row.source == "hot"}) == 1


def test_handles_null_and_duplicate_keys_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["a", None, "", "b", "b"], [None, None, 1, 2, 2]),
        "shard",
        "slot",
        "_block",
    )
    sharded_rows = assign_shards(docs_df, 3).collect()
    assert (
        len(sharded_rows) == 5
        and len({(row.doc_id, row.shard) for row in sharded_rows}) == 3
    )
    assert {row["_block"] for row in sharded_rows} == {"own"}
    assert_contiguous_slots(sharded_rows)
    assert assign_shards(docs_df.limit(0), 3).count() == 0


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, map(str, range(100))), 4)
    write_shards(sharded_df, str(tmp_path / "shards"))
    columns = ("shard", "slot", "doc_id", "text")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "shards")), *columns
    ) == collect_sorted(sharded_df, *columns)
