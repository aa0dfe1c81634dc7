"""Tests for stored tables: atomic writes, idempotent batches, upserts and compaction."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from funnelwright.plans.upkeep import add_to_totals
from funnelwright.storage.tables import KeyedTable, StoredTable, open_table


def pairs(spark, values):
    return spark.sql(
        f"SELECT string(key), bigint(value) FROM VALUES {values} AS pairs(key, value)"
    ).coalesce(1)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def list_commit_kinds(path):
    return [
        commit_dir.name.split("-")[1] for commit_dir in sorted(Path(path).glob("0*"))
    ]


def test_failed_replace_leaves_existing_table_intact(spark, target):
    table = StoredTable(spark, target)
    table.replace(pairs(spark, "('old', 1)"))
    failing_df = spark.range(8).selectExpr(
        "'new' AS key", "if(id < 7, id, raise_error('executor lost')) AS value"
    )
    with pytest.raises(PySparkException, match="executor lost"):
        table.replace(failing_df)
    assert collect_sorted(StoredTable(spark, target).read()) == [("old", 1)]

    table.replace(pairs(spark, "('new', 2)"))
    assert collect_sorted(StoredTable(spark, target).read()) == [("new", 2)]
    assert [
        collect_sorted(spark.read.parquet(folder))
        for folder in table.superseded_folders()
    ] == [[("old", 1)]]


def test_files_without_success_marker_are_ignored(spark, target):
    table = StoredTable(spark, target)
    table.append(pairs(spark, "('a', 1)"), 1)
    writer = pairs(spark, "('partial', 2)").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{target}/00000002-delta-batch2-stopped")
    assert table.last_batch() == 1
    assert collect_sorted(table.read()) == [("a", 1)]


def test_append_is_idempotent_per_batch(spark, target):
    table = StoredTable(spark, target)
    assert not table.exists() and table.read_before(1) is None
    for batch_id in (1, 2, 2, 1):
        table.append(pairs(spark, f"('a', {batch_id})"), batch_id)
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.read.parquet(table.location()))
        == [("a", 1), ("a", 2)]
    )
    assert collect_sorted(table.read_before(2)) == [("a", 1)]


def test_full_load_does_not_consume_streaming_batch_ids(spark, target):
    table = StoredTable(spark, target)
    for batch_id in (1, 2):
        table.replace(pairs(spark, "('loaded', 0)"))
        table.append(pairs(spark, f"('streamed', {batch_id})"), batch_id)
        assert collect_sorted(table.read()) == [("loaded", 0), ("streamed", batch_id)]


@pytest.mark.parametrize("bucketed", [False, True])
def test_upsert_replaces_all_rows_for_matching_keys_before_and_after_compaction(
    spark, target, bucketed
):
    table = KeyedTable(spark, target, ["key"], bucketed, compact_after=2)
    upserts = [
        (
            "('a', 1), ('a', 2), ('b', 3), (NULL, 4)",
            [("a", 1), ("a", 2), ("b", 3), (None, 4)],
        ),
        ("('a', 5), ('', 6)", [("", 6), ("a", 5), ("b", 3), (None, 4)]),
        (
            "('a', 7), ('a', 8), (NULL, 9)",
            [("", 6), ("a", 7), ("a", 8), ("b", 3), (None, 9)],
        ),
        ("('a', 10)", [("", 6), ("a", 10), ("b", 3), (None, 9)]),
        ("('b', 11)", [("", 6), ("a", 10), ("b", 11), (None, 9)]),
    ]
    for batch_id, (values, expected) in enumerate(upserts, 1):
        table.upsert(
            pairs(spark, values).filter(f"key IS NOT NULL OR NOT {bucketed}"), batch_id
        )
        expected = [row for row in expected if row[0] is not None or not bucketed]
        assert (
            collect_sorted(table.read())
            == collect_sorted(open_table(spark, target).read())
            == expected
        )
    assert list_commit_kinds(target) == [
        "full",
        "delta",
        "delta",
        "full",
        "delta",
        "delta",
    ]
    assert collect_sorted(table.read_batch(3).dropna()) == [("a", 7), ("a", 8)]
    assert collect_sorted(table.read_batch(4)) == [("a", 10)]
    if bucketed:
        assert collect_sorted(
            table.lookup(pairs(spark, "('a', 0), ('z', 0)"), before=4)
        ) == [("a", 7), ("a", 8)]
        assert collect_sorted(
            table.lookup(pairs(spark, "('a', 0), ('b', 0)"), before=6)
        ) == [("a", 10), ("b", 11)]
        assert not [
            entry for entry in spark.catalog.listTables() if not entry.isTemporary
        ]


def test_small_deltas_are_compacted_without_rewriting_large_table(spark, target):
    table = StoredTable(spark, target, compact_after=2)
    table.append(
        spark.range(20_000).selectExpr("md5(string(id)) AS key", "0L AS value"), 1
    )
    for batch_id in range(2, 7):
        table.append(pairs(spark, f"('a', {batch_id})"), batch_id)
    assert list_commit_kinds(target) == [
        "full",
        "delta",
        "delta",
        "merged",
        "delta",
        "delta",
        "merged",
        "delta",
    ]
    assert collect_sorted(table.read().filter("value > 0")) == [
        ("a", batch_id) for batch_id in range(2, 7)
    ]
    assert (
        table.read().count(),
        table.read_before(5).count(),
        len(table.superseded_folders()),
    ) == (20_005, 20_003, 4)


def test_rolled_back_batch_can_be_rewritten_with_different_rows(spark, target):
    table = StoredTable(spark, target)
    table.append(pairs(spark, "('kept', 1)"), 1)
    table.replace_once(pairs(spark, "('undone', 2)"), 2)
    table.undo(2)
    table.append(pairs(spark, "('again', 2)"), 2)
    assert collect_sorted(table.read()) == [("again", 2), ("kept", 1)]


def test_add_to_totals_is_idempotent_and_keeps_null_when_all_values_are_null(
    spark, target
):
    totals = KeyedTable(spark, target, ["key"])
    add_to_totals(
        totals,
        pairs(spark, "('a', 1), ('b', NULL), ('c', NULL), ('untouched', 4), (NULL, 5)"),
        1,
    )
    for _ in range(2):
        updated_df = add_to_totals(
            totals, pairs(spark, "('a', NULL), ('b', 2), ('c', NULL), (NULL, 5)"), 2
        )
        assert collect_sorted(updated_df) == [
            ("a", 1),
            ("b", 2),
            ("c", None),
            (None, 10),
        ]
    assert ("untouched", 4) in collect_sorted(totals.read())
