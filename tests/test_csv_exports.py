"""Tests for ingesting CSV files from disk. All data is synthetic, including the malformed lines."""

import csv
import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from funnelwright.declarations import SIGNUPS, SOURCES, SPEND
from funnelwright.definitions import get_job_sql
from funnelwright.plans.extracts import funnel_events_backfill
from funnelwright.plans.incremental import cac_incremental_refresh
from funnelwright.plans.loading import (
    files_to_channel_report,
    load_export_folder,
    load_seed_folder,
    load_source_files,
    refresh_from_exports,
)
from funnelwright.plans.staging import stage_spend
from funnelwright.session import temporary_settings
from funnelwright.sources.dataset import Dataset
from funnelwright.sources.deliveries import HistoryChangedError
from funnelwright.storage.warehouse import Layer, Warehouse
from funnelwright.streaming.jobs import stream_file_ingest, stream_session_tests
from tests.comparison import assert_same_rows, query
from tests.made_up import raw
from tests.stopping import Stopped, crash_after_write

SPEND_HEADER = ",".join(SPEND.columns)
SIGNUPS_HEADER = ",".join(SIGNUPS.columns)


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "csv exports"
    (export_dir / SPEND.name).mkdir(parents=True)
    return export_dir


def read_raw_spend(spark, target):
    return (
        Dataset(spark, Warehouse(spark, target).path(Layer.RAW))
        .raw(SPEND)
        .select(*SPEND.columns)
    )


def rejected(spark, target):
    return Warehouse(spark, target).read(Layer.QUARANTINE, "rejected_lines")


def test_maps_fields_by_header_and_quarantines_malformed_lines(spark, exports, target):
    long_name = 'a"b,' * 50_000
    lines = [
        '\N{BOM}"campaign",notes,spend_usd,spend_date,channel,spend_id',
        '"say ""hi"", twice",dropped, 5 ,"",,p1',
        "",
        'unclosed,"quote,1,2,3,p2',
        "too,few",
        '"' + long_name.replace('"', '""') + '",,,,,p3',
    ]
    (exports / SPEND.name / "a b+c%20.csv").write_bytes("\r\n".join(lines).encode())
    (exports / SPEND.name / "misnamed.csv").write_text(
        SPEND_HEADER.replace("spend_id", "id") + "\np4,,,,\n"
    )
    load_export_folder(spark, str(exports), target)

    assert sorted(read_raw_spend(spark, target).collect()) == [
        ("p1", None, None, " 5 ", 'say "hi", twice'),
        ("p3", None, None, None, long_name),
    ]
    assert sorted(
        rejected(spark, target)
        .select("file_name", "line_no", "line_text", "reason")
        .collect()
    ) == [
        (
            "marketing_spend/a b+c%20.csv",
            4,
            lines[3] + "\r",
            "a field breaks the quoting rule",
        ),
        (
            "marketing_spend/a b+c%20.csv",
            5,
            lines[4] + "\r",
            "2 fields where the header has 6",
        ),
        (
            "marketing_spend/misnamed.csv",
            2,
            "p4,,,,",
            "the file has no header that names the columns of a source",
        ),
    ]


def test_full_load_overwrites_externally_written_rows(spark, exports, target):
    Warehouse(spark, target).table(Layer.RAW, SPEND.name).replace(
        raw(spark, SPEND, [{"spend_id": "by hand"}])
    )
    (exports / SPEND.name / "a.csv").write_text(f"{SPEND_HEADER}\np1,,,,\n")
    load_export_folder(spark, str(exports), target)
    assert [row.spend_id for row in read_raw_spend(spark, target).collect()] == ["p1"]


def test_line_numbers_are_preserved_across_file_splits(spark, exports):
    lines = [
        SPEND_HEADER,
        *[f"{line_no},,,,{'x' * (line_no % 50)}" for line_no in range(2, 2001)],
    ]
    (exports / SPEND.name / "large.csv").write_text("\n".join(lines))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        parsed_lines = load_export_folder(spark, str(exports)).collect()
    assert sorted((row.line_no, int(row.field_values[0])) for row in parsed_lines) == [
        (n, n) for n in range(2, 2001)
    ]


def test_report_from_csv_exports_matches_sql_after_crash_recovery(
    spark, small_data, exports, target, monkeypatch
):
    for source in SOURCES:
        rows = pq.read_table(
            f"{small_data}/{source.name}.parquet", columns=source.columns
        ).to_pylist()
        (exports / source.name).mkdir(exist_ok=True)
        with (exports / source.name / "all.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, source.columns[::-1])
            writer.writeheader()
            writer.writerows(rows)
    crash_after_write(monkeypatch, "raw/directory_sessions", 1)
    with pytest.raises(Stopped):
        files_to_channel_report(spark, str(exports), target)

    # CSV exports cannot distinguish an empty string from null, so exclude both channel values from the comparison.
    report_df = files_to_channel_report(spark, str(exports), target)
    expected = query(
        small_data, f"FROM ({get_job_sql('channel_summary')}) WHERE channel <> ''"
    )
    assert_same_rows(report_df.filter("channel != ''"), expected)
    assert Warehouse(spark, target).read(Layer.AUDIT, "source_tests").count() == 14
    signup_count = spark.sql(
        "SELECT sum(cohort_size) FROM main_marts.mart_therapist_growth"
    ).first()[0]
    assert (
        signup_count
        == pq.read_metadata(f"{small_data}/therapist_signups.parquet").num_rows
    )


def test_streaming_ingest_loads_files_exactly_once(spark, exports, target, monkeypatch):
    assert stream_file_ingest(spark, str(exports), target).count() == 0
    (exports / SPEND.name / "first.csv").write_text(
        f"{SPEND_HEADER}\np1,,,,\np1,,,,\nbroken\n"
    )
    crash_after_write(monkeypatch, "raw/marketing_spend", 1)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        stream_file_ingest(spark, str(exports), target)

    (exports / SPEND.name / "header-only.csv").write_text(SPEND_HEADER)
    (exports / SPEND.name / "years-old.csv").write_text(f"{SPEND_HEADER}\np2,,,,\n")
    os.utime(exports / SPEND.name / "years-old.csv", (1e9, 1e9))
    (exports / "stray.txt").write_text("a\nb\n")
    for _ in range(2):
        assert sorted(stream_file_ingest(spark, str(exports), target).collect()) == [
            ("marketing_spend/first.csv", "marketing_spend", True, 2, 1),
            ("marketing_spend/header-only.csv", "marketing_spend", True, 0, 0),
            ("marketing_spend/years-old.csv", "marketing_spend", True, 1, 0),
            ("stray.txt", "stray.txt", False, 0, 1),
        ]
    assert sorted(row.spend_id for row in read_raw_spend(spark, target).collect()) == [
        "p1",
        "p1",
        "p2",
    ]
    assert rejected(spark, target).count() == 2
    assert (
        Warehouse(spark, target)
        .read(Layer.RAW, SPEND.name)
        .orderBy("loaded_at")
        .tail(1)[0]
        .spend_id
        == "p2"
    )


def test_tracks_empty_and_hidden_files_without_duplicates_across_loaders(
    spark, exports, target
):
    spend_dir = exports / SPEND.name
    (spend_dir / "_early [1].csv").write_text(f"{SPEND_HEADER}\np1,,,,\n")
    (spend_dir / "plain.csv").write_text(f"{SPEND_HEADER}\np2,,,,\n")
    for name in ("empty.csv", "_SUCCESS", ".upload.tmp"):
        (spend_dir / name).touch()
    load_export_folder(spark, str(exports), target)
    stage_spend(spark, f"{target}/raw", target)
    assert stream_file_ingest(spark, str(exports), target).count() == 3

    (spend_dir / "_late.csv").write_text(f"{SPEND_HEADER}\np3,,,,\n")
    (spend_dir / "late-and-empty.csv").touch()
    assert sorted(
        stream_file_ingest(spark, str(exports), target).drop("source_table").collect()
    ) == [
        ("marketing_spend/_early [1].csv", True, 1, 0),
        ("marketing_spend/_late.csv", True, 1, 0),
        ("marketing_spend/empty.csv", False, 0, 0),
        ("marketing_spend/late-and-empty.csv", False, 0, 0),
        ("marketing_spend/plain.csv", True, 1, 0),
    ]
    assert sorted(
        row.spend_id for row in spark.table("main_staging.stg_spend").collect()
    ) == ["p1", "p2", "p3"]


def test_refresh_after_reload_does_not_double_count_and_raises_on_changed_history(
    spark, exports, target
):
    def reload_and_refresh():
        load_export_folder(spark, str(exports), target)
        mart_df = cac_incremental_refresh(spark, f"{target}/raw", target, cutoffs=())
        return mart_df.select("total_spend_usd", "therapists_acquired").collect()

    (exports / SIGNUPS.name).mkdir()
    (exports / SIGNUPS.name / "a.csv").write_text(
        f"{SIGNUPS_HEADER}\nt1,2025-01-06,social,,,\n"
    )
    spend_file = exports / SPEND.name / "a.csv"
    spend_file.write_text(f"{SPEND_HEADER}\np1,social,2025-01-06,100,\n")
    assert reload_and_refresh() == [(100, 1)]
    os.utime(spend_file, (2e9, 2e9))
    (exports / SPEND.name / "b.csv").write_text(
        f"{SPEND_HEADER}\np2,social,2025-01-06,5,\n"
    )
    assert reload_and_refresh() == [(105, 1)]
    spend_file.write_text(f"{SPEND_HEADER}\np1,social,2025-01-06,200,\n")
    with pytest.raises(HistoryChangedError, match="new target"):
        reload_and_refresh()


def test_load_timestamps_are_usable_by_downstream_jobs(
    spark, small_data, target, tmp_path
):
    load_source_files(spark, small_data, target, loaded_at=datetime(2025, 1, 1))
    for source, df in Dataset(spark, f"{target}/raw").raw_sources().items():
        pq.write_table(df.toArrow(), tmp_path / f"{source.name}.parquet")
    for job in (stream_session_tests, funnel_events_backfill):
        assert_same_rows(
            job(spark, f"{target}/raw"), query(tmp_path, get_job_sql(job.__name__))
        )


@pytest.mark.parametrize("job", [stream_session_tests, funnel_events_backfill])
def test_null_loaded_at_raises(spark, tables, job):
    with pytest.raises(PySparkException, match="no loaded_at"):
        job(spark, tables(directory_sessions=[{"session_id": "s1", "loaded_at": None}]))


def test_seed_overwrites_only_its_own_source(spark, tmp_path_factory, target):
    def load_seeds(day, **seeds):
        seed_dir = tmp_path_factory.mktemp("seeds")
        for name, text in seeds.items():
            (seed_dir / f"{name}.csv").write_bytes(text.encode())
        stored_rows = load_seed_folder(
            spark, str(seed_dir), target, datetime(2026, 2, day)
        ).collect()
        return sorted(
            (row.field_values[0] or "", row.loaded_at.day) for row in stored_rows
        )

    spend_csv = f"{SPEND_HEADER}\r\np1,,,,\r\n,,,,\r\nbroken\r\n"
    first_load = load_seeds(
        1,
        marketing_spend=spend_csv,
        therapist_signups=f"{SIGNUPS_HEADER}\nt1,,,,,",
        notes="a\nb",
    )
    assert first_load == [("", 1), ("p1", 1), ("t1", 1)]
    assert load_seeds(2, marketing_spend=spend_csv) == [("", 2), ("p1", 2), ("t1", 1)]
    assert rejected(spark, target).select("file_name", "line_no").collect() == [
        ("marketing_spend.csv", 4)
    ]
    assert load_seeds(3, marketing_spend=SPEND_HEADER, contact_requests="") == [
        ("t1", 1)
    ]
    assert rejected(spark, target).isEmpty()


def test_corrected_export_replaces_its_rows_and_redelivery_is_idempotent(
    spark, exports, target, monkeypatch
):
    def write_and_refresh(day, **signups):
        (exports / f"{day}" / SIGNUPS.name).mkdir(parents=True)
        for name, line in signups.items():
            (exports / f"{day}" / SIGNUPS.name / f"{name}.csv").write_text(
                f"{SIGNUPS_HEADER}\n{line}\n"
            )
        return refresh_from_exports(
            spark, str(exports / f"{day}"), target, datetime(2026, 2, day)
        )

    write_and_refresh(
        1,
        kept="t1,2025-01-01,,,,",
        resent="t2,2025-02-01,,,,",
        faulty="t3,2023-03-01,,,,\nbroken",
    )
    redelivered_files = {"resent": "t2,2025-02-01,,,,", "faulty": "t3,2025-03-01,,,,"}
    crash_after_write(monkeypatch, "raw/therapist_signups", 1)
    with pytest.raises(Stopped):
        write_and_refresh(2, **redelivered_files, never_finished="t9,2025-09-01,,,,")
    assert (
        write_and_refresh(3, **redelivered_files, new="t4,2025-04-01,,,,").count() == 4
    )

    stored_rows = Warehouse(spark, target).read(Layer.RAW, SIGNUPS.name).collect()
    load_days = sorted((row.therapist_id, row.loaded_at.day) for row in stored_rows)
    assert load_days == [("t1", 1), ("t2", 1), ("t3", 3), ("t4", 3)]
    cohorts_df = spark.sql(
        "SELECT string(cohort_month), cohort_size FROM main_marts.mart_therapist_growth"
    )
    assert sorted(cohorts_df.collect()) == [
        (f"2025-0{month}-01", 1) for month in (1, 2, 3, 4)
    ]
    assert rejected(spark, target).isEmpty()
