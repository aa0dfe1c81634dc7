"""Tests for staging and the marts, using synthetic inputs small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from funnelwright.plans import marts, quality, staging, validated
from funnelwright.sources.dataset import Dataset, MissingColumnsError
from funnelwright.storage.warehouse import Layer, Warehouse
from tests.comparison import assert_same_rows

MONDAY = "2024-12-23"
SUNDAY = "2024-12-29"
NEXT_MONDAY = "2024-12-30"
THIRD_MONDAY = "2025-01-06"


def signup(channel, day=MONDAY, insured="true", retained="true", therapist_id="t1"):
    return {
        "therapist_id": therapist_id,
        "referral_source": channel,
        "signup_date": day,
        "insurance_accepted": insured,
        "active_6m": retained,
    }


def spend(channel, amount, day=MONDAY):
    return {
        "spend_id": "p1",
        "channel": channel,
        "spend_usd": amount,
        "spend_date": day,
    }


def session(session_id, day=MONDAY, channel="organic", therapist_id="t1"):
    return {
        "session_id": session_id,
        "session_date": day,
        "channel": channel,
        "therapist_id": therapist_id,
    }


def contact(request_id, session_id, day=MONDAY, converted="true"):
    return {
        "request_id": request_id,
        "session_id": session_id,
        "request_date": day,
        "converted": converted,
    }


def test_cac_mart_only_includes_channel_weeks_with_signups(spark, tables):
    data = tables(
        therapist_signups=[
            signup("social", NEXT_MONDAY),
            signup(None),
            signup("organic", retained="false"),
            signup("organic", SUNDAY, insured=None, retained=None),
            signup("organic", SUNDAY, insured="TRUE", retained="false"),
        ],
        marketing_spend=[
            spend("organic", "60"),
            spend("organic", "39.995", SUNDAY),
            spend("organic", "500", NEXT_MONDAY),
            spend(None, "7"),
        ],
    )
    assert marts.cac_by_channel(spark, data).collect() == [
        (
            "organic",
            date(2024, 12, 23),
            Decimal("100.00"),
            3,
            1,
            0,
            33.33,
            100.0,
            None,
            0.3333,
            0.0,
        ),
        ("social", date(2024, 12, 30), None, 1, 1, 1, None, None, None, 1.0, 1.0),
        (None, date(2024, 12, 23), None, 1, 1, 1, None, None, None, 1.0, 1.0),
    ]


def test_funnel_mart_counts_contacts_by_request_week(spark, tables):
    data = tables(
        directory_sessions=[
            session("s1", SUNDAY),
            session("s1", SUNDAY),
            session("s2", NEXT_MONDAY),
        ],
        contact_requests=[
            contact("counted twice, a week later", "s1", NEXT_MONDAY),
            contact("not booked", "s2", NEXT_MONDAY, converted="false"),
            contact("in a week without sessions", "s2", THIRD_MONDAY),
            contact("without a session", "s9"),
        ],
    )
    assert marts.funnel_conversion(spark, data).collect() == [
        ("organic", date(2024, 12, 23), 2, 0, 0, 0.0, None, 0.0),
        ("organic", date(2024, 12, 30), 1, 3, 2, 3.0, 0.6667, 2.0),
    ]


def test_channel_summary_sorts_by_mission_adjusted_cac_with_nulls_last(spark, tables):
    data = tables(
        therapist_signups=[
            signup("organic", retained="false"),
            signup("social"),
            *[signup("social", insured="false")] * 3,
            signup("referral"),
        ],
        marketing_spend=[
            spend("organic", "10"),
            spend("social", "400"),
            spend("referral", "250"),
        ],
    )
    summary = marts.channel_summary(spark, data).collect()
    assert [
        (row.channel, row.cac_raw, row.cac_mission_adjusted, row.cac_inflation_factor)
        for row in summary
    ] == [
        ("referral", 250.0, 250.0, 1.0),
        ("social", 100.0, 400.0, 4.0),
        ("organic", 10.0, None, None),
    ]


def test_staging_publishes_view_and_quarantines_unparseable_values(
    spark, tables, target
):
    data = tables(
        therapist_signups=[
            signup("organic"),
            signup("organic", "2025-02-29", "yes", therapist_id="t2"),
        ]
    )
    staged_df = staging.stage_signups(spark, data, target)
    assert staged_df.count() == 2
    assert_same_rows(spark.table("main_staging.stg_signups"), staged_df)
    quarantine_df = Warehouse(spark, target).read(
        Layer.QUARANTINE, "unreadable_therapist_signups"
    )
    assert sorted(
        quarantine_df.select("therapist_id", "column_name", "raw_value").collect()
    ) == [
        ("t2", "insurance_accepted", "yes"),
        ("t2", "signup_date", "2025-02-29"),
    ]


def test_staging_error_names_missing_column_or_table(spark, tables, tmp_path):
    data = tables()
    path = f"{data}/marketing_spend.parquet"
    pq.write_table(pq.read_table(path).drop_columns("spend_usd"), path)
    with pytest.raises(
        MissingColumnsError, match="marketing_spend .* lacks the columns spend_usd"
    ):
        staging.stage_spend(spark, data)
    with pytest.raises(FileNotFoundError, match="holds no table marketing_spend"):
        staging.stage_spend(spark, str(tmp_path))


def test_rebuild_replaces_mart_in_catalog(spark, tables, target):
    for channel in ("organic", "social"):
        marts.therapist_growth(
            spark, tables(therapist_signups=[signup(channel)]), target
        )
        assert [
            row.channel
            for row in spark.table("main_marts.mart_therapist_growth").collect()
        ] == [channel]


def test_source_tests_report_overall_status(spark, tables, target):
    clean = {
        "therapist_signups": [signup("organic")],
        "directory_sessions": [session("s1")],
    }
    assert quality.run_source_tests(
        Dataset(spark, tables(**clean)), Warehouse(spark, target)
    ).passed

    with_orphan = clean | {"directory_sessions": [session("s1", therapist_id="nobody")]}
    passed, results_df = quality.run_source_tests(
        Dataset(spark, tables(**with_orphan)), Warehouse(spark, target)
    )
    assert not passed
    assert results_df.filter("status = 'fail'").collect() == [
        ("directory_sessions", "therapist_id", "relationships", 1, "fail")
    ]


def test_validated_funnel_records_rejection_reasons(spark, tables, target):
    data = tables(
        therapist_signups=[signup("organic")],
        directory_sessions=[
            *[session("s1")] * 2,
            session(None),
            session("s2", day="2024"),
            session("s3", channel="podcast"),
            session("s4", therapist_id="nobody"),
        ],
        contact_requests=[
            contact("r1", "s1"),
            contact("r2", "s3"),
            contact("r3", "s1", day=None),
        ],
    )
    assert validated.validated_funnel_build(spark, data, target).collect() == [
        ("organic", date(2024, 12, 23), 1, 1, 1, 1.0, 1.0, 1.0)
    ]
    sessions_df, contacts_df = (
        Warehouse(spark, target).read(Layer.QUARANTINE, f"invalid_{table_name}")
        for table_name in ("directory_sessions", "contact_requests")
    )
    assert dict(sessions_df.select("session_id", "reason").collect()) == {
        "s1": "superseded",
        None: "missing_id",
        "s2": "undated",
        "s3": "unaccepted_channel",
        "s4": "unknown_therapist",
    }
    assert dict(contacts_df.select("request_id", "reason").collect()) == {
        "r2": "no_valid_session",
        "r3": "undated",
    }


def test_validated_funnel_is_not_published_on_row_count_mismatch(
    spark, tables, target, monkeypatch
):
    original_screen = validated.screen_sessions
    monkeypatch.setattr(
        validated, "screen_sessions", lambda *args: original_screen(*args).limit(1)
    )
    with pytest.raises(validated.RowCountMismatchError, match="directory_sessions"):
        validated.validated_funnel_build(
            spark, tables(directory_sessions=[session("s1"), session("s2")]), target
        )
    assert (
        not Warehouse(spark, target)
        .table(Layer.MARTS, "mart_validated_funnel")
        .exists()
    )
