"""Check reports against hand-calculated values and against each other, independently of the SQL definitions."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelwright.functions.periods import Period
from funnelwright.plans import (
    channel_reports,
    cohort_reports,
    funnel_reports,
    marts,
    quality,
)


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def signups(day, both=0, insured=0, retained=0, neither=0, **overrides):
    """Build synthetic signups for one channel from counts of insured only, retained only, both and neither."""
    flags = (
        [("true", "true")] * both
        + [("true", None)] * insured
        + [("false", "true")] * retained
    )
    return [
        {
            "signup_date": day,
            "referral_source": "social",
            "insurance_accepted": accepted,
            "active_6m": active,
            **overrides,
        }
        for accepted, active in flags + [(None, "false")] * neither
    ]


def make_spend_row(day, amount, **overrides):
    return {
        "spend_date": day,
        "channel": "social",
        "spend_usd": str(amount),
        **overrides,
    }


@pytest.fixture(params=["small_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_therapist_growth_computes_cohort_rates(spark, tables):
    rows = signups("2025-01-31", both=2, insured=3, retained=1, neither=1) + signups(
        "2025-02-01", insured=1
    )
    assert marts.therapist_growth(spark, tables(therapist_signups=rows)).collect() == [
        (date(2025, 1, 1), "social", 7, 5, 3, 0.7143, 0.4286, 0.6667),
        (date(2025, 2, 1), "social", 1, 1, 0, 1.0, 0.0, None),
    ]


def test_cac_breakdown_splits_change_evenly_between_price_and_retention(spark, tables):
    rows = signups("2025-03-31", both=2, neither=2) + signups(
        "2025-04-01", both=1, insured=1, neither=2
    )
    data = tables(
        therapist_signups=rows,
        marketing_spend=[
            make_spend_row("2025-01-06", 200),
            make_spend_row("2025-06-30", 400),
        ],
    )
    [row] = channel_reports.cac_change_breakdown(spark, data).collect()
    assert row[:2] == ("social", date(2025, 4, 1)) and row[2:] == pytest.approx(
        (100, 400, 150, 0, 150)
    )


def test_cac_drift_reflects_late_arriving_rows(spark, tables):
    on_time = {"loaded_at": datetime(2025, 1, 26, 23, 59)}
    late = {"loaded_at": datetime(2025, 1, 27)}
    data = tables(
        therapist_signups=signups("2025-01-12", both=2, **on_time)
        + signups("2025-01-06", both=3, **late),
        marketing_spend=[
            make_spend_row("2025-01-06", 100, **on_time),
            make_spend_row("2025-01-06", 50, **late),
        ],
    )
    assert channel_reports.cac_first_report_drift(spark, data).collect() == [
        (
            "social",
            date(2025, 1, 6),
            2,
            5,
            Decimal(100),
            Decimal(150),
            50.0,
            30.0,
            pytest.approx(-0.4),
        )
    ]


def test_cohort_reports_track_activity_over_70_months(spark, tables):
    session_dates = ("2020-01-05", "2025-04-30", "2025-05-01", "2025-10-31")
    data = tables(
        therapist_signups=signups("2020-01-01", both=1, therapist_id="t1"),
        directory_sessions=[
            {"therapist_id": "t1", "session_date": day} for day in session_dates
        ],
    )
    period = Period(date(2020, 1, 1), date(2025, 10, 31))
    matrix = cohort_reports.cohort_activity_matrix(spark, data, period).collect()
    assert len(matrix) == 70 and sorted(
        row.age_months for row in matrix if row.visited_therapists
    ) == [0, 63, 64, 69]
    assert sorted(
        row[1:]
        for row in cohort_reports.supply_growth_accounting(
            spark, data, period
        ).collect()
    ) == [
        (date(2020, 1, 1), 1, 1, 0, 0, 0),
        (date(2020, 2, 1), 0, 0, 0, 0, 1),
        (date(2025, 4, 1), 1, 0, 0, 1, 0),
        (date(2025, 5, 1), 1, 0, 1, 0, 0),
        (date(2025, 6, 1), 0, 0, 0, 0, 1),
        (date(2025, 10, 1), 1, 0, 0, 1, 0),
    ]


def test_allocated_and_reconciled_spend_match_cac_mart(spark, data):
    mart_spend = total(marts.cac_by_channel(spark, data), "total_spend_usd")
    reconciled = quality.spend_reconciliation(spark, data).collect()
    assert sum(row.in_mart_usd for row in reconciled) == mart_spend
    assert all(
        row.source_usd == row.in_mart_usd + row.no_signup_usd + row.unkeyed_usd
        for row in reconciled
    )
    assert total(
        channel_reports.cac_by_state(spark, data), "allocated_spend_usd"
    ) == pytest.approx(float(mart_spend))


def test_reconciled_pairs_and_page_depth_sessions_match_funnel_mart(spark, data):
    mart_df = marts.funnel_conversion(spark, data)
    reconciled = quality.contact_reconciliation(spark, data).collect()
    assert sum(row.in_mart_pairs for row in reconciled) == total(
        mart_df, "contact_requests"
    )
    for row in reconciled:
        assert (
            row.contact_rows
            == row.no_session_id + row.unknown_session + row.matched_rows
        )
        assert row.joined_pairs == row.in_mart_pairs + row.dropped_pairs
    assert total(
        funnel_reports.conversion_by_page_depth(spark, data), "sessions"
    ) == total(mart_df, "total_sessions")


def test_growth_accounting_balances(spark, data):
    rows = cohort_reports.supply_growth_accounting(spark, data).collect()
    rows_by_key = {
        (row.channel, 12 * row.report_month.year + row.report_month.month): row
        for row in rows
    }
    assert rows_by_key
    for (channel, month), row in rows_by_key.items():
        prev_active = (
            rows_by_key[channel, month - 1].active_therapists
            if (channel, month - 1) in rows_by_key
            else 0
        )
        assert (
            row.active_therapists
            == row.new_therapists + row.continuing_therapists + row.returning_therapists
        )
        assert prev_active == row.continuing_therapists + row.lapsed_therapists


def test_breakdown_effects_sum_to_cac_change(spark, data):
    rows = channel_reports.cac_change_breakdown(spark, data).collect()
    assert rows
    for row in rows:
        total_effect = row.price_effect + row.insurance_effect + row.retention_effect
        assert math.isclose(
            total_effect,
            row.mission_cac - row.previous_mission_cac,
            rel_tol=1e-9,
            abs_tol=1e-6,
        )
