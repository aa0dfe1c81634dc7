"""Check the statistical models against brute-force results, optimality conditions and holdout data.

All rows built in these tests are synthetic.
"""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from funnelwright.declarations import (
    ACCEPTED_CHANNELS,
    CONTACTS,
    SESSIONS,
    SIGNUPS,
    SPEND,
)
from funnelwright.models import (
    classifier,
    forecast,
    media_mix,
    retention_effects,
    segments,
    shrinkage,
)
from funnelwright.plans import modelling
from funnelwright.sources.dataset import Dataset
from funnelwright.storage.warehouse import Warehouse
from tests.comparison import assert_same_rows, query_rows
from tests.made_up import staged


@pytest.fixture(params=["typical_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def log_loss(predictions):
    return np.mean(
        [
            -math.log(probability if label else 1 - probability)
            for label, probability in predictions
        ]
    )


def baseline_loss(train, test):
    """Return the test log loss of predicting each channel's smoothed training rate. Rows are (channel, label)."""
    totals = Counter(channel for channel, _ in train)
    positives = Counter(channel for channel, label in train if label)
    return log_loss(
        (label, (positives[channel] + 1) / (totals[channel] + 2))
        for channel, label in test
    )


def test_retention_model_beats_baseline_on_holdout_and_can_be_reloaded(
    spark, typical_data, target
):
    scores_df = modelling.retention_model(spark, typical_data, target)
    rows = scores_df.collect()
    labels = dict(
        query_rows(typical_data, "SELECT therapist_id, active_6m FROM therapists")
    )
    train, test = (
        [row for row in rows if row.data_split == split] for split in ("train", "test")
    )
    loss = log_loss(
        (labels[row.therapist_id], row.retention_probability) for row in test
    )
    baseline = baseline_loss(
        *[
            [(row.channel, labels[row.therapist_id]) for row in split]
            for split in (train, test)
        ]
    )
    assert loss < baseline - 0.01

    saved_model = modelling.SavedModel(Warehouse(spark, target), "retention")
    assert saved_model.report.read().first()[:3] == (
        len(test),
        pytest.approx(loss),
        pytest.approx(baseline),
    )
    assert_same_rows(
        modelling.score_retention(spark, typical_data, target),
        scores_df.drop("data_split"),
    )


def test_retention_model_scores_all_dated_signups_without_data_leakage(spark, tables):
    def train_and_score(test_label, extra_session_dates):
        signups = [
            {
                "therapist_id": "stayed",
                "signup_date": "2024-12-31",
                "active_6m": "true",
                "state": "NY",
            },
            {"therapist_id": "left", "signup_date": "2024-01-01", "active_6m": "false"},
            {
                "therapist_id": "tested",
                "signup_date": "2025-01-01",
                "active_6m": test_label,
                "state": "NY",
            },
            {
                "therapist_id": "pending",
                "signup_date": "2024-01-01",
                "referral_source": "never seen",
            },
            {"therapist_id": "undated", "active_6m": "true"},
        ]
        sessions = [
            {"therapist_id": "left", "session_date": day}
            for day in ("2024-01-30", *extra_session_dates)
        ]
        data = tables(therapist_signups=signups, directory_sessions=sessions)
        return sorted(modelling.retention_model(spark, data).collect())

    original_scores = train_and_score("true", [])
    assert [row.data_split for row in original_scores] == [
        "train",
        "score",
        "train",
        "test",
    ]
    assert train_and_score("false", ["2024-01-31", "2023-12-31"]) == original_scores


def test_classifier_is_not_overconfident_on_single_class_or_empty_training_data(spark):
    df = spark.range(3).selectExpr("'organic' AS channel", "true AS stayed")
    for train_df in (df, df.limit(0)):
        model = classifier.fit(train_df, "stayed", ["channel"])
        assert 0.5 <= classifier.predict(model, df, "chance").first().chance < 0.9


def test_projected_cac_estimates_pending_retention_near_observed_rate(
    spark, typical_data
):
    cohorts = modelling.projected_mission_cac(spark, typical_data).collect()
    assert {row[:5] for row in cohorts} == set(
        query_rows(
            typical_data,
            """SELECT *,
                    (SELECT sum(spend_usd) FROM spend WHERE channel = c.channel AND date_trunc('month', spend_date) = m)
                FROM (
                    SELECT channel, date_trunc('month', signup_date)::DATE AS m,
                        count(*) FILTER (insurance_accepted AND active_6m),
                        count(*) FILTER (insurance_accepted AND active_6m IS NULL)
                    FROM therapists JOIN accepted USING (channel) WHERE m IS NOT NULL GROUP BY ALL
                ) AS c""",
        )
    )
    [(known_rate,)] = query_rows(
        typical_data,
        "SELECT avg(active_6m::INT) FROM therapists WHERE insurance_accepted",
    )
    expected_pending_retained = sum(
        row.expected_retained - row.known_retained for row in cohorts
    )
    assert expected_pending_retained / sum(
        row.pending for row in cohorts
    ) == pytest.approx(known_rate, abs=0.05)
    for row in cohorts:
        if row.total_spend_usd is None or row.expected_retained == 0:
            assert row.projected_cac is None
        else:
            assert row.projected_cac == pytest.approx(
                float(row.total_spend_usd) / row.expected_retained
            )


def test_contact_propensity_model_beats_baseline_on_holdout(
    spark, typical_data, tables, target
):
    scores = modelling.contact_propensity_model(spark, typical_data, target).collect()
    sessions = query_rows(
        typical_data,
        """SELECT session_id, session_date >= '2025-07-01', channel,
                EXISTS (FROM contacts WHERE session_id = s.session_id)
            FROM current_sessions AS s WHERE session_date IS NOT NULL""",
    )
    assert sorted(row[:2] for row in scores) == sorted(
        (row[0], row[3]) for row in sessions if row[1]
    )
    loss = log_loss(row[1:] for row in scores)
    baseline = baseline_loss(
        *[
            [row[2:] for row in sessions if row[1] == is_test]
            for is_test in (False, True)
        ]
    )
    assert loss < baseline - 0.005
    report = (
        modelling.SavedModel(Warehouse(spark, target), "contact_propensity")
        .report.read()
        .first()
    )
    assert (report.log_loss, report.baseline_log_loss) == pytest.approx(
        (loss, baseline)
    )

    new_rows = [
        {"session_id": views, "session_date": "2026-03-02", "page_views": views}
        for views in ("1", "?", "9")
    ]
    new_scores_df = modelling.score_sessions(
        spark, tables(directory_sessions=new_rows), target
    )
    assert [
        row.session_id for row in new_scores_df.orderBy("contact_probability").collect()
    ] == ["1", "?", "9"]


def test_odds_ratios_minimise_regularised_loss(spark, data):
    fitted = retention_effects.odds_ratios(
        Dataset(spark, data).therapists, min_state_size=15
    ).collect()
    therapists = query_rows(
        data,
        """SELECT active_6m, [
                if(insurance_accepted, 'insurance_accepted', NULL),
                'channel=' || nullif(channel, 'paid_search'),
                if(count(*) OVER (PARTITION BY state) >= 15, 'state=' || state, NULL)
            ]
            FROM therapists JOIN accepted USING (channel) WHERE active_6m IS NOT NULL""",
    )
    assert dict(row[:2] for row in fitted) == Counter(
        name for _, features in therapists for name in features if name
    )
    design_matrix = np.array(
        [[row.feature in features for row in fitted] for _, features in therapists],
        float,
    )
    labels = np.array([row[0] for row in therapists])
    coefficients = np.log([row.odds_ratio for row in fitted])
    intercept = 0.0
    for _ in range(500):
        errors = 1 / (1 + np.exp(-intercept - design_matrix @ coefficients)) - labels
        intercept -= 4 * errors.mean()
    assert design_matrix.T @ errors + coefficients == pytest.approx(0, abs=1e-8)


def test_odds_ratios_are_empty_for_single_class_input(spark, tables):
    data = tables(
        therapist_signups=[
            {"therapist_id": "t1", "referral_source": "social", "active_6m": "true"}
        ]
    )
    assert modelling.retention_odds_ratios(spark, data).collect() == []


def test_shrinkage_uses_maximum_likelihood_prior_strength(spark, data):
    listings = modelling.contact_rate_shrinkage(spark, data).collect()
    counts_sql = """SELECT therapist_id, count(*), count(*) FILTER (session_id IN (SELECT session_id FROM contacts))
        FROM sessions WHERE therapist_id IS NOT NULL GROUP BY ALL"""
    assert sorted(row[:3] for row in listings) == sorted(query_rows(data, counts_sql))
    mean = sum(row.contacted_sessions for row in listings) / sum(
        row.sessions for row in listings
    )

    def log_likelihood(strength):
        def log_pochhammer(start, num_terms):
            return math.lgamma(start + num_terms) - math.lgamma(start)

        return math.fsum(
            log_pochhammer(strength * mean, k)
            + log_pochhammer(strength * (1 - mean), n - k)
            - log_pochhammer(strength, n)
            for _, n, k, *_ in listings
        )

    [strength] = {row.prior_strength for row in listings}
    candidates = np.clip(
        [*np.geomspace(1, 1000, 30), strength * 0.9999, strength * 1.0001], 1, 1000
    )
    assert log_likelihood(strength) >= max(map(log_likelihood, candidates))
    for _, n, k, _, smoothed_rate in listings:
        assert smoothed_rate == pytest.approx((k + strength * mean) / (n + strength))


def test_shrinkage_uses_max_prior_strength_for_indistinguishable_listings(spark):
    sessions_df = staged(
        spark, SESSIONS, [{"session_id": key, "therapist_id": key} for key in "ab"]
    )
    for contacts in ([], [{"session_id": "a"}]):
        rates_df = shrinkage.shrunk_contact_rates(
            sessions_df, staged(spark, CONTACTS, contacts)
        )
        assert {row.prior_strength for row in rates_df.collect()} == {1000.0}


def test_budget_reallocation_is_optimal_within_bounds(spark, data):
    allocation_pdf = modelling.budget_reallocation(spark, data).toPandas()
    assert set(allocation_pdf.iloc[:, :4].itertuples(index=False)) == set(
        query_rows(
            data,
            """SELECT q, channel, usd, won
                FROM (
                    SELECT date_trunc('quarter', spend_date)::DATE AS q, channel, sum(spend_usd) AS usd
                    FROM spend GROUP BY ALL
                )
                JOIN (
                    SELECT date_trunc('quarter', signup_date)::DATE AS q, channel, count(*) AS won
                    FROM signups WHERE active_6m AND insurance_accepted GROUP BY ALL
                ) USING (q, channel)
                WHERE usd > 0 AND channel IN (FROM accepted)""",
        )
    )
    for _, quarter in allocation_pdf.groupby("report_quarter"):
        actual = quarter.actual_spend_usd.to_numpy(float)
        recommended = quarter.recommended_spend_usd.to_numpy()
        spend_ratio = recommended / actual
        expected = quarter.retained_and_insurance.to_numpy() * np.sqrt(spend_ratio)
        assert recommended.sum() == pytest.approx(actual.sum(), rel=1e-12)
        assert spend_ratio.clip(0.5, 1.5) == pytest.approx(spend_ratio)
        assert quarter.expected_therapists.to_numpy() == pytest.approx(expected)
        efficiency = expected / recommended
        assert efficiency[spend_ratio < 1.5 - 1e-9].max() <= efficiency[
            spend_ratio > 0.5 + 1e-9
        ].min() * (1 + 1e-9)


def test_bootstrap_intervals_are_deterministic_and_match_row_resampling(
    spark, typical_data
):
    intervals, rerun = (
        sorted(modelling.cac_bootstrap_intervals(spark, typical_data).collect())
        for _ in range(2)
    )
    assert intervals == rerun
    assert {row.cac_low is None for row in intervals} == {True, False}
    for row in intervals:
        if row.retained_and_insurance < 20:
            assert (row.cac_low, row.cac_high) == (None, None)
            continue
        outcomes = np.arange(row.signups) < row.retained_and_insurance
        resampled_counts = (
            np.random.default_rng(0).choice(outcomes, (4000, row.signups)).sum(axis=1)
        )
        spend = row.cac_mission_adjusted * row.retained_and_insurance
        implied_counts = [spend / row.cac_high, spend / row.cac_low]
        assert implied_counts == pytest.approx(
            np.percentile(resampled_counts, [2.5, 97.5]), abs=1.5
        )


def test_forecast_matches_recent_mean_accuracy_without_data_leakage(
    spark, typical_data
):
    forecast_df = modelling.weekly_demand_forecast(spark, typical_data)
    weekly_sql = """SELECT sessions.channel, state, date_trunc('week', session_date)::DATE, count(*)
        FROM sessions JOIN accepted USING (channel) JOIN therapists USING (therapist_id)
        WHERE state IS NOT NULL AND session_date >= '2024-01-01' GROUP BY ALL"""
    sessions = Counter(
        {row[:3]: row[3] for row in query_rows(typical_data, weekly_sql)}
    )
    cutoff = date(2025, 9, 29)
    series = {(channel, state) for channel, state, week in sessions if week < cutoff}
    rows = forecast_df.collect()
    weeks = [cutoff + timedelta(weeks=n) for n in range(13)]
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, week) for key in series for week in weeks
    )
    assert all(
        row.actual_sessions == sessions[row[:3]] and row.forecast_sessions >= 0
        for row in rows
    )
    baseline = {
        key: np.mean([sessions[*key, cutoff - timedelta(weeks=n)] for n in range(1, 9)])
        for key in series
    }
    abs_error = sum(abs(row.forecast_sessions - row.actual_sessions) for row in rows)
    assert abs_error <= 1.05 * sum(
        abs(baseline[row[:2]] - row.actual_sessions) for row in rows
    )

    dataset = Dataset(spark, typical_data)
    past_only_df = forecast.forecast_demand(
        dataset.sessions.where(col("session_date") < cutoff), dataset.therapists
    )
    assert_same_rows(
        past_only_df.drop("actual_sessions"), forecast_df.drop("actual_sessions")
    )


def squared_distances_to_centroids(points, labels):
    return np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in np.unique(labels)
        ]
    )


def assert_good_clustering(segments_pdf):
    log_counts = np.log1p(segments_pdf[segments.FEATURES].to_numpy(float))
    points = (log_counts - log_counts.mean(axis=0)) / log_counts.std(axis=0)
    labels = segments_pdf["segment"].to_numpy()
    assert set(labels) == set(range(5))
    distances = squared_distances_to_centroids(points, labels)
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.95

    rng = np.random.default_rng(0)
    reference_costs = []
    for _ in range(20):
        reference_labels = (
            ((points[:, None] - rng.choice(points, 5)) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(40):
            reference_labels = squared_distances_to_centroids(
                points, reference_labels
            ).argmin(axis=0)
        reference_costs.append(
            squared_distances_to_centroids(points, reference_labels).min(axis=0).sum()
        )
    assert distances[labels, np.arange(len(labels))].sum() <= 1.05 * min(
        reference_costs
    )


def test_segments_have_expected_features_and_clustering_quality(spark, data):
    segments_pdf = modelling.therapist_segments(spark, data).toPandas()
    assert set(segments_pdf.drop(columns="segment").itertuples(index=False)) == set(
        query_rows(
            data,
            """SELECT therapist_id, channel, visits.*, requests.*
                FROM therapists AS t,
                    (
                        SELECT count(*), count(DISTINCT date_trunc('week', session_date))
                        FROM sessions WHERE therapist_id = t.therapist_id
                    ) AS visits,
                    (
                        SELECT count(*), count(*) FILTER (converted) FROM contacts WHERE therapist_id = t.therapist_id
                    ) AS requests""",
        )
    )
    assert_good_clustering(segments_pdf)


def test_clustering_quality_holds_for_high_cardinality_input(spark):
    rng = np.random.default_rng(0)
    sessions = rng.lognormal(rng.choice([4, 6, 8], 30_000), 0.8).astype(int)
    contacts = rng.binomial(sessions, rng.beta(2, 8, len(sessions)))
    active_weeks = np.minimum(sessions, rng.integers(1, 105, len(sessions)))
    features = np.column_stack(
        [sessions, active_weeks, contacts, rng.binomial(contacts, 0.4)]
    )
    assert len(np.unique(features, axis=0)) > 25_000
    assert_good_clustering(
        segments.segment_therapists(
            spark.createDataFrame(features, segments.FEATURES)
        ).toPandas()
    )


def test_assigns_one_segment_per_distinct_point_when_fewer_than_k(spark):
    df = spark.range(30).selectExpr(
        "id % 3 AS sessions", "1 AS active_weeks", "0 AS contacts", "0 AS bookings"
    )
    assert set(
        segments.segment_therapists(df).select("sessions", "segment").collect()
    ) == {(0, 0), (1, 1), (2, 2)}


def test_media_mix_recovers_simulated_effects(spark):
    rng = np.random.default_rng(0)
    mondays = [str(date(2024, 1, 1) + timedelta(weeks=n)) for n in range(105)]
    spend = {
        channel: rng.choice([0, 0, 500, 1000, 3000], 105)
        for channel in ("paid_search", "social", "organic")
    }

    def simulate_response(channel, carryover):
        adstock = np.convolve(
            spend[channel], (1 - carryover) * carryover ** np.arange(105)
        )[:105]
        return adstock / (adstock + spend[channel].mean())

    direct = 60 * simulate_response("paid_search", 0.4)
    spillover = 40 * simulate_response("social", 0.0)
    season = 5 * np.sin(2 * np.pi * np.arange(105) / 52)
    signup_counts = {
        "paid_search": 10 + season + direct,
        "organic": 30 + season + spillover,
        "social": np.full(105, 8),
    }
    signups = [
        {
            "referral_source": channel,
            "signup_date": monday,
            "insurance_accepted": (
                "false" if channel == "paid_search" and i % 2 else "true"
            ),
            "active_6m": "true" if week < 80 else None,
        }
        for channel, counts in signup_counts.items()
        for week, monday in enumerate(mondays)
        for i in range(round(counts[week]))
    ]
    spend_rows = [
        {"channel": channel, "spend_date": monday, "spend_usd": str(amount)}
        for channel, amounts in spend.items()
        for monday, amount in zip(mondays, amounts, strict=True)
    ]
    result = media_mix.attribute_signups(
        staged(spark, SIGNUPS, signups), staged(spark, SPEND, spend_rows)
    ).collect()
    estimates = {row.channel: row for row in result}
    assert estimates["paid_search"].caused_in_own_channel == pytest.approx(
        direct[:104].sum(), rel=0.1
    )
    assert estimates["paid_search"].caused_retained_and_insurance == pytest.approx(
        direct[:104].sum() / 2, rel=0.1
    )
    assert estimates["paid_search"].carryover == pytest.approx(0.4, abs=0.05)
    assert estimates["social"].caused_in_other_channels == pytest.approx(
        spillover[:104].sum(), rel=0.3
    )
    assert (
        estimates["organic"].caused_retained_and_insurance
        < 0.02 * estimates["organic"].credited_signups
    )
    assert estimates["partner"].caused_retained_and_insurance == 0
    assert (
        estimates["paid_search"].is_identified
        and not estimates["organic"].is_identified
    )


def seasonal_media_mix(spark, weekly_signups, planted_share=0.0, spend_noise=0.15):
    """Return estimates by channel and the true paid search lift when spend and signups share yearly seasonality."""
    rng = np.random.default_rng(1)
    season = 1 + 0.3 * np.sin(2 * np.pi * np.arange(104) * 7 / 365.25)
    spend = {
        channel: 1000 * season * (1 + rng.uniform(-1, 1, 104) * spend_noise)
        for channel in ACCEPTED_CHANNELS
    }
    true_lift = (
        2
        * planted_share
        * weekly_signups
        * spend["paid_search"]
        / (spend["paid_search"] + 1000)
    )
    weekly_data = [
        (
            channel,
            date(2024, 1, 1) + timedelta(weeks=week),
            float(amounts[week]),
            int(count),
        )
        for channel, amounts in spend.items()
        for week, count in enumerate(
            rng.poisson(
                weekly_signups * season + true_lift * (channel == "paid_search")
            )
        )
    ]
    weekly_data = spark.createDataFrame(
        weekly_data, "channel string, monday date, usd double, signups int"
    )
    signups_df = weekly_data.selectExpr(
        "channel AS referral_source",
        "monday AS signup_date",
        "true AS insurance_accepted",
        "explode(array_repeat(true, signups)) AS active_6m",
    )
    spend_df = weekly_data.selectExpr(
        "channel", "monday AS spend_date", "CAST(usd AS decimal(12, 2)) AS spend_usd"
    )
    return {
        row.channel: row
        for row in media_mix.attribute_signups(signups_df, spend_df).collect()
    }, true_lift.sum()


def test_media_mix_does_not_attribute_seasonality_to_spend(spark):
    rows = seasonal_media_mix(spark, 3000)[0].values()
    assert sum(row.caused_retained_and_insurance for row in rows) < 0.05 * sum(
        row.credited_signups for row in rows
    )
    assert not any(row.is_identified for row in rows)


def test_media_mix_has_no_false_positives_at_low_signup_volume(spark):
    for row in seasonal_media_mix(spark, 50)[0].values():
        assert (row.caused_low, row.is_identified, row.incremental_mission_cac) == (
            0,
            False,
            None,
        )


def test_media_mix_recovers_effect_of_seasonal_spend(spark):
    estimates, true_lift = seasonal_media_mix(
        spark, 3000, planted_share=0.5, spend_noise=0.8
    )
    paid_search = estimates.pop("paid_search")
    assert (
        paid_search.is_identified
        and paid_search.caused_low < true_lift < paid_search.caused_high
    )
    assert paid_search.caused_retained_and_insurance == pytest.approx(
        true_lift, rel=0.15
    )
    assert not any(row.is_identified for row in estimates.values())


@pytest.mark.parametrize(
    "job",
    [
        modelling.budget_reallocation,
        modelling.cac_bootstrap_intervals,
        modelling.contact_rate_shrinkage,
        modelling.retention_odds_ratios,
        modelling.therapist_segments,
        modelling.weekly_demand_forecast,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []
