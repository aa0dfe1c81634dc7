"""Tests that validate sketch estimates and stratified sampling against exact results."""

import math
from collections import Counter

import pytest

from funnelwright.declarations import CONTACTS, SESSIONS, SIGNUPS
from funnelwright.definitions import wrap_with_typed_sources
from funnelwright.functions.periods import quarter_of
from funnelwright.operators import sampling, sketches
from funnelwright.plans import extracts, funnel_reports
from funnelwright.sources.dataset import Dataset
from funnelwright.storage.warehouse import Layer, Warehouse
from tests.comparison import assert_same_rows, query, query_rows


@pytest.fixture(params=["typical_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_reach_is_within_five_percent_for_any_period(spark, data, target):
    exact = query_rows(
        data,
        """SELECT channel, grain, if(grain = 'all', NULL, date_trunc(grain, session_date)::DATE),
                count(*), count(DISTINCT therapist_id)
            FROM sessions, (SELECT unnest(['week', 'month', 'quarter', 'all']) AS grain)
            WHERE therapist_id IS NOT NULL AND channel IS NOT NULL AND session_date IS NOT NULL
            GROUP BY ALL""",
    )
    estimated = {
        row[:3]: row[3:]
        for row in funnel_reports.approx_therapist_reach(spark, data, target).collect()
    }
    daily_df = Warehouse(spark, target).read(Layer.MARTS, "daily_reach")
    for channel, quarter, *counts in sketches.estimate_reach(
        daily_df, "channel", quarter_of("session_date")
    ).collect():
        estimated[channel, "quarter", quarter] = tuple(counts)
    assert estimated == {
        row[:3]: (row[3], pytest.approx(row[4], rel=0.05)) for row in exact
    }


def test_quantile_rank_error_is_within_half_a_percent(spark, data):
    exact = query_rows(
        data,
        """SELECT channel, session_month, list(views ORDER BY views)
            FROM (
                SELECT channel, date_trunc('month', session_date)::DATE AS session_month, sum(page_views) AS views
                FROM sessions
                WHERE therapist_id IS NOT NULL AND session_date IS NOT NULL AND page_views IS NOT NULL
                GROUP BY channel, session_month, therapist_id
            )
            GROUP BY ALL""",
    )
    estimated = {
        row[:2]: row[2:]
        for row in funnel_reports.approx_engagement_quantiles(spark, data).collect()
    }
    assert len(estimated) == len(exact)
    for channel, month, totals in exact:
        therapist_count, *quantiles = estimated[channel, month]
        assert therapist_count == len(totals)
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            rank_errors = [
                abs(rank - q * len(totals))
                for rank, views in enumerate(totals, 1)
                if views == value
            ]
            assert min(rank_errors) <= 0.005 * len(totals) + 1


def assert_heavy_hitters(actual, exact_counts):
    channel_totals = Counter()
    for (channel, _), sessions in exact_counts.items():
        channel_totals[channel] += sessions
    heavy_hitters = {
        key
        for key, sessions in exact_counts.items()
        if sessions >= 0.005 * channel_totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in actual}
    for channel, therapist_id, estimate, channel_sessions in actual:
        assert channel_sessions == channel_totals[channel]
        assert exact_counts[channel, therapist_id] >= 0.004 * channel_sessions
        assert (
            abs(estimate - exact_counts[channel, therapist_id])
            <= 0.001 * channel_sessions
        )


def test_finds_heavy_hitters(spark, data):
    count_sql = "SELECT channel, therapist_id, count(*) FROM sessions JOIN accepted USING (channel) GROUP BY ALL"
    exact_counts = {
        row[:2]: row[2] for row in query_rows(data, count_sql) if row[1] is not None
    }
    assert_heavy_hitters(
        funnel_reports.approx_hot_therapists(spark, data).collect(), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = "CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 256 = 1 THEN 'just out' ELSE string(id) END"
    sessions_df = spark.range(256_000, numPartitions=4).selectExpr(
        "'social' AS channel", f"{id_expr} AS therapist_id"
    )
    exact_counts = Counter(map(tuple, sessions_df.toPandas().itertuples(index=False)))
    assert_heavy_hitters(
        sketches.find_heavy_hitters(sessions_df).collect(), exact_counts
    )


def test_samples_ten_percent_of_therapists_per_channel_with_all_related_rows(
    spark, awkward_data, target
):
    sampled_rows = extracts.therapist_sample_extract(
        spark, awkward_data, target
    ).collect()
    channel_sizes = dict(
        query_rows(
            awkward_data, "SELECT channel, count(*) FROM therapists GROUP BY ALL"
        )
    )
    sample_sizes = {
        channel: math.ceil(size / 10) for channel, size in channel_sizes.items()
    }
    assert Counter(row.channel for row in sampled_rows) == sample_sizes
    assert all(
        row.weight == channel_sizes[row.channel] / sample_sizes[row.channel]
        for row in sampled_rows
    )

    sample = Dataset(spark, f"{target}/sample")
    ids = [row.therapist_id for row in sampled_rows]
    for source, count_column in (
        (SIGNUPS, None),
        (SESSIONS, "session_rows"),
        (CONTACTS, "contact_rows"),
    ):
        expected = query(
            awkward_data,
            wrap_with_typed_sources(f"FROM {source.name} WHERE therapist_id IN {ids}"),
        )
        assert_same_rows(sample.raw(source), expected)
        if count_column:
            reported_counts = Counter(
                {row.therapist_id: row[count_column] for row in sampled_rows}
            )
            assert reported_counts == Counter(expected["therapist_id"].to_pylist())


def test_sampling_is_uniform_and_independent_of_row_order(spark):
    therapists = spark.range(50_000).selectExpr(
        "format_string('t%05d', id) AS therapist_id", "'organic' AS channel"
    )
    sampled_ids, repartitioned_ids, other_seed_ids = (
        {
            row.therapist_id
            for row in sampling.sample_therapists_by_channel(df, seed=seed).collect()
        }
        for df, seed in (
            (therapists, 0),
            (therapists.repartition(3), 0),
            (therapists, 1),
        )
    )
    assert len(sampled_ids) == 5000 and sampled_ids == repartitioned_ids
    assert len(sampled_ids & other_seed_ids) == pytest.approx(500, abs=100)
    assert (
        list(Counter(therapist_id[1] for therapist_id in sampled_ids).values())
        == [pytest.approx(1000, abs=120)] * 5
    )
