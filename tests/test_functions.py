"""Tests for parsing, rounding and calendar functions. The malformed input is synthetic."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import duckdb
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from funnelwright.functions.parsing import AMOUNT, COUNT, DATE, FLAG
from funnelwright.functions.periods import REPORTING_PERIOD, Period, quarter_of, week_of
from funnelwright.functions.ratios import ratio, whole_percent
from tests.made_up import (
    EXTREME_DATES,
    EDGE_CASE_AMOUNTS,
    EDGE_CASE_COUNTS,
    EDGE_CASE_DATES,
    EDGE_CASE_FLAGS,
)


def plain_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


def plain_count(text):
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def plain_amount(text):
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    with localcontext(prec=len(text) + 3):
        amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**10 else None


REFERENCE_PARSERS = {
    DATE: plain_date,
    FLAG: {"true": True, "false": False}.get,
    COUNT: plain_count,
    AMOUNT: plain_amount,
}


def assert_matches_reference_parsers(spark, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    for text, *values in df.select(
        "text", *[dtype.parse("text") for dtype in REFERENCE_PARSERS]
    ).collect():
        assert values == [
            None if text is None else parse(text)
            for parse in REFERENCE_PARSERS.values()
        ], repr(text)


def test_parses_edge_cases_strictly(spark):
    long_values = ["0" * 90 + "7", "1." + "9" * 90, "9" * 90]
    boundary_values = [
        "2024-02-29",
        "-2147483648",
        "9999999999.994",
        "-0.004",
        "true",
        "false",
        "2024-01-1T",
    ]
    edge_cases = (
        EDGE_CASE_DATES
        + EXTREME_DATES
        + EDGE_CASE_FLAGS
        + EDGE_CASE_COUNTS
        + EDGE_CASE_AMOUNTS
    )
    assert_matches_reference_parsers(spark, edge_cases + long_values + boundary_values)


NEARLY_VALID_STRATEGY = st.one_of(
    st.text("0123456789-.+eT \n٣", max_size=12),
    st.builds(
        "{:04}-{:02}-{:02}".format,
        st.integers(0, 10_000),
        st.integers(0, 13),
        st.integers(0, 32),
    ),
    st.builds("{}.{:03}".format, st.integers(-(10**10), 10**10), st.integers(0, 999)),
)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(NEARLY_VALID_STRATEGY, min_size=100, max_size=100))
def test_parses_generated_strings_strictly(spark, texts):
    assert_matches_reference_parsers(spark, texts)


def test_ratio_scales_double_and_rounds_half_away_from_zero(spark):
    input_sql = "SELECT (id - 1500) * 0.01 AS amount, id % 97 AS count FROM range(30000) AS numbers(id) ORDER BY id"
    expected = duckdb.sql(
        f"SELECT round(amount::DOUBLE / nullif(count, 0), 2) FROM ({input_sql})"
    ).fetchall()
    assert (
        spark.sql(input_sql).select(ratio("amount", "count", 2)).collect() == expected
    )


def test_ratios_handle_ties_nulls_and_division_by_zero(spark):
    ratios = [
        ratio("12.76", "88", 2),
        ratio("-5", "2", 0),
        ratio("1", "0"),
        ratio("NULL", "2"),
    ]
    assert spark.range(1).select(*ratios, whole_percent("1", "8")).first() == (
        0.14,
        -3.0,
        None,
        None,
        13,
    )


def test_weeks_start_on_monday_across_year_boundary(spark):
    sunday = lit(date(2024, 12, 29))
    new_year = lit(date(2025, 1, 1))
    periods = (
        spark.range(1)
        .select(week_of(sunday), week_of(new_year), quarter_of(sunday))
        .first()
    )
    assert periods == (date(2024, 12, 23), date(2024, 12, 30), date(2024, 10, 1))


def test_period_lists_days_mondays_and_months(spark):
    midweek = Period(date(2024, 1, 30), date(2024, 2, 2))
    date_arrays = [
        REPORTING_PERIOD.days(),
        REPORTING_PERIOD.mondays(),
        midweek.mondays(),
    ]
    days, mondays, midweek_mondays = spark.range(1).select(*date_arrays).first()
    assert (len(days), len(mondays), midweek_mondays) == (731, 105, [])
    assert {monday.weekday() for monday in mondays} == {0}
    assert midweek.month_starts() == [date(2024, 1, 1), date(2024, 2, 1)]
    assert midweek.whole_months() == Period(date(2024, 1, 1), date(2024, 2, 29))


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="cannot end"):
        Period(date(2024, 1, 2), date(2024, 1, 1))
