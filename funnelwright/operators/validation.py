"""Validation of sessions and requests, flagging rows that would distort funnel metrics.

Both validators return every raw row with a rejection ``reason``, which is null for valid rows.
A row that fails several checks gets the reason of the first one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from funnelwright.declarations import CONTACTS, SESSIONS, Source
from funnelwright.functions.parsing import DATE
from funnelwright.operators.channels import is_accepted_channel
from funnelwright.operators.skew import HotKeys, lookup
from funnelwright.operators.versions import mark_current


def _base_rejection_reason(source: Source) -> Column:
    return (
        when(isnull(source.id_column), "missing_id")
        .when(~col("is_current"), "superseded")
        .when(DATE.parse(source.date_column).isNull(), "undated")
    )


def _join_parents(
    raw: DataFrame, source: Source, parents: DataFrame, join_key: str
) -> DataFrame:
    hot_ids, hot_join_keys = HotKeys.find_each((raw, source.id_column), (raw, join_key))
    return lookup(
        mark_current(raw, source, hot_ids),
        parents.withColumn("is_linked", lit(True)),
        hot_join_keys,
    )


def screen_sessions(raw_sessions: DataFrame, signups: DataFrame) -> DataFrame:
    """Check that each session is its id's latest row and has a date, an accepted channel and a known therapist."""
    reason = (
        _base_rejection_reason(SESSIONS)
        .when(isnull("channel") | ~is_accepted_channel(), "unaccepted_channel")
        .when(isnull("is_linked"), "unknown_therapist")
    )
    joined = _join_parents(
        raw_sessions,
        SESSIONS,
        signups.select("therapist_id").distinct(),
        "therapist_id",
    )
    return joined.select(*raw_sessions.columns, reason.alias("reason"))


def validate_contacts(raw_contacts: DataFrame, valid_sessions: DataFrame) -> DataFrame:
    """Check that each request is its id's latest row and has a date and a valid session, whose ``channel`` is added."""
    reason = _base_rejection_reason(CONTACTS).when(
        isnull("is_linked"), "no_valid_session"
    )
    joined = _join_parents(
        raw_contacts,
        CONTACTS,
        valid_sessions.select("session_id", "channel"),
        "session_id",
    )
    return joined.select(*raw_contacts.columns, "channel", reason.alias("reason"))
