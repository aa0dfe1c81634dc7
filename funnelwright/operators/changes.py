"""Apply the change data capture (CDC) feed to signups.

A *state* is a therapist's record as of a point in time: either the typed signup columns or a tombstone
(``is_deleted``). The current signup row is the initial state and has a null ``changed_at``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from funnelwright.declarations import SIGNUPS
from funnelwright.functions.periods import month_of
from funnelwright.operators.joins import join_null_safe, union_all
from funnelwright.operators.staging import stage


def initial_states(current_signups: DataFrame) -> DataFrame:
    return current_signups.selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "CAST(NULL AS bigint) AS change_id",
        "false AS is_deleted",
    )


def changed_states(raw_changes: DataFrame) -> DataFrame:
    return stage(raw_changes, SIGNUPS, "changed_at", "change_id", "is_deleted")


def _event_order_struct() -> Column:
    """Build a state struct that sorts by event time. Nulls sort first, so the initial state precedes all changes."""
    return struct("changed_at", "change_id", "is_deleted", *SIGNUPS.value_columns)


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each therapist, regardless of input order or duplicates.

    Tombstones are retained so that a late-arriving older change cannot restore a deleted therapist.
    """
    latest = states.groupBy("therapist_id").agg(
        F.max(_event_order_struct()).alias("latest")
    )
    return latest.select("therapist_id", "latest.*")


def states_to_signups(states: DataFrame) -> DataFrame:
    """Convert the latest states to signup rows with their ``last_change_id``, dropping tombstones."""
    return states.filter("NOT is_deleted").select(
        *SIGNUPS.columns, col("change_id").alias("last_change_id")
    )


def restated_cohorts(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the cohorts whose size, insured count or retained count differs after applying the changes."""
    state = _event_order_struct()
    before_after_states = (
        union_all([snapshot, changes])
        .groupBy("therapist_id")
        .agg(
            F.max(when(isnull("change_id"), state)).alias("before"),
            F.max(state).alias("after"),
        )
        .unpivot([], ["before", "after"], "side", "signup")
        .select("side", "signup.*")
        .filter("NOT is_deleted")
    )
    measures = {
        "size": lit(True),
        "insured": col("insurance_accepted"),
        "retained": col("active_6m"),
    }
    counts = {
        f"{measure}_{side}": count_if(condition & (col("side") == side))
        for measure, condition in measures.items()
        for side in ("before", "after")
    }
    kind = (
        when(col("size_before") == 0, "added")
        .when(col("size_after") == 0, "removed")
        .otherwise("changed")
    )
    return (
        before_after_states.groupBy(
            month_of("signup_date").alias("cohort_month"),
            col("referral_source").alias("channel"),
        )
        .agg(*[count.alias(name) for name, count in counts.items()])
        .filter(
            " OR ".join(f"{measure}_before != {measure}_after" for measure in measures)
        )
        .select("cohort_month", "channel", kind.alias("change_kind"), *counts)
    )


def build_signup_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 signup history, with versions numbered from 1 and valid until the next change.

    Consecutive duplicate states are dropped, and a deletion closes a version without opening a new one.
    The feed may be heavily skewed towards one therapist, so state windows are partitioned by therapist
    and hour. Values that cross hour boundaries come from a separate window over hourly summaries.
    """
    partition_keys = ["therapist_id", "hour"]
    hour_window = Window.partitionBy(*partition_keys).orderBy("changed_at")
    signup = when(~col("is_deleted"), struct(*SIGNUPS.value_columns))
    states = (
        union_all([snapshot, changes])
        .groupBy("therapist_id", "changed_at")
        .agg(
            F.max(struct("change_id", signup.alias("signup")))["signup"].alias("signup")
        )
        .withColumn("hour", expr("24 * unix_date(date(changed_at)) + hour(changed_at)"))
        .withColumn(
            "alters",
            when(
                row_number().over(hour_window) > 1,
                ~col("signup").eqNullSafe(lag("signup").over(hour_window)),
            ),
        )
    )
    valid_to = coalesce(lead("changed_at").over(hour_window), "next_hour_altered_at")
    return (
        join_null_safe(states, _hour_boundaries(states), partition_keys)
        .filter(coalesce("alters", "first_state_alters"))
        .select(
            "therapist_id",
            (col("earlier_versions") + F.count("signup").over(hour_window))
            .cast("int")
            .alias("version_no"),
            "signup",
            col("changed_at").alias("valid_from"),
            valid_to.alias("valid_to"),
        )
        .filter(col("signup").isNotNull())
        .select("therapist_id", "version_no", "signup.*", "valid_from", "valid_to")
        .withColumn("is_current", isnull("valid_to"))
    )


def _hour_boundaries(states: DataFrame) -> DataFrame:
    """Compute boundary values per therapist and hour: whether the first state differs from the previous one,
    the number of earlier versions, and the timestamp of the first effective change in a later hour.

    In ``states``, ``signup`` is null for a deletion and ``alters`` is null for the first state of an hour.
    """
    timestamped_state = struct("changed_at", "signup")
    hourly_summaries = states.groupBy("therapist_id", "hour").agg(
        F.min(timestamped_state).alias("first"),
        F.max(timestamped_state).alias("last"),
        F.min(when(col("alters"), col("changed_at"))).alias("altered_later_at"),
        F.count(when(col("alters"), col("signup"))).alias("later_versions"),
    )
    asc_window = Window.partitionBy("therapist_id").orderBy("hour")
    desc_window = Window.partitionBy("therapist_id").orderBy(desc("hour"))
    first_state_changed = col("first_state_alters")
    version_count = col("later_versions") + (
        first_state_changed & col("first.signup").isNotNull()
    ).cast("int")
    first_change_at = when(first_state_changed, col("first.changed_at")).otherwise(
        col("altered_later_at")
    )
    return hourly_summaries.withColumn(
        "first_state_alters",
        ~col("first.signup").eqNullSafe(lag("last.signup").over(asc_window)),
    ).select(
        "therapist_id",
        "hour",
        "first_state_alters",
        (F.sum(version_count).over(asc_window) - version_count).alias(
            "earlier_versions"
        ),
        F.min(first_change_at)
        .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("next_hour_altered_at"),
    )
