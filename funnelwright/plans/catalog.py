"""Jobs that run against a warehouse built by an earlier Spark session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from funnelwright.declarations import SOURCES
from funnelwright.functions.columns import cast_money, coalesce_zero
from funnelwright.operators import funnel
from funnelwright.operators.joins import union_all
from funnelwright.plans.marts import MARTS
from funnelwright.plans.staging import republish_views
from funnelwright.storage.warehouse import Layer, Warehouse

_METRIC_COLUMNS = ("signups", "spend_usd", "sessions", "requests")


def register_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Register a warehouse's staging views and marts in the session catalog without reading or writing rows.

    Spark's default catalog is not persistent, so each new application must call this before querying by name.
    """
    warehouse = Warehouse(spark, location)
    if not warehouse.files.exists(warehouse.root):
        raise FileNotFoundError(f"There is no warehouse at {location}")
    republish_views(warehouse)
    for mart in MARTS:
        if (table := warehouse.table(Layer.MARTS, mart.name)).exists():
            warehouse.publish_view(Layer.MARTS, mart.name, table.location())
    return warehouse


def compare_marts_to_staging(warehouse: Warehouse) -> DataFrame:
    """Compare mart totals with current staging totals for each channel in staging, reading through the catalog."""

    def read_table(layer: Layer, name: str) -> DataFrame:
        return warehouse.spark.table(warehouse.catalog_name(layer, name))

    signups, sessions, contacts, spend = (
        read_table(Layer.STAGING, source.staged_name) for source in SOURCES
    )
    costs, conversion, growth = (read_table(Layer.MARTS, mart.name) for mart in MARTS)
    joined = funnel.preaggregate_sessions(sessions, "channel").join(
        funnel.count_requests(contacts), "session_id"
    )
    staging_metrics = [
        signups.selectExpr("referral_source AS channel", "1 AS live_signups"),
        sessions.selectExpr("channel", "1 AS live_sessions"),
        spend.selectExpr("channel", "spend_usd AS live_spend_usd"),
        joined.selectExpr("channel", "session_rows * requests AS live_requests"),
    ]
    mart_metrics = [
        growth.selectExpr("channel", "cohort_size AS mart_signups"),
        costs.selectExpr("channel", "total_spend_usd AS mart_spend_usd"),
        conversion.selectExpr(
            "channel",
            "total_sessions AS mart_sessions",
            "contact_requests AS mart_requests",
        ),
    ]
    columns = [
        f"{prefix}_{metric}"
        for metric in _METRIC_COLUMNS
        for prefix in ("mart", "live")
    ]
    return (
        union_all(
            [union_all(staging_metrics).withColumn("is_live", lit(True)), *mart_metrics]
        )
        .groupBy("channel")
        .agg(
            bool_or("is_live").alias("is_live"),
            *[coalesce_zero(F.sum(name)).alias(name) for name in columns],
        )
        .filter("is_live")
        .select(
            "channel",
            *[
                cast_money(name).alias(name) if name.endswith("_usd") else name
                for name in columns
            ],
        )
    )


def warehouse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen the warehouse in a folder, and set each channel's published figures beside its current ones."""
    return compare_marts_to_staging(register_warehouse(spark, data_dir))
