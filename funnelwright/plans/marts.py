"""Full-refresh jobs for the three marts, plus two related queries whose results are not persisted."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, lit

from funnelwright.declarations import SOURCES
from funnelwright.functions.columns import coalesce_zero
from funnelwright.operators import acquisition, cohorts, funnel
from funnelwright.operators.joins import union_all
from funnelwright.plans.staging import publish_staging_view
from funnelwright.session import run_concurrently
from funnelwright.sources import by_session
from funnelwright.sources.dataset import Dataset
from funnelwright.storage.warehouse import Layer, Warehouse


@dataclass(frozen=True)
class Mart:
    """A table computed from staged sources. The sum of ``control_column`` is its control total."""

    name: str
    compute: Callable[[Dataset], DataFrame]
    key: tuple[str, ...]
    control_column: str

    def build(self, data: Dataset, warehouse: Warehouse) -> DataFrame:
        """Overwrite the mart and return the stored rows sorted by key."""
        mart_df = warehouse.publish_mart(self.name, self.compute(data))
        return mart_df.orderBy(*[asc_nulls_last(column) for column in self.key])


CAC_MART = Mart(
    name="mart_cac_by_channel",
    compute=lambda data: acquisition.weekly_cac(data.signups, data.spend),
    key=("channel", "signup_week"),
    control_column="insurance_accepting_signups",
)
FUNNEL_MART = Mart(
    name="mart_funnel_conversion",
    compute=lambda data: funnel.weekly_conversion(data.traffic),
    key=("channel", "session_week"),
    control_column="contact_requests",
)
GROWTH_MART = Mart(
    name="mart_therapist_growth",
    compute=lambda data: cohorts.monthly_cohorts(data.signups),
    key=("cohort_month", "channel"),
    control_column="retained_6m",
)
MARTS = (CAC_MART, FUNNEL_MART, GROWTH_MART)


def build_models(data: Dataset, warehouse: Warehouse) -> None:
    """Publish the staging views, then build the marts concurrently, as they are independent of each other."""
    run_concurrently(
        data.spark,
        *[partial(publish_staging_view, data, warehouse, source) for source in SOURCES]
    )
    run_concurrently(
        data.spark, *[partial(mart.build, data, warehouse) for mart in MARTS]
    )


def build_report(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of every view and mart, queried through the catalog."""

    def get_model_stats(
        layer: Layer, name: str, materialization: str, control_total: Column
    ) -> DataFrame:
        return warehouse.spark.table(warehouse.catalog_name(layer, name)).select(
            lit(name).alias("model"),
            lit(layer.value).alias("layer"),
            lit(materialization).alias("materialization"),
            count("*").alias("row_count"),
            control_total.alias("control_total"),
        )

    view_tasks = [
        partial(get_model_stats, Layer.STAGING, source.staged_name, "view", count("*"))
        for source in SOURCES
    ]
    mart_tasks = [
        partial(
            get_model_stats,
            Layer.MARTS,
            mart.name,
            "table",
            coalesce_zero(F.sum(mart.control_column)),
        )
        for mart in MARTS
    ]
    return union_all(run_concurrently(warehouse.spark, *view_tasks, *mart_tasks))


def cac_by_channel(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the weekly CAC mart: spend per signup, per insurance-accepting signup and per retained signup."""
    return CAC_MART.build(Dataset(spark, data_dir), Warehouse(spark, target))


def funnel_conversion(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the weekly funnel mart: sessions, requests, bookings and conversion rates."""
    return FUNNEL_MART.build(Dataset(spark, data_dir), Warehouse(spark, target))


def therapist_growth(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the monthly cohort mart: size, insurance mix and six-month retention per channel."""
    return GROWTH_MART.build(Dataset(spark, data_dir), Warehouse(spark, target))


def build_all_models(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish all four staging views, rebuild all three marts and return the build report."""
    warehouse = Warehouse(spark, target)
    build_models(Dataset(spark, data_dir), warehouse)
    return build_report(warehouse)


def funnel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sessions to their contact requests."""
    return union_all(
        funnel.funnel_events(*part) for part in Dataset(spark, data_dir).traffic
    )


def bucketed_funnel_conversion(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a copy of the sources bucketed by session ID and compute the weekly funnel from it.

    The copy is rewritten only when the source files change. With ``<target>/by_session`` as their data directory,
    ``funnel_events``, ``funnel_conversion`` and ``build_all_models`` shuffle only the rows with hot keys. If there
    are no hot keys, other jobs can also join on session ID without a shuffle.
    """
    data = Dataset(spark, data_dir)
    bucketed_dir = Warehouse(spark, target).path(Layer.BY_SESSION)
    by_session.write_bucketed_copy(
        data.raw_sources(),
        by_session.compute_listing_digest(spark, map(data.location, SOURCES)),
        bucketed_dir,
    )
    return funnel.weekly_conversion(Dataset(spark, bucketed_dir).traffic)


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by cost per retained, insurance-accepting therapist."""
    data = Dataset(spark, data_dir)
    return acquisition.channel_summary(data.signups, data.spend)
