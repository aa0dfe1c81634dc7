"""Jobs that publish the typed staging views."""

from pyspark.sql import DataFrame, SparkSession

from funnelwright.declarations import (
    CONTACTS,
    SESSIONS,
    SIGNUPS,
    SOURCES,
    SPEND,
    Source,
)
from funnelwright.operators.staging import build_staging_exprs, find_unparseable_rows
from funnelwright.sources.dataset import Dataset
from funnelwright.storage.warehouse import Layer, Warehouse


def _source_pointer_path(warehouse: Warehouse, source: Source) -> str:
    """The file that names the folder behind a view; relative to the warehouse, if it lies within."""
    return warehouse.path(Layer.STAGING, source.staged_name, "_VIEW_OF")


def _publish_staging_view(data: Dataset, warehouse: Warehouse, source: Source) -> None:
    warehouse.publish_view(
        Layer.STAGING,
        source.staged_name,
        data.location(source),
        build_staging_exprs(source),
    )


def publish_staging_view(
    data: Dataset, warehouse: Warehouse, source: Source
) -> DataFrame:
    """Publish a source's view in the staging layer and return its rows."""
    staged = data.staged(source)
    warehouse.files.write_text(
        _source_pointer_path(warehouse, source),
        data.folder.replace(f"{warehouse.root}/", "./", 1),
    )
    _publish_staging_view(data, warehouse, source)
    return staged


def republish_views(warehouse: Warehouse, only_of: Layer | None = None) -> None:
    """Refresh the warehouse's views to use their current source files, whichever Spark session published them.

    If ``only_of`` is set, refresh only the views that read from that layer of this warehouse.
    """
    for source in SOURCES:
        if warehouse.files.exists(
            pointer_path := _source_pointer_path(warehouse, source)
        ):
            source_dir = warehouse.files.read_text(pointer_path)
            source_dir = (
                warehouse.root + source_dir[1:]
                if source_dir.startswith("./")
                else source_dir
            )
            if only_of is None or source_dir == warehouse.path(only_of):
                _publish_staging_view(
                    Dataset(warehouse.spark, source_dir), warehouse, source
                )


def stage_source(data: Dataset, warehouse: Warehouse, source: Source) -> DataFrame:
    """Publish a source's view and copy rows with unparseable values (null in the view) to a quarantine table."""
    quarantine = warehouse.table(Layer.QUARANTINE, f"unreadable_{source.name}")
    quarantine.replace(find_unparseable_rows(data.raw(source), source))
    return publish_staging_view(data, warehouse, source)


def stage_signups(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cast therapist signups to the staging schema and publish them as ``stg_signups``."""
    return stage_source(Dataset(spark, data_dir), Warehouse(spark, target), SIGNUPS)


def stage_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cast directory sessions to the staging schema and publish them as ``stg_sessions``."""
    return stage_source(Dataset(spark, data_dir), Warehouse(spark, target), SESSIONS)


def stage_contacts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cast contact requests to the staging schema and publish them as ``stg_contacts``."""
    return stage_source(Dataset(spark, data_dir), Warehouse(spark, target), CONTACTS)


def stage_spend(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cast marketing spend to the staging schema, exact to the cent, and publish it as ``stg_spend``."""
    return stage_source(Dataset(spark, data_dir), Warehouse(spark, target), SPEND)
