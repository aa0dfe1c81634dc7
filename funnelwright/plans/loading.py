"""CSV ingestion jobs. ``loaded_at`` is the load timestamp for new rows and defaults to the current time."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from funnelwright.declarations import CSV_LINES, SOURCES
from funnelwright.operators.acquisition import channel_summary
from funnelwright.operators.joins import union_all
from funnelwright.plans.marts import build_models
from funnelwright.plans.quality import run_source_tests
from funnelwright.plans.raw_layer import RawLayer
from funnelwright.session import (
    TEXT_BYTES_PER_TASK,
    run_concurrently,
    sized_for,
    task_size_conf,
    temporary_settings,
)
from funnelwright.sources import csv_exports
from funnelwright.sources.dataset import Dataset
from funnelwright.storage.files import FileSystem
from funnelwright.storage.scratch import ScratchDir
from funnelwright.storage.warehouse import Layer, Warehouse


def _replace_and_report(
    parse: Callable[[ScratchDir], DataFrame],
    warehouse: Warehouse,
    loaded_at: datetime | None,
) -> DataFrame:
    """Replace the raw layer's contents with the parsed files and return the load status of each data line."""
    with ScratchDir(warehouse.spark, "load") as scratch:
        parsed = csv_exports.materialize_parsed_lines(
            parse(scratch), ScratchDir(warehouse.spark, "parsed-lines")
        )
    RawLayer(warehouse).replace_files(parsed, loaded_at)
    return parsed.filter("status IS NOT NULL").select(
        "file_name", "line_no", "source_table", "status", "field_values"
    )


def load_source_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load the CSV exports stored in the ``csv_lines`` table into the raw layer, quarantining malformed lines."""
    parse = partial(
        csv_exports.parse_line_table, Dataset(spark, data_dir).raw(CSV_LINES)
    )
    return _replace_and_report(parse, Warehouse(spark, target), loaded_at)


def load_export_folder(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load a directory of CSV exports (``<source name>/<file>``) into the raw layer, quarantining malformed lines."""
    return _replace_and_report(
        partial(csv_exports.parse_folder, spark, data_dir),
        Warehouse(spark, target),
        loaded_at,
    )


def load_seed_folder(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load a flat directory of seed files (``<source name>.csv``), overwriting only the matching sources.

    Returns all rows in the raw layer after the load.
    """
    fs = FileSystem(spark, data_dir)
    raw_layer = RawLayer(Warehouse(spark, target))
    seed_sources = [
        source
        for source in SOURCES
        if fs.exists(csv_exports.seed_file(data_dir, source))
    ]
    if not seed_sources:
        raise FileNotFoundError(
            f"{data_dir} holds no file that is named after a source"
        )
    with temporary_settings(
        spark, task_size_conf(spark, TEXT_BYTES_PER_TASK)
    ), ScratchDir(spark, "load") as scratch:
        parsed = csv_exports.parse_seeds(spark, data_dir, seed_sources, scratch)
        raw_layer.replace_sources(
            csv_exports.materialize_parsed_lines(parsed, scratch),
            seed_sources,
            loaded_at,
        )
    return union_all(
        table.read().select(
            lit(source.name).alias("source_table"),
            array(*source.columns).alias("field_values"),
            "loaded_at",
        )
        for source, table in raw_layer.tables.items()
    )


def refresh_from_exports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Ingest a delivery of new, resent and corrected CSV exports, then refresh the three marts.

    Each file replaces the rows previously loaded under its name, unless its content is unchanged. Other files from
    earlier deliveries are retained. The job is idempotent, even after an interrupted run. Returns the manifest.
    """
    warehouse = Warehouse(spark, target)
    raw_layer = RawLayer(warehouse)
    with ScratchDir(spark, "load") as scratch:
        raw_layer.add_files(
            csv_exports.materialize_parsed_lines(
                csv_exports.parse_folder(spark, data_dir, scratch), scratch
            ),
            loaded_at,
        )
    build_models(Dataset(spark, warehouse.path(Layer.RAW)), warehouse)
    return raw_layer.manifest.read()


def files_to_channel_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Run the pipeline from CSV exports to the channel summary: load, stage, build the marts and run data tests.

    Test failures are recorded but do not drop any rows. Every step fully replaces its tables, so an interrupted
    job is safe to rerun.
    """
    warehouse = Warehouse(spark, target)
    with ScratchDir(spark, "load") as scratch:
        parsed = csv_exports.materialize_parsed_lines(
            csv_exports.parse_folder(spark, data_dir, scratch), scratch
        )
        RawLayer(warehouse).replace_files(parsed, loaded_at)
    data = Dataset(spark, warehouse.path(Layer.RAW))
    # The tests change the session's task size settings. Apply them up front so concurrent mart builds see no change.
    with sized_for(*data.raw_sources().values()):
        run_concurrently(
            spark,
            partial(build_models, data, warehouse),
            partial(run_source_tests, data, warehouse),
        )
    return channel_summary(data.signups, data.spend)
