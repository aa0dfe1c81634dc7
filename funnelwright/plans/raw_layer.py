"""The raw layer of a warehouse: the four source tables, their rejected lines and a manifest of the loaded files.

All loaders write through this layer, so they share the same load state. Each load is one numbered batch across all
of these tables and is committed by the manifest write, which happens last. If a load is interrupted, the next load
first rolls back its uncommitted writes.
"""

from collections.abc import Collection, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from funnelwright.declarations import SOURCES, Source
from funnelwright.operators.joins import union_all
from funnelwright.operators.skew import HotKeys, lookup
from funnelwright.plans.staging import republish_views
from funnelwright.session import run_concurrently
from funnelwright.sources import csv_exports
from funnelwright.sources.deliveries import require_loaded_at, load_time_literal
from funnelwright.storage.scratch import ScratchDir
from funnelwright.storage.tables import StoredTable
from funnelwright.storage.warehouse import Layer, Warehouse


class RawLayer:
    """Manages the raw tables. Each row records its source file, so a resent file can replace its earlier rows."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self.tables = {
            source: warehouse.table(Layer.RAW, source.name) for source in SOURCES
        }
        self.rejected = warehouse.table(Layer.QUARANTINE, "rejected_lines")
        self.manifest = warehouse.table(Layer.AUDIT, "file_manifest")

    def add_files(self, parsed: DataFrame, loaded_at: datetime | None) -> None:
        """Load new files, replace the rows of changed files and skip unchanged files.

        ``parsed`` holds materialized lines from ``csv_exports``. If ``loaded_at`` is None, the current UTC time is used.
        """
        self._load(
            parsed, loaded_at, must_be_delivered=lit(False), same_if=["checksum"]
        )

    def replace_files(self, parsed: DataFrame, loaded_at: datetime | None) -> None:
        """Like ``add_files``, but drop files missing from this delivery. Unchanged files keep their load timestamps."""
        self._empty_if_unlisted([*self.tables.values(), self.rejected])
        self._load(parsed, loaded_at, must_be_delivered=lit(True), same_if=["checksum"])

    def replace_sources(
        self, parsed: DataFrame, sources: Collection[Source], loaded_at: datetime | None
    ) -> None:
        """Overwrite only the given sources, updating the load timestamp even for unchanged rows."""
        self._empty_if_unlisted([self.tables[source] for source in sources])
        is_replaced_source = col("source_table").isin(
            [source.name for source in sources]
        )
        self._load(
            parsed,
            loaded_at,
            must_be_delivered=is_replaced_source,
            same_if=["checksum", "loaded_at"],
        )

    def add_rows(self, source_dfs: Mapping[Source, DataFrame]) -> None:
        """Append raw rows loaded and timestamped by another system, adding one manifest entry per source."""
        batch_id = self._begin()

        def append_source(source: Source) -> DataFrame:
            file_name = lit(f"{source.name}/rows of load {batch_id}").alias("file_name")
            incoming = source_dfs[source].select(
                *source.columns, require_loaded_at().alias("loaded_at"), file_name
            )
            self.tables[source].append(incoming, batch_id)
            batch_df = self.tables[source].read_batch(batch_id)
            return batch_df.select(
                file_name,
                lit(source.name).alias("source_table"),
                lit(True).alias("header_ok"),
                count("*").alias("loaded_lines"),
                lit(0).cast("long").alias("rejected_lines"),
                lit(None).cast("long").alias("checksum"),
                F.max("loaded_at").alias("loaded_at"),
            )

        entries = run_concurrently(
            self._warehouse.spark,
            *[partial(append_source, source) for source in source_dfs],
        )
        self.manifest.append(union_all(entries), batch_id)
        republish_views(self._warehouse, only_of=Layer.RAW)

    def _empty_if_unlisted(self, tables: Collection[StoredTable]) -> None:
        """Truncate the tables if no manifest exists, since rows that predate it cannot be deleted by file."""
        if not self.manifest.exists():
            for table in filter(StoredTable.exists, tables):
                table.replace(table.read().limit(0))

    def _begin(self) -> int:
        batch_id = self.manifest.last_batch() + 1
        for table in (*self.tables.values(), self.rejected):
            table.undo(batch_id)
        return batch_id

    def _load(
        self,
        parsed: DataFrame,
        loaded_at: datetime | None,
        must_be_delivered: Column,
        same_if: list[str],
    ) -> None:
        batch_id = self._begin()
        join_keys = ["file_name", *same_if]
        parsed = parsed.withColumn(
            "loaded_at",
            load_time_literal(loaded_at or datetime.now(UTC).replace(tzinfo=None)),
        )
        delivered = csv_exports.manifest(parsed)
        existing = self.manifest.read_before(batch_id)
        if existing is None:
            self._store(batch_id, parsed, delivered, withdrawn=None)
            return
        with ScratchDir(self._warehouse.spark, "load") as scratch:
            delivered = scratch.materialize(delivered, "delivered")
            files_to_load = delivered.join(existing, join_keys, "left_anti")
            resent = delivered.select("file_name", lit(True).alias("is_resent"))
            unmatched = existing.join(delivered, join_keys, "left_anti").join(
                resent, "file_name", "left"
            )
            withdrawn = scratch.materialize(
                unmatched.filter(col("is_resent") | must_be_delivered), "withdrawn"
            )
            lines_to_load = _filter_by_files(parsed, files_to_load, "left_semi")
            self._store(
                batch_id,
                lines_to_load,
                files_to_load,
                None if withdrawn.isEmpty() else withdrawn,
            )

    def _store(
        self,
        batch_id: int,
        parsed: DataFrame,
        files: DataFrame,
        withdrawn: DataFrame | None,
    ) -> None:
        """Write the parsed lines and manifest entries, rewriting only tables with rows from ``withdrawn`` files."""
        # Map each table to its new rows and a predicate matching the manifest's files that have rows in that table.
        writes = {
            table: (
                csv_exports.select_source_rows(parsed, source),
                f"source_table = '{source.name}' AND loaded_lines > 0",
            )
            for source, table in self.tables.items()
        }
        writes[self.rejected] = csv_exports.rejected_lines(parsed), "rejected_lines > 0"

        def write_table(table: StoredTable, df: DataFrame, file_predicate: str) -> None:
            if withdrawn is None or withdrawn.filter(file_predicate).isEmpty():
                table.append(df, batch_id)
            else:
                table.replace_once(
                    df.unionByName(
                        _filter_by_files(table.read(), withdrawn, "left_anti")
                    ),
                    batch_id,
                )

        run_concurrently(
            self._warehouse.spark,
            *[partial(write_table, table, *args) for table, args in writes.items()],
        )
        write_table(self.manifest, files.select(*csv_exports.MANIFEST_COLUMNS), "true")
        republish_views(self._warehouse, only_of=Layer.RAW)


def _filter_by_files(df: DataFrame, files: DataFrame, how: str) -> DataFrame:
    return lookup(df, files.select("file_name"), HotKeys.find(df, "file_name"), how)
