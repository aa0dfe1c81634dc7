"""Read a directory of input tables using their declared schemas."""

from collections.abc import Collection
from functools import cached_property, partial
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from funnelwright.declarations import (
    CONTACTS,
    SESSIONS,
    SIGNUPS,
    SOURCES,
    SPEND,
    InputTable,
    Source,
)
from funnelwright.operators.funnel import Traffic
from funnelwright.operators.joins import union_all
from funnelwright.operators.staging import stage
from funnelwright.operators.versions import current_rows
from funnelwright.session import run_concurrently
from funnelwright.sources import by_session
from funnelwright.storage.files import FileSystem
from funnelwright.storage.tables import StoredTable


class MissingColumnsError(ValueError):
    """Raised when an input table is missing columns from its declared schema."""


class Dataset:
    """The input tables in a directory.

    A table is either ``<folder>/<name>.parquet`` (a file or directory) or a ``StoredTable`` at
    ``<folder>/<name>``, so a warehouse's ``raw`` and ``sample`` layers can be read as datasets. The same applies to
    its ``by_session`` layer, where the funnel join needs no shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str | PathLike) -> None:
        self.spark = spark
        self._files = FileSystem(spark, fspath(folder))
        self.folder = self._files.qualify(fspath(folder))
        self._bucketed_copy = by_session.find_latest_copy(self._files, self.folder)
        self._opened: dict[str, DataFrame] = {}

    def location(self, table: InputTable) -> str:
        parquet_path = f"{self._bucketed_copy or self.folder}/{table.name}.parquet"
        if self._files.exists(parquet_path):
            return parquet_path
        stored_table = StoredTable(self.spark, f"{self.folder}/{table.name}")
        if not stored_table.exists():
            raise FileNotFoundError(f"{self.folder} holds no table {table.name}")
        return stored_table.location()

    def raw(self, table: InputTable) -> DataFrame:
        """Return the table's declared columns with their raw values."""
        if table.name not in self._opened:
            self._opened[table.name] = self._open(table)
        return self._opened[table.name]

    def _open(self, table: InputTable) -> DataFrame:
        if self._bucketed_copy and table in by_session.BUCKETED_SOURCES:
            return union_all(
                by_session.read_bucketed_copy(self.spark, self._bucketed_copy, table)
            )
        # Passing the schema to the reader would silently fill missing columns with nulls.
        location = self.location(table)
        df = self.spark.read.parquet(location)
        missing_cols = [
            column for column in table.schema.names if column not in df.columns
        ]
        if missing_cols:
            raise MissingColumnsError(
                f"{table.name} at {location} lacks the columns {', '.join(missing_cols)}"
            )
        return df if df.schema == table.schema else df.to(table.schema)

    def raw_sources(
        self, sources: Collection[Source] = SOURCES
    ) -> dict[Source, DataFrame]:
        """Return the raw DataFrame for each source, listing their files concurrently."""
        dfs = run_concurrently(
            self.spark, *[partial(self.raw, source) for source in sources]
        )
        return dict(zip(sources, dfs, strict=True))

    def staged(self, source: Source, *extra_cols: str) -> DataFrame:
        """Return all rows of a source, cast to their staging types."""
        return stage(self.raw(source), source, *extra_cols)

    def current(self, source: Source) -> DataFrame:
        """Return the current record for each id in a source, cast to its staging types."""
        return stage(current_rows(self.raw(source), source), source)

    @cached_property
    def signups(self) -> DataFrame:
        return self.staged(SIGNUPS)

    @cached_property
    def sessions(self) -> DataFrame:
        return self.staged(SESSIONS)

    @cached_property
    def contacts(self) -> DataFrame:
        return self.staged(CONTACTS)

    @cached_property
    def spend(self) -> DataFrame:
        return self.staged(SPEND)

    @cached_property
    def traffic(self) -> list[Traffic]:
        """Sessions and their contact requests, in subsets that have disjoint session ids and are joined separately."""
        if not self._bucketed_copy:
            return [Traffic(self.sessions, self.contacts)]
        join_sides = [
            by_session.read_bucketed_copy(self.spark, self._bucketed_copy, source)
            for source in by_session.BUCKETED_SOURCES
        ]
        return [
            Traffic(
                stage(sessions_df, SESSIONS),
                stage(contacts_df, CONTACTS),
                may_have_hot_ids=index > 0,
            )
            for index, (sessions_df, contacts_df) in enumerate(
                zip(*join_sides, strict=True)
            )
        ]

    @cached_property
    def therapists(self) -> DataFrame:
        """The current signup record for each therapist, with ``referral_source`` renamed to ``channel``."""
        return self.current(SIGNUPS).withColumnRenamed("referral_source", "channel")
