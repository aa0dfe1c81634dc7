"""The layered warehouse that jobs write their output to."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from funnelwright.storage.files import FileSystem
from funnelwright.storage.scratch import ScratchDir
from funnelwright.storage.tables import KeyedTable, StoredTable, open_table

NAMESPACE_KEY = "spark.funnelwright.namespace"


class Layer(StrEnum):
    RAW = "raw"
    BY_SESSION = "by_session"
    STAGING = "staging"
    MARTS = "marts"
    QUARANTINE = "quarantine"
    AUDIT = "audit"
    MODELS = "models"
    SAMPLE = "sample"
    STATE = "state"


class Warehouse:
    """Tables under ``<root>/<layer>/<name>``, with views in the databases ``<namespace>_<layer>``.

    The namespace is read from ``spark.funnelwright.namespace`` and defaults to ``main``. Without a root, the
    warehouse uses a new scratch directory and the namespace ``scratch``, which isolates trial runs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.namespace = spark.conf.get(NAMESPACE_KEY, "main") if root else "scratch"
        root = root or ScratchDir(spark, "warehouse").path
        self.files = FileSystem(spark, root)
        self.root = self.files.qualify(root)

    def path(self, layer: Layer, *names: str) -> str:
        return "/".join([self.root, layer, *names])

    def table(
        self, layer: Layer, name: str, bucket_by: Sequence[str] = ()
    ) -> StoredTable:
        return StoredTable(self.spark, self.path(layer, name), bucket_by)

    def keyed_table(
        self, layer: Layer, name: str, key: Sequence[str], bucketed: bool = False
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(layer, name), key, bucketed)

    def read(self, layer: Layer, name: str) -> DataFrame:
        """Read the current rows of a table, regardless of its write mode."""
        return open_table(self.spark, self.path(layer, name)).read()

    def catalog_name(self, layer: Layer, name: str) -> str:
        return f"{self.namespace}_{layer}.{name}"

    def _new_catalog_name(self, layer: Layer, name: str) -> str:
        qualified_name = self.catalog_name(layer, name)
        location = self.path(layer).replace("'", r"\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {qualified_name.partition('.')[0]} LOCATION '{location}'"
        )
        return qualified_name

    def publish_view(
        self, layer: Layer, name: str, location: str, columns: Sequence[str] = ("*",)
    ) -> None:
        """Create or replace a view of ``columns`` (SQL expressions) over the Parquet files at ``location``."""
        view = self._new_catalog_name(layer, name)
        escaped_path = location.replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(columns)} FROM parquet.`{escaped_path}`"
        )

    def publish_mart(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a mart, point its catalog view at the new files and return the stored rows."""
        table = self.table(Layer.MARTS, name)
        stored_df = table.replace(df)
        self.publish_view(Layer.MARTS, name, table.location())
        return stored_df
