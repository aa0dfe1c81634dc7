"""Bucketed Parquet directories, which Spark can join and aggregate on the bucket key without a shuffle.

Spark only reads and writes bucketed data through the catalog. Each call registers a temporary external table and
then drops it, so the files need no persistent metastore and can be read by any later session.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelwright.session import state_partitions
from funnelwright.storage.files import FileSystem

_BUCKETS_MARKER = "_BUCKETS_"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"funnelwright_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class Buckets:
    key: tuple[str, ...]
    count: int

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str, *key: str) -> "Buckets":
        """Return the bucket spec for all data under ``folder``. The first call permanently sets the bucket count."""
        fs = FileSystem(spark, folder)
        if markers := fs.glob(f"{folder}/{_BUCKETS_MARKER}*"):
            return cls(key, int(markers[0].rpartition(_BUCKETS_MARKER)[2]))
        fs.touch(f"{folder}/{_BUCKETS_MARKER}{state_partitions(spark)}")
        return cls(key, state_partitions(spark))

    def write(self, rows: DataFrame, path: str, **options: str) -> None:
        """Write one file per bucket to a new directory, sorted by key to enable data skipping for range filters."""
        writer = (
            rows.repartition(self.count, *self.key)
            .write.bucketBy(self.count, *self.key)
            .sortBy(*self.key)
        )
        with _temp_table_name(rows.sparkSession) as table_name:
            writer.saveAsTable(table_name, format="parquet", path=path, **options)

    def read(self, spark: SparkSession, schema: StructType, location: str) -> DataFrame:
        with _temp_table_name(spark) as table_name:
            escaped_location = location.replace("\\", r"\\").replace("'", r"\'")
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({', '.join(self.key)}) INTO {self.count} BUCKETS LOCATION '{escaped_location}'"
            )
            return spark.table(table_name)
