"""Scratch space for intermediate results, in a directory shared by all cluster nodes."""

import tempfile
import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from funnelwright.storage.files import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    if configured_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None):
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="funnelwright-")
        sc.setCheckpointDir(temp_dir)
        FileSystem(spark, temp_dir).remove_at_exit(temp_dir)
    return sc.getCheckpointDir()


class ScratchDir:
    """A unique temporary directory, deleted at the end of its ``with`` block or at application exit."""

    def __init__(
        self, spark: SparkSession, prefix: str, parent: str | None = None
    ) -> None:
        self._spark = spark
        parent = parent or f"{_get_checkpoint_dir(spark)}/funnelwright"
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._files = FileSystem(spark, self.path)
        self._files.make_folder(self.path)
        self._files.remove_at_exit(self.path)

    def materialize(
        self, df: DataFrame, name: str = "rows", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a DataFrame to Parquet and read it back for reuse in multiple steps.

        Unlike with caching, the data survives executor loss, downstream steps read only the columns they need, and
        the planner gets accurate size statistics.
        """
        path = f"{self.path}/{name}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.remove(self.path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Call ``ScratchDir.materialize``, keeping the files until application exit so returned DataFrames stay valid."""
    return ScratchDir(df.sparkSession, prefix).materialize(df)
