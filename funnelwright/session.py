"""SparkSession creation and helpers for configuring and running Spark jobs."""

import math
import re
import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from funnelwright.storage.files import input_bytes

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
# Rows of short strings expand to roughly 30x their Parquet size when sorted or hashed.
PARQUET_BYTES_PER_TASK = 4 * 2**20
TEXT_BYTES_PER_TASK = 32 * 2**20
# Above this task count, increase the task size instead, unless the session configures more partitions.
MANY_TASKS = 10_000


def get_session() -> SparkSession:
    """Get or create the SparkSession. Resources and master are configured through ``spark-submit``."""
    return (
        SparkSession.builder.appName("funnelwright")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def state_partitions(spark: SparkSession) -> int:
    """Return the partition count for stored state: the shuffle partition count if set, otherwise one per core."""
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, str(spark.sparkContext.defaultParallelism))
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started in the block retain the overrides."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def task_size_conf(spark: SparkSession, task_bytes: int) -> dict[str, str]:
    """Return settings that target ``task_bytes`` of file or shuffle input per task, preserving any lower values."""
    limits = {
        SPLIT_BYTES: task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // 4,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
    }
    return {
        name: str(min(limit, _get_conf_bytes(spark, name)))
        for name, limit in limits.items()
    }


@contextmanager
def sized_for(*tables: DataFrame) -> Iterator[None]:
    """Temporarily scale the task count to the given Parquet tables, so task size stays stable as input grows.

    Shuffles and bucketed tables created in the block use at least the session's configured partition count.
    A row group is still read by a single task. DataFrames evaluated after the block exits are unaffected.
    """
    spark = tables[0].sparkSession
    total_bytes = sum(map(input_bytes, tables))
    min_partitions = state_partitions(spark)
    max_partitions = max(min_partitions, MANY_TASKS)
    settings = task_size_conf(
        spark, max(PARQUET_BYTES_PER_TASK, total_bytes // max_partitions)
    )
    num_splits = math.ceil(total_bytes / int(settings[SPLIT_BYTES]))
    with temporary_settings(
        spark,
        settings
        | {
            SHUFFLE_PARTITIONS: str(
                min(max(min_partitions, num_splits), max_partitions)
            )
        },
    ):
        yield


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Returns the results in input order. If an action fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
