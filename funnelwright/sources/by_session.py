"""A copy of the four sources with sessions and contact requests bucketed by session id.

Joining these two tables is the funnel's only large shuffle, and bucketing performs it once for all later analyses.
A hot key would skew a bucket, which is read by a single task, so its rows are stored separately and use the usual
salted join::

    <folder>/00000001/directory_sessions.parquet/ids=common/    bucketed
    <folder>/00000001/directory_sessions.parquet/ids=hot/       only if there are hot keys
"""

import hashlib
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelwright.declarations import CONTACTS, SESSIONS, Source
from funnelwright.operators.skew import HotKeys
from funnelwright.session import run_concurrently
from funnelwright.storage.buckets import Buckets
from funnelwright.storage.files import FileSystem

_BUCKET_KEY = "session_id"
BUCKETED_SOURCES = (SESSIONS, CONTACTS)
# Written last. Contains the digest of the source file listing.
_COMPLETION_MARKER = "_COPY_OF"


def find_latest_copy(fs: FileSystem, folder: str) -> str | None:
    """Return the path of the latest complete copy under ``folder``, or None if there is none."""
    markers = fs.glob(f"{folder}/[0-9]*/{_COMPLETION_MARKER}")
    return markers[-1].rpartition("/")[0] if markers else None


def compute_listing_digest(spark: SparkSession, locations: Iterable[str]) -> str:
    """Hash the names, sizes and modification times of the files at the given locations."""
    listing = []
    for location in locations:
        fs = FileSystem(spark, location)
        listing += [(path, sorted(fs.walk(path))) for path in fs.glob(location)]
    return hashlib.sha256(repr(listing).encode()).hexdigest()


def write_bucketed_copy(
    tables: Mapping[Source, DataFrame], digest: str, folder: str
) -> None:
    """Write a new copy of the raw sources under ``folder``, unless the latest copy has the same digest."""
    spark = tables[SESSIONS].sparkSession
    fs = FileSystem(spark, folder)
    if (latest_copy := find_latest_copy(fs, folder)) and fs.read_text(
        f"{latest_copy}/{_COMPLETION_MARKER}"
    ) == digest:
        return
    existing_versions = [
        int(path.rpartition("/")[2]) for path in fs.glob(f"{folder}/[0-9]*")
    ]
    copy_path = f"{folder}/{1 + max(existing_versions, default=0):08d}"
    buckets = Buckets.of_folder(spark, copy_path, _BUCKET_KEY)
    session_hot_keys, contact_hot_keys = HotKeys.find_each(
        *[(tables[source], _BUCKET_KEY) for source in BUCKETED_SOURCES]
    )
    hot_keys = HotKeys(
        _BUCKET_KEY, {**session_hot_keys.slices, **contact_hot_keys.slices}
    )
    writes = []
    for source, df in tables.items():
        path = f"{copy_path}/{source.name}.parquet"
        if source not in BUCKETED_SOURCES:
            writes.append(partial(df.write.parquet, path))
            continue
        writes.append(
            partial(
                buckets.write,
                df.filter(hot_keys.slice_count() == 1),
                f"{path}/ids=common",
            )
        )
        if hot_keys:
            writes.append(
                partial(
                    df.filter(hot_keys.slice_count() > 1).write.parquet,
                    f"{path}/ids=hot",
                )
            )
    run_concurrently(spark, *writes)
    fs.write_text(f"{copy_path}/{_COMPLETION_MARKER}", digest)


def read_bucketed_copy(
    spark: SparkSession, copy_path: str, source: Source
) -> list[DataFrame]:
    """Read raw sessions or contact requests from a copy: the bucketed rows, followed by any hot-key rows."""
    table_path = f"{copy_path}/{source.name}.parquet"
    dfs = [
        Buckets.of_folder(spark, copy_path, _BUCKET_KEY).read(
            spark, source.schema, f"{table_path}/ids=common"
        )
    ]
    if FileSystem(spark, copy_path).exists(f"{table_path}/ids=hot"):
        dfs.append(spark.read.parquet(f"{table_path}/ids=hot"))
    return dfs
