"""Parquet tables with atomic writes.

Overwriting a Parquet directory deletes the old files first, and appending is not idempotent. Each write
therefore goes to a new, numbered subdirectory, and is committed only once Spark has written its ``_SUCCESS``
marker::

    mart/00000001-full-batch1-5c1e.../       full snapshot as of batch 1
    mart/00000002-delta-batch2-90ab.../      rows inserted or replaced by batch 2
    mart/00000018-merged-batch17-77f0.../    the preceding deltas, compacted into one directory

An interrupted job leaves a directory without the marker, which readers ignore. Rewriting a committed batch
is a no-op. Data is never deleted. Each table assumes a single writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from funnelwright.operators.joins import join_null_safe
from funnelwright.storage.buckets import Buckets
from funnelwright.storage.files import FileSystem
from funnelwright.storage.scratch import ScratchDir

log = logging.getLogger(__name__)

FULL, MERGED, DELTA = "full", "merged", "delta"
_COMMIT_DIR_PATTERN = re.compile(
    rf".*/(?P<number>\d+)-(?P<kind>{FULL}|{MERGED}|{DELTA})-batch(?P<batch>\d+)-\w+"
)
_KEY_MARKER = "_KEYED_BY_"
_ROLLBACK_MARKER = "_UNDONE"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Commit(NamedTuple):
    number: int
    batch: int
    kind: str
    path: str


def _active_commits(commits_newest_first: Iterable[Commit]) -> list[Commit]:
    """Return the commits that have not been superseded, oldest first."""
    active, seen_merged = [], False
    for commit in commits_newest_first:
        if commit.kind != DELTA or not seen_merged:
            active.append(commit)
        if commit.kind == FULL:
            break
        seen_merged |= commit.kind == MERGED
    return active[::-1]


class StoredTable:
    """A table that supports full overwrites and batch appends.

    Batches are numbered from 1. Data written before the first batch belongs to batch 0. If incoming batches are
    joined to the table, set ``bucket_by`` to the join key to avoid shuffling the stored rows.

    Every ``compact_after`` deltas are compacted into one directory. The table is fully rewritten only when it has
    doubled in size, so compaction cost scales with the rows added rather than the total rows stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_by: Sequence[str] = (),
        compact_after: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self._bucket_by = list(bucket_by)
        self._compact_after = compact_after
        self._files = FileSystem(spark, path)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return any(self._finished_writes())

    def last_batch(self) -> int:
        return next((commit.batch for commit in self._finished_writes()), 0)

    def has_batch(self, batch: int) -> bool:
        return next(
            (commit.batch >= batch for commit in self._finished_writes()), False
        )

    def location(self) -> str:
        """Return a single path or glob pattern for reading the stored rows with Spark's Parquet reader."""
        return self._pattern(self._live_writes())

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by later commits, for external retention cleanup."""
        commits = list(self._finished_writes())
        return [
            commit.path
            for commit in sorted(set(commits) - set(_active_commits(commits)))
        ]

    def read(self) -> DataFrame:
        return self._rows(self._live_writes())

    def read_before(self, batch: int) -> DataFrame | None:
        """Read the snapshot preceding ``batch``, whether or not that batch is committed. Return None if none exists."""
        prior_commits = self._writes_before(batch)
        return self._rows(prior_commits) if prior_commits else None

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows written by the given batch."""
        *_, first_commit = takewhile(
            lambda commit: commit.batch >= batch, self._finished_writes()
        )
        return self._scan([first_commit])

    def lookup(self, lookup_df: DataFrame, before: int) -> DataFrame | None:
        """Look up the keys of ``lookup_df`` in the bucketed snapshot preceding batch ``before``, if one exists.

        Only the lookup keys are shuffled; the stored rows are the streamed side of the join. The scan skips data
        outside the key range, which is most of the history if ids increase over time.
        """
        if not (prior_commits := self._writes_before(before)):
            return None
        keys_df = lookup_df.select(*self._bucket_by)
        leading_key = col(self._bucket_by[0])
        in_range_df = self._scan(prior_commits).filter(
            leading_key.between(
                *keys_df.agg(F.min(leading_key), F.max(leading_key)).first()
            )
        )
        return in_range_df.join(
            self.aligned(keys_df.distinct()), self._bucket_by, "left_semi"
        )

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the buckets, so a join on the bucket key doesn't shuffle or sort stored rows."""
        return df.repartition(self._buckets.count, *self._bucket_by).hint(
            "shuffle_hash"
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows, without advancing the batch number."""
        return self._scan([self._write(df, self.last_batch(), FULL)])

    def replace_once(self, df: DataFrame, batch: int) -> None:
        if not self.has_batch(batch):
            self._write(df, batch, FULL)

    def append(self, df: DataFrame, batch: int) -> None:
        if not self.has_batch(batch):
            self._compact()
            self._write(df, batch, DELTA if self.exists() else FULL)

    def undo(self, batch: int) -> None:
        """Roll back all commits from ``batch`` onward, so those batches can be rewritten with different data."""
        for commit in list(
            takewhile(lambda commit: commit.batch >= batch, self._finished_writes())
        ):
            self._files.touch(f"{commit.path}/{_ROLLBACK_MARKER}")

    @cached_property
    def _buckets(self) -> Buckets:
        return Buckets.of_folder(self.spark, self.path, *self._bucket_by)

    def _compact(self) -> None:
        active = _active_commits(self._finished_writes())
        deltas = [commit for commit in active if commit.kind == DELTA]
        if len(deltas) >= self._compact_after:
            base_size, *added_sizes = (
                self._files.size(commit.path) for commit in active
            )
            commits_to_compact, kind = (
                (active, FULL) if sum(added_sizes) >= base_size else (deltas, MERGED)
            )
            self._write(self._combined(commits_to_compact), active[-1].batch, kind)

    def _write(self, df: DataFrame, batch: int, kind: str) -> Commit:
        commit_number = 1 + max(
            (commit.number for commit in self._begun_writes()), default=0
        )
        path = f"{self.path}/{commit_number:08d}-{kind}-batch{batch}-{uuid.uuid4().hex}"
        if self._bucket_by:
            self._buckets.write(df, path, **_SUCCESS_MARKER_OPTIONS)
        else:
            df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(path)
        log.info("Wrote %s", path)
        self._schema = df.schema
        return Commit(commit_number, batch, kind, path)

    def _begun_writes(self) -> list[Commit]:
        matches = filter(
            None,
            map(_COMMIT_DIR_PATTERN.fullmatch, self._files.glob(f"{self.path}/[0-9]*")),
        )
        return [
            Commit(int(match["number"]), int(match["batch"]), match["kind"], match[0])
            for match in matches
        ]

    def _finished_writes(self) -> Iterator[Commit]:
        """Lazily yield completed commits, newest first, so old superseded directories are never accessed."""
        exists = self._files.exists
        for commit in reversed(self._begun_writes()):
            if exists(f"{commit.path}/_SUCCESS") and not exists(
                f"{commit.path}/{_ROLLBACK_MARKER}"
            ):
                yield commit

    def _writes_before(self, batch: int) -> list[Commit]:
        return _active_commits(
            commit for commit in self._finished_writes() if commit.batch < batch
        )

    def _live_writes(self) -> list[Commit]:
        if not (active := _active_commits(self._finished_writes())):
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return active

    def _pattern(self, commits: list[Commit]) -> str:
        dir_names = ",".join(commit.path.rpartition("/")[2] for commit in commits)
        return f"{self.path}/{{{dir_names}}}" if len(commits) > 1 else commits[0].path

    def _rows(self, commits: list[Commit]) -> DataFrame:
        """Return the rows of the given commits as exposed to readers."""
        return self._combined(commits)

    def _combined(self, commits: list[Commit]) -> DataFrame:
        """Return the rows to store when compacting the given commits into one."""
        return self._scan(commits)

    def _scan(self, commits: list[Commit]) -> DataFrame:
        if self._schema is None:
            self._schema = self.spark.read.parquet(commits[-1].path).schema
        if self._bucket_by:
            return self._buckets.read(self.spark, self._schema, self._pattern(commits))
        return self.spark.read.schema(self._schema).parquet(
            *[commit.path for commit in commits]
        )


class KeyedTable(StoredTable):
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    An upsert writes only the incoming rows, and reads select the latest batch for each key. Tables with one row per
    id are ``bucketed`` by key, which requires non-null keys. Unbucketed tables treat null as a regular key value.
    """

    _BATCH = "written_in_batch"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        bucketed: bool = False,
        compact_after: int = 16,
    ) -> None:
        super().__init__(spark, path, key if bucketed else (), compact_after)
        self.key = list(key)

    def upsert(self, df: DataFrame, batch: int) -> None:
        self._files.touch(f"{self.path}/{_KEY_MARKER}{','.join(self.key)}")
        self.append(df.withColumn(self._BATCH, lit(batch)), batch)

    def merge(
        self,
        incoming_df: DataFrame,
        batch: int,
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``resolve`` to the incoming rows and their matches in a bucketed table, then upsert the result."""
        if not self.exists():
            self.upsert(resolve(incoming_df), batch)
        elif not self.has_batch(batch):
            with ScratchDir(self.spark, "merge") as scratch:
                incoming_df = scratch.materialize(incoming_df)
                self.upsert(
                    resolve(
                        incoming_df.unionByName(self.lookup(incoming_df, before=batch))
                    ),
                    batch,
                )

    def lookup(self, lookup_df: DataFrame, before: int) -> DataFrame | None:
        matched_df = super().lookup(lookup_df, before)
        return (
            None if matched_df is None else self._newest(matched_df).drop(self._BATCH)
        )

    def read_batch(self, batch: int) -> DataFrame:
        return super().read_batch(batch).drop(self._BATCH)

    def _rows(self, commits: list[Commit]) -> DataFrame:
        return self._combined(commits).drop(self._BATCH)

    def _combined(self, commits: list[Commit]) -> DataFrame:
        base_df = self._scan(commits[:1])
        later_commits = commits[1:]
        if not later_commits:
            return base_df
        updates_df = (
            self._newest(self._scan(later_commits))
            if len(later_commits) > 1
            else self._scan(later_commits)
        )
        # A null-safe join hashes expressions derived from the key rather than the key itself, so it can't use buckets.
        join_fn = DataFrame.join if self._bucket_by else join_null_safe
        return join_fn(
            base_df, updates_df.select(*self.key), self.key, "left_anti"
        ).unionByName(updates_df)

    def _newest(self, df: DataFrame) -> DataFrame:
        batch_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc(self._BATCH))
        )
        return df.withColumn("_age", batch_rank).filter("_age = 1").drop("_age")


def open_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table at ``path`` for reading, as a ``KeyedTable`` if it has a key marker."""
    if markers := FileSystem(spark, path).glob(f"{path}/{_KEY_MARKER}*"):
        return KeyedTable(spark, path, markers[0].rpartition(_KEY_MARKER)[2].split(","))
    return StoredTable(spark, path)
