"""Split append-only tables into deliveries: incremental batches based on load time."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, raise_error, when

from funnelwright.operators.joins import union_all
from funnelwright.storage.warehouse import Layer, Warehouse


def load_time_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal to compare with ``loaded_at``. A plain literal would use the local time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def require_loaded_at() -> Column:
    """Return ``loaded_at``, raising on nulls, for jobs that would otherwise drop or miscount those rows."""
    return coalesce(
        "loaded_at",
        raise_error("A row has no loaded_at; every loader must stamp its rows"),
    )


class HistoryChangedError(RuntimeError):
    """Raised when rows were replaced, removed or added in a time range that a job has already processed."""


@dataclass(frozen=True)
class Deliveries:
    """Deliveries numbered from 1, each covering the load time interval (previous end, end]."""

    ends: tuple[datetime, ...]

    @property
    def numbers(self) -> range:
        return range(1, len(self.ends) + 1)

    def after(self, last_completed: int) -> range:
        return self.numbers[last_completed:]

    def holds(self, number: int) -> Column:
        """Return a predicate matching the rows in the given delivery."""
        loaded_at = col("loaded_at")
        within_upper_bound = loaded_at <= load_time_literal(self.ends[number - 1])
        return (
            within_upper_bound
            if number == 1
            else within_upper_bound
            & (loaded_at > load_time_literal(self.ends[number - 2]))
        )


class DeliveryLog:
    """A job's log of delivery end timestamps and cumulative row counts, stored as empty marker files.

    Deliveries are logged before they are processed, so a rerun uses the same boundaries even if the tables have
    grown, and newly loaded rows go into a new delivery. This requires append-only tables with increasing load
    timestamps. The row count is used to detect violations.
    """

    def __init__(self, warehouse: Warehouse, job_name: str) -> None:
        self._files = warehouse.files
        self._job_name = job_name
        self._folder = warehouse.path(Layer.STATE, job_name, "deliveries")

    def plan(
        self,
        tables: Iterable[DataFrame],
        cutoffs: Sequence[datetime] = (),
        parts: int = 1,
    ) -> Deliveries:
        """Log new deliveries for any rows not yet covered, and return all deliveries in order.

        New rows are split just before each of the ``cutoffs``, and into ``parts`` intervals of equal duration.
        """
        log_entries = [
            path.rpartition("/")[2].partition("-rows")
            for path in self._files.glob(f"{self._folder}/[0-9]*")
        ]
        ends = [datetime.fromisoformat(end) for end, _, _ in log_entries]
        timestamps_df = union_all(
            table.select(require_loaded_at().alias("stamp")) for table in tables
        )
        new_ts = (
            when(col("stamp") > load_time_literal(ends[-1]), col("stamp"))
            if ends
            else col("stamp")
        )
        min_ts, max_ts, new_count, total_count = timestamps_df.agg(
            F.min(new_ts), F.max(new_ts), count(new_ts), count("stamp")
        ).first()
        if (
            log_entries
            and (logged_count := log_entries[-1][2])
            and int(logged_count) != total_count - new_count
        ):
            raise HistoryChangedError(
                f"{self._job_name} has taken in {logged_count} rows loaded up to {ends[-1]}, but the tables now hold "
                f"{total_count - new_count} such rows. It cannot take rows back: run it on a new target."
            )
        if max_ts is None:
            # Empty input still needs an initial delivery to create the job's tables.
            new_ends = set() if ends else {datetime.min}
        else:
            new_ends = {
                max_ts - (max_ts - min_ts) * part / parts for part in range(parts)
            }
            new_ends |= {
                cutoff - timedelta.resolution for cutoff in cutoffs if cutoff <= max_ts
            }
        for end in sorted(new_ends):
            if not ends or end > ends[-1]:
                count_suffix = f"-rows{total_count}" if end == max_ts else ""
                self._files.touch(
                    f"{self._folder}/{end.year:04d}{end:%m%dT%H%M%S.%f}{count_suffix}"
                )
                ends.append(end)
        return Deliveries(tuple(ends))
