"""Backfills a streaming job by replaying the rows of stored tables in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, when

from funnelwright.session import run_concurrently, sized_for
from funnelwright.sources.dataset import Dataset
from funnelwright.sources.deliveries import Deliveries, DeliveryLog
from funnelwright.storage.files import FileSystem
from funnelwright.storage.scratch import ScratchDir
from funnelwright.storage.warehouse import Layer
from funnelwright.streaming.live_job import StreamingJob


class _PendingDeliveries:
    """Stages a table's pending deliveries in an outbox, so each can be moved to the landing directory atomically."""

    def __init__(
        self, df: DataFrame, deliveries: Deliveries, outbox: str, landing: str
    ) -> None:
        self._table = df
        self._deliveries = deliveries
        self._outbox = outbox
        self._landing = landing
        self._files = FileSystem(df.sparkSession, landing)
        self.due = [
            number
            for number in deliveries.numbers
            if not self._files.exists(f"{landing}/history-{number}")
        ]

    def pack(self) -> None:
        """Write all pending deliveries to the outbox in a single table scan, partitioned by delivery number."""
        if self.due:
            delivery_col = coalesce(
                *[when(self._deliveries.holds(number), number) for number in self.due]
            )
            pending_df = self._table.withColumn("delivery", delivery_col).filter(
                "delivery IS NOT NULL"
            )
            pending_df.write.partitionBy("delivery").parquet(self._outbox)

    def land(self, number: int) -> None:
        if number in self.due:
            staged_path = f"{self._outbox}/delivery={number}"
            if not self._files.exists(staged_path):
                self._table.limit(0).write.parquet(staged_path)
            self._files.move(staged_path, f"{self._landing}/history-{number}")


def landing_folder(job: StreamingJob) -> str:
    """Return the landing directory used by ``replay``. A loader can keep writing to it after the backfill."""
    return job.warehouse.path(Layer.STATE, job.name, "landing")


def replay(job: StreamingJob, dataset: Dataset, num_batches: int = 3) -> DataFrame:
    """Replay the job's input tables in ``loaded_at`` order and return its result.

    A rerun on the same warehouse resumes an interrupted replay or processes the rows loaded since the last run.
    """
    landing = landing_folder(job)
    tables = {table.name: dataset.raw(table) for table in job.inputs}
    deliveries = DeliveryLog(job.warehouse, job.name).plan(
        tables.values(), parts=num_batches
    )
    with sized_for(*tables.values()):
        with ScratchDir(
            job.spark, "outbox", parent=job.warehouse.path(Layer.STATE, job.name)
        ) as outbox:
            pending_inputs = [
                _PendingDeliveries(
                    df, deliveries, f"{outbox.path}/{name}", f"{landing}/{name}"
                )
                for name, df in tables.items()
            ]
            run_concurrently(job.spark, *[pending.pack for pending in pending_inputs])
            # Always include the last delivery: it may have landed just before an interruption and still be unprocessed.
            for number in sorted(
                {deliveries.numbers[-1]}.union(
                    *[pending.due for pending in pending_inputs]
                )
            ):
                for pending in pending_inputs:
                    pending.land(number)
                job.process(landing)
        job.finish()
    return job.result()
