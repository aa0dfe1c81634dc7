"""Collect Spark execution metrics for a block of test code from the session's status stores."""

from contextlib import suppress
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SparkMetricsCollector:
    """On exit, exposes ``rows_read`` and ``rows_shuffled`` across all stages, and the physical ``plans`` as text."""

    def __init__(self, spark: SparkSession) -> None:
        self._context = spark._jsc.sc()
        self._queries = spark._jsparkSession.sharedState().statusStore()
        self._as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def __enter__(self) -> Self:
        self._first_job = self._context.dagScheduler().numTotalJobs()
        self._last_query = max(
            (query.executionId() for query in self._recent_queries()), default=-1
        )
        return self

    def __exit__(self, *_: object) -> None:
        queries = [
            query
            for query in self._recent_queries()
            if query.executionId() > self._last_query
        ]
        self.plans = "\n".join(query.physicalPlanDescription() for query in queries)
        store = self._context.statusStore()
        jobs = range(self._first_job, self._context.dagScheduler().numTotalJobs())
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in self._as_list(store.job(job).stageIds())
        }
        stages = []
        for stage_id in stage_ids:
            # Long-running sessions quickly evict skipped stages. They did no work, so they are safe to ignore.
            with suppress(Py4JJavaError):
                stages.append(store.lastStageAttempt(stage_id))
        self.rows_read = sum(stage.inputRecords() for stage in stages)
        self.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
        self._stages = stages

    def largest_task(self) -> int:
        """Return the maximum number of rows read by a single task, counting both input and shuffle reads."""
        store, max_rows = self._context.statusStore(), 0
        for stage in self._stages:
            for task in self._as_list(
                store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
            ):
                if task.taskMetrics().isDefined():
                    metrics = task.taskMetrics().get()
                    max_rows = max(
                        max_rows,
                        metrics.inputMetrics().recordsRead()
                        + metrics.shuffleReadMetrics().recordsRead(),
                    )
        return max_rows

    def _recent_queries(self) -> list:
        self._context.listenerBus().waitUntilEmpty()
        return list(self._as_list(self._queries.executionsList()))
