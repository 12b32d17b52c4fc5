"""Fault injection that simulates executor loss in a local Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Event

from pyspark.sql import SparkSession

from ridgecast.session import temporary_settings

_POLL_SECONDS = 0.003
_TASKS_BETWEEN_KILLS = 5


class _FaultInjector:
    """Kills some task attempts and drops one map output per shuffle once downstream tasks have started."""

    def __init__(self, spark: SparkSession) -> None:
        self._context = spark.sparkContext._jsc.sc()
        self._next_task = self._context.taskScheduler().nextTaskId
        self._outputs = self._context.env().mapOutputTracker()
        self._holder = self._context.env().blockManager().blockManagerId()
        self._seen = self._shuffles()
        self._written_by: dict[int, int] = {}
        self._next_victim = self._next_task()
        self.killed = 0

    def strike_until(self, stop_event: Event) -> None:
        while not stop_event.wait(_POLL_SECONDS):
            latest_task_id = self._next_task() - 1
            for shuffle_id in [
                shuffle_id
                for shuffle_id, task_id in self._written_by.items()
                if task_id < latest_task_id
            ]:
                self._lose_first_output(shuffle_id)
            for shuffle_id in filter(self._is_written, self._shuffles() - self._seen):
                self._seen.add(shuffle_id)
                self._written_by[shuffle_id] = latest_task_id
            if latest_task_id >= self._next_victim and self._context.killTaskAttempt(
                latest_task_id, False, "lost"
            ):
                self._next_victim = self._next_task() + _TASKS_BETWEEN_KILLS
                self.killed += 1

    def _shuffles(self) -> set[int]:
        return set(
            map(int, self._outputs.shuffleStatuses().keySet().mkString(" ").split())
        )

    def _is_written(self, shuffle_id: int) -> bool:
        missing_partitions = self._outputs.findMissingPartitions(shuffle_id)
        return missing_partitions.isDefined() and missing_partitions.get().isEmpty()

    def _lose_first_output(self, shuffle_id: int) -> None:
        del self._written_by[shuffle_id]
        status = self._outputs.shuffleStatuses().get(shuffle_id)
        if status.isDefined() and status.get().numAvailableMapOutputs():
            status.get().removeMapOutput(0, self._holder)


def force_many_shuffle_partitions(spark: SparkSession) -> AbstractContextManager:
    """Use more shuffle partitions than cores, so that some reduce tasks start only after others finish."""
    settings = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism + 3,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return temporary_settings(spark, settings)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by forcing partial stage retries and reruns of in-progress or completed tasks.

    Applies ``force_many_shuffle_partitions``, so some reduce tasks read the original output and others the retry's.
    """
    injector = _FaultInjector(spark)
    stop_event = Event()
    with force_many_shuffle_partitions(spark), ThreadPoolExecutor(1) as pool:
        future = pool.submit(injector.strike_until, stop_event)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert injector.killed, "no task was lost, so nothing was tested"
