"""Collect per-task metrics from Spark's event log."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    """Task metrics: records read, shuffled and written, and peak execution memory (sorts and hash tables) in bytes.

    ``heap`` also includes a writer's fallback sort at the open-file limit, which Spark excludes from ``memory``.
    ``sent`` is the compressed shuffle write size in bytes.
    """

    taken: int
    shuffled: int
    written: int
    memory: int
    heap: int
    sent: int


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with the metrics of the tasks run in the block."""
    jvm = spark.sparkContext._jvm
    sc = spark.sparkContext._jsc.sc()
    tasks = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield tasks
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        tasks += (
            _parse_task_metrics(event["Task Metrics"])
            for event in events
            if "Task Metrics" in event
        )


def _parse_task_metrics(metrics: dict) -> Task:
    return Task(
        metrics["Input Metrics"]["Records Read"]
        + metrics["Shuffle Read Metrics"]["Total Records Read"],
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
        metrics["Output Metrics"]["Records Written"],
        metrics["Peak Execution Memory"],
        metrics["Peak On Heap Execution Memory"],
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
    )
