"""Helpers for collecting per-task row counts and peak memory from the Spark event log."""

import json
import tempfile
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple


class Task(NamedTuple):
    rows_read: int
    peak_bytes: int


def parse_task_metrics(metrics):
    rows_read = (
        metrics["Input Metrics"]["Records Read"]
        + metrics["Shuffle Read Metrics"]["Total Records Read"]
    )
    return Task(rows_read, metrics["Peak Execution Memory"])


def rows_written(metrics):
    return (
        metrics["Output Metrics"]["Records Written"]
        + metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
    )


def rows_scanned(events):
    """Return the total number of rows read from files across all logged tasks."""
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


@contextmanager
def recorded_events(spark):
    """Yield a list that is populated on exit with the Spark events logged inside the block."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield events
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events.extend(map(json.loads, Path(log_dir, "tasks").read_text().splitlines()))


@contextmanager
def recorded_tasks(spark, min_rows_written=0):
    """Yield a list that is populated on exit with metrics for the tasks that ran inside the block.

    Only tasks that wrote at least `min_rows_written` rows (output plus shuffle) are included.
    """
    tasks = []
    with recorded_events(spark) as events:
        yield tasks
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    tasks.extend(
        parse_task_metrics(metrics)
        for metrics in task_metrics
        if rows_written(metrics) >= min_rows_written
    )
