"""Helpers for collecting Spark I/O metrics from an event log scoped to a ``with`` block."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

PLAIN_EVENT_LOG_SETTINGS = {
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


@dataclass
class ReadMetrics:
    """File I/O, shuffle and state store metrics aggregated from Spark listener events."""

    file_rows: int = 0
    shuffled_rows: int = 0
    most_shuffled_to_a_task: int = 0
    state_entries: int = 0
    shuffled_bytes: int = 0
    written_bytes: int = 0
    most_shuffled_to_a_window: int = 0
    window_stages: set[int] = field(default_factory=set)

    def add(self, event: dict) -> None:
        stage_info = event.get("Stage Info", {})
        if any(
            '"Window"' in rdd_info.get("Scope", "")
            for rdd_info in stage_info.get("RDD Info", ())
        ):
            self.window_stages.add(stage_info["Stage ID"])
        if task_metrics := event.get("Task Metrics"):
            self.file_rows += task_metrics["Input Metrics"]["Records Read"]
            self.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            self.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            self.written_bytes += task_metrics["Output Metrics"]["Bytes Written"]
            shuffle_records_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            self.most_shuffled_to_a_task = max(
                self.most_shuffled_to_a_task, shuffle_records_read
            )
            if event["Stage ID"] in self.window_stages:
                self.most_shuffled_to_a_window = max(
                    self.most_shuffled_to_a_window, shuffle_records_read
                )
        for operator in event.get("progress", {}).get("stateOperators", ()):
            self.state_entries += operator["customMetrics"]["rocksdbGetCount"]


@contextmanager
def measured_reads(spark: SparkSession) -> Iterator[ReadMetrics]:
    """Yield a ``ReadMetrics`` instance that is populated when the ``with`` block exits."""
    log_dir = Path(spark.conf.get("spark.checkpoint.dir"), f"events-{uuid.uuid4().hex}")
    log_dir.mkdir(parents=True)
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ReadMetrics()
    conf = sc.getConf()
    for key, value in PLAIN_EVENT_LOG_SETTINGS.items():
        conf.set(key, value)
    listener_args = (
        "test",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*listener_args)
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "test").read_text().splitlines():
        metrics.add(json.loads(line))
