"""Collect input and shuffle metrics for Spark actions from an event log."""

import json
import tempfile
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

_PLAIN_EVENT_LOG_CONF = {
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


@contextmanager
def measured_work(spark):
    """Yield a counter populated with ``read`` and ``shuffled`` record counts when the block exits.

    ``broadcasts`` counts the physical plans that contain a broadcast exchange.
    ``most_read`` is the maximum number of records read by a single task.
    ``shuffled_bytes`` is the compressed size of the shuffled records.
    """
    jvm_sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    conf = jvm_sc.getConf()
    for key, value in _PLAIN_EVENT_LOG_CONF.items():
        conf.set(key, value)
    with tempfile.TemporaryDirectory() as log_dir:
        listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm_sc.applicationAttemptId(),
            spark._jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
            jvm_sc.hadoopConfiguration(),
        )
        jvm_sc.listenerBus().waitUntilEmpty()
        listener.start()
        jvm_sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            jvm_sc.listenerBus().waitUntilEmpty()
            jvm_sc.removeSparkListener(listener)
            listener.stop()
        for event in map(
            json.loads, Path(log_dir, "work").read_text().split("\n")[:-1]
        ):
            metrics["broadcasts"] += "BroadcastExchange" in event.get(
                "physicalPlanDescription", ""
            )
            if task_metrics := event.get("Task Metrics"):
                records_read = task_metrics["Input Metrics"]["Records Read"]
                metrics["read"] += records_read
                metrics["most_read"] = max(metrics["most_read"], records_read)
                metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
