"""Capture Spark execution metrics for a ``with`` block, including writes and micro-batches."""

import json
import tempfile
from collections import Counter, defaultdict
from contextlib import contextmanager
from pathlib import Path


def iter_plan_nodes(plan):
    yield plan
    for child in plan["children"]:
        yield from iter_plan_nodes(child)


def _is_scan_of_folder(node, folder):
    return str(folder) in node["metadata"].get("Location", "")


class ExecutionMetrics:
    """The final ``plans`` of all queries and the shuffle records read by each task, by stage."""

    def __init__(self):
        self.plans = {}
        self.task_loads = defaultdict(list)
        self._metrics = Counter()
        self.bytes_written = 0
        self._task_peaks = Counter()

    def take_in(self, event):
        if "sparkPlanInfo" in event:
            self.plans[event["executionId"]] = event["sparkPlanInfo"]
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            shuffle_records = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            self.task_loads[event["Stage ID"]].append(shuffle_records)
            self.bytes_written += event["Task Metrics"]["Output Metrics"][
                "Bytes Written"
            ]
            for metric in event["Task Info"]["Accumulables"]:
                if metric["Name"] == "number of output rows":
                    accumulator_id = metric["ID"]
                    row_count = int(metric["Update"])
                    self._metrics[accumulator_id] += row_count
                    self._task_peaks[accumulator_id] = max(
                        self._task_peaks[accumulator_id], row_count
                    )

    def steps(self, node_type=""):
        all_nodes = (
            node for plan in self.plans.values() for node in iter_plan_nodes(plan)
        )
        return [node for node in all_nodes if node_type in node["nodeName"]]

    def rows_out(self, *nodes):
        accumulator_ids = {
            metric["accumulatorId"] for node in nodes for metric in node["metrics"]
        }
        return sum(self._metrics[accumulator_id] for accumulator_id in accumulator_ids)

    def most_rows_in_a_task(self, node):
        return max(
            self._task_peaks[metric["accumulatorId"]] for metric in node["metrics"]
        )

    def rows_read(self, folder):
        """Return the number of rows scanned from files under ``folder``."""
        return self.rows_out(
            *(node for node in self.steps() if _is_scan_of_folder(node, folder))
        )

    def worst_imbalance(self, least_rows):
        """Return the worst skew (max/mean task shuffle read) in stages of at least ``least_rows`` rows."""
        stages = [
            task_reads
            for task_reads in self.task_loads.values()
            if sum(task_reads) >= least_rows
        ]
        return max(
            max(task_reads) * len(task_reads) / sum(task_reads) for task_reads in stages
        )

    def shuffles_of(self, folder):
        """Return the shuffle exchanges downstream of a scan of ``folder``."""
        shuffles = [node for node in self.steps() if node["nodeName"] == "Exchange"]
        return [
            node
            for node in shuffles
            if any(
                _is_scan_of_folder(descendant, folder)
                for descendant in iter_plan_nodes(node)
            )
        ]


@contextmanager
def watching(spark):
    """Record an event log during the block; the yielded ``ExecutionMetrics`` is populated on exit."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        app_attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", app_attempt_id, log_uri, conf, spark_context.hadoopConfiguration()
        )
        spark_context.listenerBus().waitUntilEmpty(60_000)
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            spark_context.listenerBus().waitUntilEmpty(60_000)
            spark_context.removeSparkListener(listener)
            listener.stop()
        with open(Path(log_dir, "events"), "rb") as event_log:
            for line in event_log:
                metrics.take_in(json.loads(line))
