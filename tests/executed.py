"""Helpers for inspecting executed Spark plans, including those of checkpoints and file writes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    plans, previous_id = [], get_latest_execution_id()
    yield plans
    entries = (
        status_store.execution(exec_id)
        for exec_id in range(previous_id + 1, get_latest_execution_id() + 1)
    )
    plans += [
        entry.get().physicalPlanDescription() for entry in entries if entry.isDefined()
    ]


def find_table_scans(plans: list[str], table: str) -> list[str]:
    """Return the descriptions of all scans of a Parquet table, including their pushed filters."""
    scans = re.findall(r"\(\d+\) Scan parquet.*\n(?:.+\n)+", "\n".join(plans))
    return [scan for scan in scans if f"/{table}]" in scan]
