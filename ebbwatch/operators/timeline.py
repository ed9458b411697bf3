"""Track customers across multiple snapshots in a single pass over the log.

The log is first aggregated to one row per customer and period (the interval between consecutive
snapshots). Each customer then has at most one row per period regardless of event volume, which
keeps window functions cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from ebbwatch.operators.snapshots import SnapshotGrid
from ebbwatch.schema import CUSTOMER_COL, SNAPSHOT_COL

SNAPSHOT_NUMBER_COL = "snapshot_number"


def forward_fill_to_snapshots(
    periods: DataFrame, grid: SnapshotGrid, **extra_window_exprs: str
) -> DataFrame:
    """Forward-fill each known customer's latest period to every snapshot, with no age limit.

    Args:
        periods: One row per customer and `period` with events, including `first_strong_time`
            and `last_strong_time`. Period n ends at snapshot number n.
        grid: The snapshots to fill.
        extra_window_exprs: Additional columns, as SQL window functions over the customer's periods.

    Returns:
        The filled rows with their snapshot number and time. `last_strong_time` and
        `next_strong_time` are the customer's nearest strong events on either side of the snapshot.
    """
    window_exprs = {
        "last_strong_time": "max(last_strong_time)",
        "next_strong_time": "lead(first_strong_time) IGNORE NULLS",
        "next_period": "lead(period)",
        **extra_window_exprs,
    }
    window_sql = f"OVER (PARTITION BY {CUSTOMER_COL} ORDER BY period)"
    columns = {
        name: F.expr(f"{expr} {window_sql}") for name, expr in window_exprs.items()
    }
    return (
        periods.withColumns(columns)
        .withColumn(
            SNAPSHOT_NUMBER_COL,
            explode(grid.between(col("period"), col("next_period") - 1)),
        )
        .withColumn(SNAPSHOT_COL, grid.time_of(col(SNAPSHOT_NUMBER_COL)))
    )
