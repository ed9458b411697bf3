"""Training data, packed into blocks once and reused across passes and models."""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from ebbwatch.functions.sql import identifier
from ebbwatch.models import blocks
from ebbwatch.models.blocks import Block, Moments, add_by_key, unpack
from ebbwatch.models.matrix import get_input_columns
from ebbwatch.runtime import materialize, session_option
from ebbwatch.schema import LABEL_COL

cloudpickle.register_pickle_by_value(blocks)

# Maximum number of partial aggregates merged by a single process.
FAN_IN = 32

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


class InputStats:
    """Class counts, input means and population covariance for a set of rows."""

    def __init__(
        self, active: list[Moments], churned: list[Moments], n_inputs: int
    ) -> None:
        self.n_active = sum(moments.n_rows for moments in active)
        self.n_churned = sum(moments.n_rows for moments in churned)
        zeros = np.zeros(n_inputs)
        self._parts = active + churned or [
            Moments(1, zeros, np.diag(zeros), zeros, zeros)
        ]

    @cached_property
    def _total(self) -> Moments:
        return reduce(operator.add, self._parts)

    @property
    def center(self) -> np.ndarray:
        """Each input's mean."""
        return self._total.mean

    @cached_property
    def covariance(self) -> np.ndarray:
        """The covariance matrix. Entries for constant inputs are exactly 0."""
        varies = self._total.low < self._total.high
        return self._total.scatter * np.outer(varies, varies) / self._total.n_rows

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return self.n_active + self.n_churned

    @property
    def churn_rate(self) -> float | None:
        """The fraction of rows labelled as churned, or None if there are no rows."""
        return self.n_churned / self.n_rows if self.n_rows else None

    @property
    def has_both_classes(self) -> bool:
        """Whether both classes are present, as required to fit or evaluate a classifier."""
        return self.n_active > 0 and self.n_churned > 0

    @property
    def spread(self) -> np.ndarray:
        """Each input's standard deviation."""
        return np.sqrt(np.diag(self.covariance))

    @property
    def n_varying(self) -> int:
        """The number of non-constant inputs."""
        return int(np.count_nonzero(self.spread))


class TrainingTable:
    """A labelled model matrix split into numbered groups (cells), e.g. one per snapshot and fold.

    The rows stay distributed as compressed blocks in the shared checkpoint directory, so losing an
    executor does not trigger recomputation. A model can train on any subset of cells. Per-cell
    moments are computed in one pass, so scaling statistics for any subset need no further scan.
    """

    def __init__(
        self,
        matrix: DataFrame,
        cell_id: Column | None = None,
        input_cols: list[str] | None = None,
    ) -> None:
        self.inputs = input_cols or get_input_columns(matrix)
        df = matrix.withColumn(
            "_cell", lit(0) if cell_id is None else cell_id
        ).selectExpr("_cell", LABEL_COL, *map(identifier, self.inputs))
        # Fixed-width rows need no byte limit, which would make Spark measure the batch on every row.
        with (
            session_option(df.sparkSession, _BATCH_ROWS, "10000"),
            session_option(df.sparkSession, _BATCH_BYTES, str(2**31 - 1)),
        ):
            self.blocks = materialize(
                df.mapInArrow(blocks.pack, blocks.SCHEMA).hint("rebalance")
            )
        self._n_partitions = self.blocks.rdd.getNumPartitions()
        self._moments: dict[tuple[int, int], Moments] = self.aggregate(blocks.moments)

    def aggregate(self, map_fn: Callable[[Iterator[Block]], Iterable[tuple]]) -> dict:
        """Apply `map_fn` to each partition's blocks and sum the emitted values by key, in one pass.

        Values should be small. Partial sums are merged by tree aggregation, so at most `FAN_IN`
        of them are collected to the driver.
        """

        def sum_and_serialize(pairs: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch({"sums": [cloudpickle.dumps(add_by_key(pairs))]})

        def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                for payload in batch["sums"].to_pylist():
                    yield from pickle.loads(payload).items()

        partials = self.blocks.mapInArrow(
            lambda b: sum_and_serialize(map_fn(unpack(b))), "sums binary"
        )
        n_partials = self._n_partitions
        while n_partials > FAN_IN:
            n_partials = math.ceil(n_partials / FAN_IN)
            repartitioned = partials.repartition(n_partials)
            partials = repartitioned.mapInArrow(
                lambda b: sum_and_serialize(deserialize(b)), "sums binary"
            )
        return add_by_key(deserialize(partials.toArrow().to_batches()))

    def profile(self, cells: Collection[int] = (0,)) -> InputStats:
        """Return combined statistics for the rows in `cells`."""
        active, churned = (
            [
                self._moments[cell, label]
                for cell in sorted(cells)
                if (cell, label) in self._moments
            ]
            for label in (0, 1)
        )
        return InputStats(active, churned, len(self.inputs))
