"""Tall-skinny QR (TSQR): reduce a matrix to a triangular factor for least-squares problems.

Each task reduces its rows to the R factor of a QR decomposition, and the partial factors are merged
the same way (Demmel, Grigori, Hoemmen and Langou, "Communication-optimal parallel and sequential QR
and LU factorizations", 2012). One pass is enough to solve any regression among the columns. Unlike
the Gram matrix, R stays accurate when columns are nearly collinear, which is the case of interest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spend_outcomes.operators.matrix import VALUES, Matrix

# Collect at most _FAN_IN partial factors per group to the driver, regardless of the task count,
# and fewer if their total size would exceed _MAX_COLLECTED_VALUES.
_FAN_IN = 64
_MAX_COLLECTED_VALUES = 4_000_000

_PARTIAL_SCHEMA = "group_index int, row_count long, block array<double>"


@dataclass(frozen=True)
class QRFactor:
    """The square R factor of a matrix with an intercept column of ones prepended."""

    row_count: int
    with_ones: np.ndarray

    @property
    def raw(self) -> np.ndarray:
        """The submatrix of R with the same Gram matrix as the original columns."""
        return self.with_ones[:, 1:]

    @property
    def centered(self) -> np.ndarray:
        """The submatrix of R with the same Gram matrix as the mean-centred columns."""
        return self.with_ones[1:, 1:]


def factorize(matrix: Matrix) -> QRFactor:
    """Compute the R factor over all rows of a matrix that has no missing values."""
    num_cols = len(matrix.labels) + 1
    return factorize_groups(matrix, F.lit(0)).get(
        0, QRFactor(0, np.zeros((num_cols, num_cols)))
    )


def factorize_groups(matrix: Matrix, group_index: Column) -> dict[int, QRFactor]:
    """Compute one R factor per group index in a single pass, for a small number of groups."""
    num_cols = len(matrix.labels) + 1

    def update_factor(factor: np.ndarray | None, values: np.ndarray) -> np.ndarray:
        current_r = np.zeros((num_cols, num_cols)) if factor is None else factor
        return np.linalg.qr(
            np.vstack([current_r, values.reshape(-1, num_cols)]), mode="r"
        )

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, factors = {}, {}
        for batch in batches:
            groups = batch["group_index"].to_numpy()
            for group in np.unique(groups).tolist():
                rows = batch.filter(groups == group)
                counts[group] = counts.get(group, 0) + int(
                    rows["row_count"].to_numpy().sum()
                )
                factors[group] = update_factor(
                    factors.get(group), rows["block"].flatten().to_numpy()
                )
        for group, factor in factors.items():
            yield pa.record_batch(
                {
                    "group_index": pa.array([group], pa.int32()),
                    "row_count": [counts[group]],
                    "block": [factor.ravel()],
                }
            )

    num_branches = min(_FAN_IN, max(_MAX_COLLECTED_VALUES // num_cols**2, 1))
    partial_factors = (
        matrix.rows.select(
            group_index.alias("group_index"),
            F.expr("1L AS row_count"),
            F.expr(f"concat(array(1D), {VALUES}) AS block"),
        )
        .mapInArrow(reduce_batches, _PARTIAL_SCHEMA)
        .withColumn("branch", F.pmod(F.spark_partition_id(), num_branches))
        .repartition("branch")
        .mapInArrow(reduce_batches, _PARTIAL_SCHEMA)
        .toArrow()
    )
    merged_rows = [
        batch.to_pylist()[0] for batch in reduce_batches(partial_factors.to_batches())
    ]
    return {
        row["group_index"]: QRFactor(
            row["row_count"], np.reshape(row["block"], (num_cols, num_cols))
        )
        for row in merged_rows
    }
