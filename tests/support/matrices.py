"""Helpers for creating and collecting small test matrices."""

import numpy as np
from pyspark.sql import SparkSession
from spend_outcomes.operators.counting import create_small_dataframe
from spend_outcomes.operators.matrix import VALUES, Matrix


def create_matrix(spark: SparkSession, y=None, **columns) -> Matrix:
    """Build a matrix from named columns, with a sequential ``entity_id`` and a target ``y``."""
    feature_values = np.column_stack(list(columns.values())).astype(float).tolist()
    targets = np.zeros(len(feature_values)) if y is None else np.asarray(y, float)
    rows = zip(range(len(feature_values)), targets.tolist(), feature_values)
    schema = f"entity_id long, y double, {VALUES} array<double>"
    return Matrix(create_small_dataframe(spark, rows, schema), tuple(columns))


def matrix_to_numpy(matrix: Matrix) -> np.ndarray:
    """Collect a matrix's values into a NumPy array, ordered by ``entity_id``."""
    return np.array([row[VALUES] for row in matrix.rows.orderBy("entity_id").collect()])
