"""Quantile-transform features to a standard normal using their exact ranks in the training data."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outcomes.domain import SCALED_PREFIX
from spend_outcomes.errors import MissingOutputError
from spend_outcomes.functions.normal import EDGE_TOLERANCE, with_normal_score
from spend_outcomes.functions.numeric import double_sql, double_array_sql
from spend_outcomes.learning.standardizer import Standardizer
from spend_outcomes.operators.counting import union_all
from spend_outcomes.operators.joins import join_lookup
from spend_outcomes.operators.matrix import COLUMN, Matrix, column_stats
from spend_outcomes.operators.slices import with_ranks
from spend_outcomes.storage.scratch import materialize
from spend_outcomes.storage.tables import (
    fingerprint,
    read_metadata,
    read_table,
    write_metadata,
    write_table,
)

# Zero-based average rank of a value that occurs in the training data.
_AVERAGE_RANK = "below + (ties - 1) / 2"


@dataclass(frozen=True)
class TrainingRange:
    """Feature names, the training row count and each feature's minimum and maximum."""

    features: list[str]
    row_count: int
    lows: list[float]
    highs: list[float]

    def normal_scores(
        self, cells_df: DataFrame, rank_sql: str, matrix: Matrix
    ) -> Matrix:
        """Convert the cells of ``matrix`` to normal scores; ``rank_sql`` gives zero-based ranks."""
        if not self.features:
            return matrix
        tolerance = double_sql(EDGE_TOLERANCE)
        probability = f"""CASE
            WHEN number - {double_array_sql(self.lows)}[{COLUMN}] < {tolerance} THEN 0D
            WHEN {double_array_sql(self.highs)}[{COLUMN}] - number < {tolerance} THEN 1D
            ELSE ({rank_sql}) / {max(self.row_count - 1, 1)} END"""
        scores_df = with_normal_score(
            cells_df.withColumn("probability", F.expr(probability)),
            "probability",
            "normal_score",
        ).select(*matrix.row_columns, COLUMN, "normal_score")
        return Matrix.from_cells(scores_df, "normal_score", self.features)


@dataclass(frozen=True)
class RankScaler:
    """A quantile-normal scaler using all training values as landmarks, followed by a standardizer.

    The landmarks grow with the data, so they are kept in a DataFrame with one row per feature and
    distinct ``number``, plus its ``weight``. The pass-through columns of an input matrix must
    uniquely identify its rows.
    """

    training: TrainingRange
    standardizer: Standardizer
    landmarks: DataFrame

    @classmethod
    def fit_transform(cls, matrix: Matrix) -> tuple[RankScaler, Matrix]:
        """Fit the scaler on a matrix, and return it with the scaled matrix."""
        stats = column_stats(matrix)
        training = TrainingRange(
            features=list(matrix.labels),
            row_count=max((column.count for column in stats), default=0),
            lows=[column.low for column in stats],
            highs=[column.high for column in stats],
        )
        cells_df = matrix.indexed_cells("number")
        ranked_df = with_ranks(
            cells_df, [COLUMN], "number", largest_group=training.row_count
        )
        scores = training.normal_scores(ranked_df, _AVERAGE_RANK, matrix)
        scores = scores.with_rows(materialize(scores.rows))
        landmarks_df = cells_df.groupBy(COLUMN, "number").agg(
            F.count("*").alias("weight")
        )
        scaler = cls(training, Standardizer.of(column_stats(scores)), landmarks_df)
        return scaler, scaler._standardize(scores)

    @classmethod
    def load(cls, spark: SparkSession, path: str, upstream_job: str) -> RankScaler:
        """Load a saved scaler, or raise ``MissingOutputError`` naming the upstream job to run."""
        metadata = read_metadata(spark, path, upstream_job)
        landmarks_df = read_table(spark, f"{path}/landmarks", upstream_job)
        try:
            training = TrainingRange(**metadata["training"])
            return cls(training, Standardizer(**metadata["standardizer"]), landmarks_df)
        except (KeyError, TypeError) as error:
            raise MissingOutputError(
                path, upstream_job, "is not a rank scaler"
            ) from error

    @property
    def features(self) -> list[str]:
        """The features the scaler was fitted on, in order."""
        return self.training.features

    @property
    def fingerprint(self) -> str:
        """A fingerprint of the fitted parameters, so a model can detect a refitted scaler."""
        return fingerprint(self._document())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaler, overwriting any existing one at ``path``."""
        write_metadata(spark, self._document(), path)
        write_table(self.landmarks, f"{path}/landmarks")

    def transform(self, matrix: Matrix) -> Matrix:
        """Scale a matrix, interpolating unseen values between the adjacent landmarks.

        Input values are ranked together with the landmarks but have zero weight, so they do not
        affect one another. Each value's rank is then the join key to its landmark interval.
        """
        matrix = matrix.select(self.features)
        cells_df = matrix.indexed_cells("number").withColumn("weight", F.expr("0L"))
        combined_df = materialize(union_all([cells_df, self.landmarks]))
        ranked_df = materialize(with_ranks(combined_df, [COLUMN], "number", "weight"))
        intervals_df = materialize(
            _build_landmark_intervals(ranked_df.where("weight > 0"))
        )
        joined_df = join_lookup(
            ranked_df.where("weight = 0"), intervals_df, [COLUMN, "below"], "left"
        )
        interpolated_rank = "below - 1 + (number - gap_start) / (gap_end - gap_start)"
        rank_sql = f"IF(ties > 0, {_AVERAGE_RANK}, {interpolated_rank})"
        return self._standardize(
            self.training.normal_scores(joined_df, rank_sql, matrix)
        )

    def _standardize(self, scores: Matrix) -> Matrix:
        return self.standardizer.transform(scores).renamed(prefix=SCALED_PREFIX)

    def _document(self) -> dict:
        return {
            "training": asdict(self.training),
            "standardizer": asdict(self.standardizer),
        }


def _build_landmark_intervals(landmarks_df: DataFrame) -> DataFrame:
    """Return the intervals around ranked landmarks, keyed by cumulative weight (``below``).

    Each landmark ends one interval and starts the next.
    """
    bounds_sql = "stack(2, below, NULL, number, below + ties, number, NULL) AS (below, starts, ends)"
    return (
        landmarks_df.selectExpr(COLUMN, bounds_sql)
        .groupBy(COLUMN, "below")
        .agg(F.max("starts").alias("gap_start"), F.min("ends").alias("gap_end"))
    )
