"""Segments: every combination of state and size band, either of which may be rolled up."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_COLUMNS = ("state", "size_band")

# Sentinel for a rolled-up (unfiltered) segment column.
ALL = "ALL"


def explode_segments(
    df: DataFrame, segment_cols: tuple[str, ...] = SEGMENT_COLUMNS
) -> DataFrame:
    """Replicate each row for every segment it belongs to (at most four), as SQL ``CUBE`` does.

    A null or a literal "ALL" in a segment column counts only toward that column's rollup.
    """
    for column in segment_cols:
        labels_sql = (
            f"IF({column} <> '{ALL}', array('{ALL}', {column}), array('{ALL}'))"
        )
        df = df.withColumn(column, F.expr(f"explode({labels_sql})"))
    return df
