"""Select the latest revision of each spending cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spend_outcomes.domain import CELL
from spend_outcomes.operators.filters import drop_missing


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each cell's latest revision, by timestamp and then ID, from batch or streaming input.

    Revisions with a null in any cell key column are ignored. A withdrawal has a null amount, and
    ``revision_count`` is the number of input rows for the cell.
    """
    latest = F.expr("max(struct(revised_at, revision_id, withdrawn, amount)) AS latest")
    return (
        drop_missing(revisions, *CELL)
        .groupBy(*CELL)
        .agg(latest, F.count("*").alias("revision_count"))
        .selectExpr(
            *CELL,
            "latest.revision_id",
            "latest.revised_at",
            "latest.withdrawn",
            "IF(latest.withdrawn, NULL, latest.amount) AS amount",
            "revision_count",
        )
    )
