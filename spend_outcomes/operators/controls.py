"""Association between each feature and a target, controlling for other features and groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spend_outcomes.operators.joins import join_group_aggregates
from spend_outcomes.operators.matrix import COLUMN, VALUES, Matrix, label_at
from spend_outcomes.storage.scratch import materialize

# A variable is collinear with the controls if at most this fraction of its sum of squares remains.
_COLLINEARITY_TOLERANCE = 1e-10

# Within-group variation up to this fraction of a control's sum of squares is rounding error.
_ROUNDING_TOLERANCE = 1e-26


def fit_controlled_slopes(
    matrix: Matrix, group_keys: Sequence[str], target: str
) -> DataFrame:
    """Regress the target on each column, the sum of the other columns and group fixed effects.

    By the Frisch-Waugh theorem, the slope equals that of the target's residuals on the column's
    residuals, so groups need no dummy columns. Null is a valid group label. Sums are computed
    directly from the residuals to avoid catastrophic cancellation between large sums.

    Returns:
        The column's ``label``, ``row_count``, ``group_count``, ``slope``, its ``std_error`` and
        ``partial_r``. The last three are null if the column or target is collinear with the
        controls, or if there are no residual degrees of freedom.
    """
    cells = materialize(_with_other_sums(matrix, group_keys, target))
    means = materialize(
        cells.groupBy(COLUMN, "group").agg(
            F.count("*").alias("size"),
            *(F.avg(name).alias(f"mean_{name}") for name in "xyz"),
        )
    )
    centered = join_group_aggregates(
        cells, means, [COLUMN, "group"], "size"
    ).withColumns({f"d{name}": F.expr(f"{name} - mean_{name}") for name in "xyz"})
    control_varies = f"sum(dz * dz) > {_ROUNDING_TOLERANCE} * sum(z * z)"
    control_slopes = centered.groupBy(COLUMN).agg(
        F.count("*").alias("row_count"),
        *(
            F.expr(
                f"IF({control_varies}, sum(d{v} * dz) / sum(dz * dz), 0) AS {v}_per_z"
            )
            for v in "xy"
        ),
    )
    group_counts = means.groupBy(COLUMN).agg(F.count("*").alias("group_count"))
    control_fits = materialize(control_slopes.join(group_counts, COLUMN))
    has_residuals = " AND ".join(
        f"sum(r{v} * r{v}) > {_COLLINEARITY_TOLERANCE} * sum({v} * {v})" for v in "xy"
    )
    is_estimable = F.expr("remains AND freedom > 0")
    stat_exprs = {
        "slope": "xy / xx",
        "std_error": "sqrt(greatest(yy - xy / xx * xy, 0) / (freedom * xx))",
        "partial_r": "greatest(-1, least(1, xy / sqrt(xx) / sqrt(yy)))",
    }
    return (
        join_group_aggregates(centered, control_fits, [COLUMN], "row_count")
        .withColumns(
            {f"r{name}": F.expr(f"d{name} - {name}_per_z * dz") for name in "xy"}
        )
        .groupBy(COLUMN, "row_count", "group_count")
        .agg(
            F.expr(f"{has_residuals} AS remains"),
            *(F.expr(f"sum(r{a} * r{b}) AS {a}{b}") for a, b in ("xx", "xy", "yy")),
        )
        .withColumn("freedom", F.expr("row_count - group_count - 2"))
        .withColumns(
            {
                name: F.when(is_estimable, F.expr(sql))
                for name, sql in stat_exprs.items()
            }
        )
        .select(
            label_at(matrix.labels).alias("label"),
            "row_count",
            "group_count",
            *stat_exprs,
        )
    )


def _with_other_sums(
    matrix: Matrix, group_keys: Sequence[str], target: str
) -> DataFrame:
    """Return each value as ``x``, with its row's target ``y`` and the sum ``z`` of the others.

    The largest value by magnitude is kept out of the row total to preserve the precision of the rest.
    """
    magnitudes_sql = f"transform({VALUES}, number -> abs(number))"
    without_largest_sql = f"filter({VALUES}, (number, place) -> place != peak)"
    df = matrix.rows.selectExpr(
        f"struct({', '.join(group_keys)}) AS group",
        f"{target} AS y",
        VALUES,
        f"int(array_position({magnitudes_sql}, array_max({magnitudes_sql})) - 1) AS peak",
    ).selectExpr(
        "*",
        f"{VALUES}[peak] AS largest",
        f"aggregate({without_largest_sql}, 0D, (total, number) -> total + number) AS rest",
    )
    other_sum_sql = f"IF({COLUMN} = peak, rest, rest - x + largest) AS z"
    return (
        matrix.with_rows(df)
        .indexed_cells("x")
        .selectExpr(COLUMN, "group", "x", "y", other_sum_sql)
    )
