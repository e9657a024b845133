"""Per-group correlations and small regressions, from moments pre-aggregated before the shuffle.

Undefined statistics, such as the correlation with a constant, are null.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spend_outcomes.functions.numeric import EPSILON, double_sql, has_variation
from spend_outcomes.operators.joins import build_report_grid
from spend_outcomes.operators.matrix import Matrix, label_at
from spend_outcomes.storage.scratch import materialize


def fit_linear_regression(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Regress ``y`` on ``x`` by least squares in each group, ignoring rows where either is null.

    Returns:
        The keys, ``pair_count``, Pearson's ``r``, ``slope``, ``intercept`` and ``r2``.
    """
    return _regression_from_moments(_moments(df, keys, [x, y]), keys)


def fit_zero_filled_regressions(
    observations: DataFrame,
    sparse_values: DataFrame,
    keys: Sequence[str],
    label: str,
    x: str,
    y: str,
) -> DataFrame:
    """Compute ``fit_linear_regression`` per group and label, treating unreported ``x`` as zero.

    ``observations`` has the keys and ``y`` of each observation. ``sparse_values`` repeats those
    columns for each ``label`` and ``x`` that the observation reports. The zeros are never
    materialized: they are pooled with the reported moments as a second, zero-variance sample.
    """
    min_max_exprs = [f"{name}(variable_0) AS {name}_0" for name in ("min", "max")]
    reported_moments = materialize(
        _moments(sparse_values, [*keys, label], [x, y], *min_max_exprs)
    )
    group_moments = _moments(observations, keys, [y]).selectExpr(
        *keys,
        "pair_count AS unit_count",
        "mean_0 AS unit_mean",
        "covariance_0_0 AS unit_variance",
        "varies_0 AS units_vary",
    )
    implicit_zero = "IF(pair_count < unit_count, 0D, NULL)"
    x_range = f"greatest(max_0, {implicit_zero}) - least(min_0, {implicit_zero})"
    moments = (
        build_report_grid(group_moments, reported_moments.select(label).distinct())
        .join(reported_moments, [*keys, label], "left")
        .withColumn("share", F.try_divide("pair_count", "unit_count"))
        .selectExpr(
            *keys,
            label,
            "unit_count AS pair_count",
            "share * mean_0 AS mean_0",
            "unit_mean AS mean_1",
            "share * (covariance_0_0 + (1 - share) * mean_0 * mean_0) AS covariance_0_0",
            "share * (covariance_0_1 + IF(share = 1, 0D, mean_0 * (mean_1 - unit_mean)))"
            " AS covariance_0_1",
            "unit_variance AS covariance_1_1",
            f"coalesce({x_range} >= {double_sql(EPSILON)}, false) AS varies_0",
            "units_vary AS varies_1",
        )
    )
    return _regression_from_moments(moments, [*keys, label])


def fit_two_predictor_regression(
    df: DataFrame, keys: Sequence[str], x1: str, x2: str, y: str
) -> DataFrame:
    """Regress ``y`` on two predictors by least squares in each group.

    Returns:
        The keys, ``pair_count``, ``intercept``, ``<x1>_slope``, ``<x2>_slope`` and ``r2``.
    """
    is_solvable = (
        f"pair_count >= 3 AND pow({_pearson_sql(0, 1)}, 2) <= 1 - {double_sql(EPSILON)}"
    )
    determinant = f"IF({is_solvable}, covariance_0_0 * covariance_1_1 - pow(covariance_0_1, 2), NULL)"
    explained_variance = "(slope_0 * covariance_0_2 + slope_1 * covariance_1_2)"
    return (
        _moments(df, keys, [x1, x2, y])
        .withColumn("determinant", F.expr(determinant))
        .selectExpr(
            "*",
            "(covariance_0_2 * covariance_1_1 - covariance_1_2 * covariance_0_1)"
            " / determinant AS slope_0",
            "(covariance_1_2 * covariance_0_0 - covariance_0_2 * covariance_0_1)"
            " / determinant AS slope_1",
        )
        .selectExpr(
            *keys,
            "pair_count",
            "mean_2 - slope_0 * mean_0 - slope_1 * mean_1 AS intercept",
            f"slope_0 AS {x1}_slope",
            f"slope_1 AS {x2}_slope",
            f"IF(varies_2, {explained_variance} / covariance_2_2, NULL) AS r2",
        )
    )


def correlation_matrix(matrix: Matrix, keys: Sequence[str], target: str) -> DataFrame:
    """Compute per-group pairwise correlations among a target and the columns of a narrow matrix.

    Only rows with a non-null target are used, and missing values are treated as zero. A column
    that is entirely null within a group is omitted from that group.

    Returns:
        The keys, ``variable_a``, ``variable_b``, ``pair_count`` and ``r``.
    """
    value_cols = [f"number_{index}" for index in range(len(matrix.labels))]
    presence_flags = ", ".join([*(f"count({name}) > 0" for name in value_cols), "true"])
    moments = _moments(
        matrix.to_columns(value_cols),
        keys,
        [*(f"coalesce({name}, 0D)" for name in value_cols), target],
        f"array({presence_flags}) AS present",
    )
    variables = (*matrix.labels, target)
    entries = ", ".join(
        f"named_struct('a', {a}, 'b', {b}, 'r', {_pearson_sql(min(a, b), max(a, b))})"
        for a, b in product(range(len(variables)), repeat=2)
    )
    return (
        moments.selectExpr(*keys, "pair_count", "present", f"inline(array({entries}))")
        .where("present[a] AND present[b]")
        .select(
            *keys,
            label_at(variables, "a").alias("variable_a"),
            label_at(variables, "b").alias("variable_b"),
            "pair_count",
            "r",
        )
    )


def _moments(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Aggregate ``mean_i``, ``varies_i`` and ``covariance_i_j`` over rows with no null variable."""
    is_complete = " AND ".join(f"{variable} IS NOT NULL" for variable in variables)
    indexes = range(len(variables))
    observations = df.selectExpr(
        "*",
        *(f"IF({is_complete}, {variables[i]}, NULL) AS variable_{i}" for i in indexes),
    )
    agg_exprs = [
        "count(variable_0) AS pair_count",
        *(f"avg(variable_{i}) AS mean_{i}" for i in indexes),
        *(
            f"covar_pop(variable_{i}, variable_{j}) AS covariance_{i}_{j}"
            for i, j in combinations_with_replacement(indexes, 2)
        ),
        *extra_aggs,
    ]
    return observations.groupBy(*keys).agg(
        *map(F.expr, agg_exprs),
        *(has_variation(f"variable_{i}").alias(f"varies_{i}") for i in indexes),
    )


def _regression_from_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    return moments.selectExpr(
        "*",
        f"{_pearson_sql(0, 1)} AS r",
        "IF(varies_0, IF(varies_1, covariance_0_1 / covariance_0_0, 0D), NULL) AS slope",
    ).selectExpr(
        *keys,
        "pair_count",
        "r",
        "slope",
        "mean_1 - slope * mean_0 AS intercept",
        "r * r AS r2",
    )


def _pearson_sql(i: int, j: int) -> str:
    ratio = f"covariance_{i}_{j} / sqrt(covariance_{i}_{i} * covariance_{j}_{j})"
    r = "1D" if i == j else f"greatest(-1D, least(1D, {ratio}))"
    return f"IF(varies_{i} AND varies_{j}, {r}, NULL)"
