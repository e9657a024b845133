"""Measure and remove collinearity among features using a single distributed QR factorization."""

from collections.abc import Collection
from dataclasses import dataclass
from math import inf, isclose

import numpy as np

from spend_outcomes.domain import PROTECTED_FEATURES
from spend_outcomes.functions.numeric import EPSILON
from spend_outcomes.learning.factor import factorize
from spend_outcomes.operators.matrix import Matrix, column_stats

VIF_THRESHOLD = 10.0

# Above this VIF, a feature is effectively a linear combination of the others.
_INFINITE_VIF = 1e10

# For unit-norm columns, singular values below this indicate exact linear dependence.
_LINEAR_DEPENDENCE_TOLERANCE = 1e-11

VifByFeature = dict[str, float | None]


@dataclass(frozen=True)
class PruningResult:
    """Retained features with their final VIFs, and dropped ones, in order, with VIFs at removal."""

    kept: VifByFeature
    dropped: VifByFeature


def compute_feature_vifs(matrix: Matrix) -> tuple[VifByFeature, VifByFeature]:
    """Return every feature's variance inflation factor (VIF), first uncentred and then centred.

    The uncentred VIF, used for pruning, regresses a feature on the others without an intercept,
    and is None for an all-zero feature. The centred VIF is the standard definition, and is None
    for a constant feature.
    """
    factor = factorize(matrix)
    non_constant = [stats.high > stats.low for stats in column_stats(matrix)]
    return (
        dict(zip(matrix.labels, compute_column_vifs(factor.raw))),
        dict(zip(matrix.labels, compute_column_vifs(factor.centered * non_constant))),
    )


def prune_collinear(
    matrix: Matrix,
    threshold: float = VIF_THRESHOLD,
    protected: Collection[str] = PROTECTED_FEATURES,
) -> PruningResult:
    """Iteratively drop the feature with the highest VIF until no VIF exceeds ``threshold``.

    While more than two features remain, the highest-VIF unprotected feature is dropped instead of
    a protected one, even if its own VIF is below the threshold. The data is scanned only once.
    """
    columns = dict(zip(matrix.labels, factorize(matrix).raw.T))
    dropped = {}
    while columns:
        vifs = dict(
            zip(columns, compute_column_vifs(np.column_stack(list(columns.values()))))
        )
        exceeds_threshold = any(
            vif is not None and vif > threshold for vif in vifs.values()
        )
        if len(vifs) < 2 or not exceeds_threshold:
            return PruningResult(vifs, dropped)
        unprotected = {name: vif for name, vif in vifs.items() if name not in protected}
        to_drop = _get_highest_vif_feature(
            unprotected if unprotected and len(vifs) > 2 else vifs
        )
        dropped[to_drop] = vifs[to_drop]
        del columns[to_drop]
    return PruningResult({}, dropped)


def compute_correlation_matrix(matrix: Matrix) -> tuple[int, np.ndarray]:
    """Return the row count and the Pearson correlation matrix, with NaN for constant columns."""
    factor = factorize(matrix)
    non_constant = [stats.high - stats.low >= EPSILON for stats in column_stats(matrix)]
    normalized = factor.centered / np.where(
        non_constant, np.linalg.norm(factor.centered, axis=0), np.nan
    )
    correlations = np.clip(normalized.T @ normalized, -1, 1)
    np.fill_diagonal(correlations, np.where(non_constant, 1, np.nan))
    return factor.row_count, correlations


def compute_column_vifs(columns: np.ndarray) -> list[float | None]:
    """Return each column's VIF: total over residual sum of squares when regressed on the others.

    For unit-norm columns this is the diagonal of the inverse Gram matrix. A column involved in
    an exact linear dependency has zero residual, so its VIF is infinite.
    """
    norms = np.linalg.norm(columns, axis=0)
    nonzero_idx = np.flatnonzero(norms)
    if len(nonzero_idx) < 2:
        return [1.0 if norm else None for norm in norms]
    _, singular_values, vh = np.linalg.svd(columns[:, nonzero_idx] / norms[nonzero_idx])
    rank = np.count_nonzero(singular_values > _LINEAR_DEPENDENCE_TOLERANCE)
    vifs = np.maximum(
        ((vh[:rank] / singular_values[:rank, None]) ** 2).sum(axis=0), 1.0
    )
    tolerance = 1e3 * np.finfo(float).eps / singular_values[rank - 1]
    is_dependent = np.linalg.norm(vh[rank:], axis=0) > tolerance
    vifs[is_dependent | (vifs > _INFINITE_VIF)] = inf
    vif_by_index = dict(zip(nonzero_idx.tolist(), vifs.tolist()))
    return [vif_by_index.get(index) for index in range(len(norms))]


def _get_highest_vif_feature(vifs: VifByFeature) -> str:
    """Return the highest-VIF feature, breaking near-ties by ascending name; None ranks last."""
    filled_vifs = {name: -inf if vif is None else vif for name, vif in vifs.items()}
    max_vif = max(filled_vifs.values())
    return min(
        name
        for name, vif in filled_vifs.items()
        if isclose(vif, max_vif, rel_tol=EPSILON)
    )
