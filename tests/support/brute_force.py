"""Brute-force reference implementations used to validate the distributed ML steps."""

from statistics import NormalDist

import numpy as np
import pandas as pd


def pivot_cells(
    cells: pd.DataFrame, value_col: str, key_col: str = "entity_id"
) -> pd.DataFrame:
    """Pivot a long-format result to one column per feature."""
    return cells.pivot(index=key_col, columns="feature", values=value_col)


def vif(features: pd.DataFrame) -> dict[str, float]:
    """Return each feature's variance inflation factor (no intercept); NaN represents null."""
    vifs = {}
    for name in features:
        target = features[name].to_numpy()
        predictors = features.drop(columns=name).to_numpy()
        ss_residual = (
            (target - predictors @ np.linalg.lstsq(predictors, target)[0]) ** 2
        ).sum()
        ss_total = (target**2).sum()
        if not ss_total:
            vifs[name] = np.nan
        else:
            vifs[name] = (
                np.inf if ss_residual < 1e-10 * ss_total else ss_total / ss_residual
            )
    return vifs


def prune_features(features: pd.DataFrame) -> pd.DataFrame:
    """Iteratively drop collinear features by VIF and return the remaining columns."""
    protected = ("Saúde_per_capita", "Educação_per_capita")
    while features.shape[1] > 1:
        vifs = pd.Series(vif(features)).map(lambda factor: float(f"{factor:.8e}"))
        if not (vifs > 10).any():
            break
        drop_order = vifs.sort_index().sort_values(ascending=False, kind="stable").index
        if len(drop_order) > 2:
            drop_order = [name for name in drop_order if name not in protected]
        features = features.drop(columns=drop_order[0])
    return features


def probability(value: float, landmarks: np.ndarray) -> float:
    """Interpolate a value's cumulative probability from ascending quantile landmarks."""
    if value < landmarks[0] + 1e-7:
        return 0.0
    if value > landmarks[-1] - 1e-7:
        return 1.0
    levels = np.linspace(0, 1, len(landmarks))
    tied_levels = levels[landmarks == value]
    if len(tied_levels):
        return (tied_levels[0] + tied_levels[-1]) / 2
    upper_idx = int(np.argmax(landmarks > value))
    neighbors = slice(upper_idx - 1, upper_idx + 1)
    return np.interp(value, landmarks[neighbors], levels[neighbors])


def normal_score(level: float) -> float:
    """Return the standard normal quantile of a clipped probability."""
    return NormalDist().inv_cdf(min(max(level, 1e-7), 1 - 1e-7))


def scale_features(
    fit_df: pd.DataFrame, input_df: pd.DataFrame, landmarks: int | None = None
) -> pd.DataFrame:
    """Quantile-normalize and standardize ``input_df`` using the distribution of ``fit_df``.

    If ``landmarks`` is set, use that many quantiles of ``fit_df`` instead of all its values.
    """
    scaled = {}
    for name in fit_df:
        quantiles = np.sort(fit_df[name].to_numpy())
        if landmarks:
            positions = np.arange(landmarks) * (len(quantiles) - 1) / (landmarks - 1)
            quantiles = np.interp(positions, np.arange(len(quantiles)), quantiles)
        fit_scores, scores = (
            np.array(
                [normal_score(probability(value, quantiles)) for value in df[name]]
            )
            for df in (fit_df, input_df)
        )
        scaled[name] = (scores - fit_scores.mean()) / (
            fit_scores.std() if np.ptp(fit_scores) else 1
        )
    return pd.DataFrame(scaled, index=input_df.index)


def fit_least_squares(features: pd.DataFrame, target: pd.Series) -> pd.Series:
    """Return the minimum-norm least-squares coefficients, including an "intercept" term."""
    design = features.assign(intercept=1.0)
    return pd.Series(
        np.linalg.pinv(design.to_numpy(), 1e-10) @ target.to_numpy(), design.columns
    )


def predict(features: pd.DataFrame, coefficients: pd.Series) -> pd.Series:
    """Predict the target using coefficients from ``fit_least_squares``."""
    return features.assign(intercept=1.0) @ coefficients


def r2(target: np.ndarray, prediction: np.ndarray) -> float:
    """Return the coefficient of determination (R-squared)."""
    return (
        1 - ((target - prediction) ** 2).sum() / ((target - target.mean()) ** 2).sum()
    )


def forest(
    x: np.ndarray, y: np.ndarray, train_idx: np.ndarray, num_trees: int
) -> tuple[np.ndarray, ...]:
    """Fit an exact-split random forest; return predictions for all rows and feature importances."""
    rng = np.random.default_rng(0)
    max_features = int(np.sqrt(x.shape[1]))
    tree_results = [
        _fit_tree(x, y, rng.choice(train_idx, len(train_idx)), 99, max_features, rng)
        for _ in range(num_trees)
    ]
    importances = [gains / gains.sum() for _, gains in tree_results]
    return np.mean([predictions for predictions, _ in tree_results], axis=0), np.mean(
        importances, axis=0
    )


def fit_predict_boosting(
    x: np.ndarray,
    y: np.ndarray,
    train_idx: np.ndarray,
    num_trees: int,
    learning_rate: float,
) -> np.ndarray:
    """Fit exact-split gradient-boosted trees and return predictions for all rows."""
    rng = np.random.default_rng(0)
    prediction = np.full(len(y), y[train_idx].mean())
    for _ in range(num_trees):
        sample_idx = rng.permutation(train_idx)[: int(0.8 * len(train_idx))]
        prediction += (
            learning_rate
            * _fit_tree(x, y - prediction, sample_idx, 4, x.shape[1], rng)[0]
        )
    return prediction


def _fit_tree(
    x, y, train_idx, max_depth, max_features, rng
) -> tuple[np.ndarray, np.ndarray]:
    predictions = np.empty(len(y))
    gains = np.zeros(x.shape[1])
    nodes = [(train_idx, np.arange(len(y)), max_depth)]
    while nodes:
        fit_idx, predict_idx, remaining_depth = nodes.pop()
        predictions[predict_idx] = y[fit_idx].mean()
        if not remaining_depth or len(fit_idx) < 6:
            continue
        columns = rng.permutation(x.shape[1])[:max_features]
        order = np.argsort(x[np.ix_(fit_idx, columns)], axis=0)
        sorted_x = x[fit_idx[order], columns]
        left_sums = np.cumsum((y[fit_idx] - y[fit_idx].mean())[order], axis=0)[:-1]
        left_sizes = np.arange(1, len(fit_idx))[:, None]
        is_valid_split = (
            (sorted_x[1:] > sorted_x[:-1])
            & (left_sizes >= 3)
            & (len(fit_idx) - left_sizes >= 3)
        )
        split_gains = (
            is_valid_split
            * left_sums**2
            * (1 / left_sizes + 1 / (len(fit_idx) - left_sizes))
        )
        best_split, best_col = np.unravel_index(split_gains.argmax(), split_gains.shape)
        if split_gains[best_split, best_col] > 0:
            gains[columns[best_col]] += split_gains[best_split, best_col]
            left_mask = (
                x[:, columns[best_col]]
                <= sorted_x[best_split : best_split + 2, best_col].mean()
            )
            for mask in (left_mask, ~left_mask):
                nodes.append(
                    (
                        fit_idx[mask[fit_idx]],
                        predict_idx[mask[predict_idx]],
                        remaining_depth - 1,
                    )
                )
    return predictions, gains
