"""Least-squares regression from aggregated sums, so a fit costs a scan and a negligible shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tripstrata.functions.sql import literal, named_exprs, quoted

# Two features count as collinear when their squared correlation is within this tolerance of 1.
COLLINEARITY = 1e-12


def fit_grouped_ols(
    df: DataFrame, keys: Sequence[str], target: str, x: str, y: str
) -> DataFrame:
    """Fit ``target = intercept + slope_x * x + slope_y * y`` for any number of groups at once.

    Also returns each group's ``row_count`` and ``rmse``. If ``x`` or ``y`` is constant, or they
    are collinear, there is no unique solution and the coefficients and ``rmse`` are null.
    """
    x, y, t = map(quoted, (x, y, target))
    moments = df.groupBy(*keys).agg(
        *named_exprs(
            row_count="count(*)",
            both_vary=f"min({x}) < max({x}) AND min({y}) < max({y})",
            mean_x=f"avg({x})",
            mean_y=f"avg({y})",
            mean_t=f"avg({t})",
            xx=f"var_pop({x})",
            yy=f"var_pop({y})",
            tt=f"var_pop({t})",
            xy=f"covar_pop({x}, {y})",
            xt=f"covar_pop({x}, {t})",
            yt=f"covar_pop({y}, {t})",
        )
    )
    solvable = f"both_vary AND xx * yy - xy * xy > {literal(COLLINEARITY)} * xx * yy"
    return (
        moments.selectExpr(
            "*", f"if({solvable}, xx * yy - xy * xy, NULL) AS determinant"
        )
        .selectExpr(
            "*",
            "(xt * yy - yt * xy) / determinant AS slope_x",
            "(yt * xx - xt * xy) / determinant AS slope_y",
        )
        .selectExpr(
            *map(quoted, keys),
            "row_count",
            "mean_t - slope_x * mean_x - slope_y * mean_y AS intercept",
            "slope_x",
            "slope_y",
            "sqrt(abs(tt - slope_x * xt - slope_y * yt)) AS rmse",
        )
    )


@dataclass(frozen=True)
class Formula:
    """An intercept and a weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @property
    def sql(self) -> str:
        """SQL that evaluates the formula; null if any feature is null."""
        terms = (
            f"{literal(weight)} * {quoted(name)}"
            for name, weight in self.weights.items()
        )
        return " + ".join([literal(self.intercept), *terms])


@dataclass(frozen=True)
class LinearModel:
    """Formulas in priority order. Each row uses the first whose features are all non-null."""

    formulas: tuple[Formula, ...]

    @property
    def sql(self) -> str:
        """SQL for the prediction; null if no formula applies."""
        return f"coalesce({', '.join([*(formula.sql for formula in self.formulas), 'double(NULL)'])})"


def fit_linear(
    df: DataFrame,
    target: str,
    feature_sets: Sequence[Sequence[str]],
    usual_error: float,
    passes: int = 3,
    ridge: float = 0.01,
) -> LinearModel:
    """Fit one formula per feature set, each on the rows where all its features are non-null.

    Values must be finite or null. After the first pass, rows whose absolute residual exceeds
    ``usual_error`` are proportionally downweighted (Huber loss), so outliers do not distort the
    fit. Feature sets with no complete rows are skipped.
    """
    train_df = df.filter(col(target).isNotNull())
    features = list(dict.fromkeys(name for subset in feature_sets for name in subset))
    model, weight_sql = LinearModel(()), "1D"
    for _ in range(passes):
        grams = _compute_gram_matrices(train_df, features, target, weight_sql)
        fitted = (
            _solve_normal_equations(grams, features, subset, ridge)
            for subset in feature_sets
        )
        model = LinearModel(tuple(formula for formula in fitted if formula))
        huber_delta = literal(float(usual_error))
        weight_sql = f"{huber_delta} / greatest(abs({quoted(target)} - {model.sql}), {huber_delta})"
    return model


def _compute_gram_matrices(
    df: DataFrame, features: Sequence[str], target: str, weight_sql: str
) -> dict[frozenset[str], np.ndarray]:
    """Compute the weighted Gram matrix of (1, features, target) per set of non-null features."""
    terms = ["1", *map(quoted, features), quoted(target)]
    upper = np.triu_indices(len(terms))
    sums = ", ".join(
        f"coalesce(sum(_weight * {terms[i]} * {terms[j]}), 0)" for i, j in zip(*upper)
    )
    mask_sql = " + ".join(
        f"nvl2({quoted(name)}, {1 << i}, 0)" for i, name in enumerate(features)
    )
    grouped = (
        df.selectExpr("*", f"{weight_sql} AS _weight", f"{mask_sql} AS _present")
        .groupBy("_present")
        .agg(expr(f"array({sums})"))
    )
    grams = {}
    for mask, entries in grouped.collect():
        matrix = np.zeros((len(terms), len(terms)))
        matrix[upper] = matrix.T[upper] = entries
        grams[frozenset(name for i, name in enumerate(features) if mask >> i & 1)] = (
            matrix
        )
    return grams


def _solve_normal_equations(
    grams: dict[frozenset[str], np.ndarray],
    features: list[str],
    subset: Sequence[str],
    ridge: float,
) -> Formula | None:
    matching_grams = [
        matrix for non_null, matrix in grams.items() if non_null.issuperset(subset)
    ]
    if not matching_grams:
        return None
    gram = np.sum(matching_grams, axis=0)
    indices = [0, *(1 + features.index(name) for name in subset)]
    penalty = np.diag([0.0] + [ridge] * len(subset))
    solution = np.linalg.lstsq(
        gram[np.ix_(indices, indices)] + penalty, gram[indices, -1]
    )[0]
    intercept, *weights = solution.tolist()
    return Formula(intercept, dict(zip(subset, weights)))
