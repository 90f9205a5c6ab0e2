"""Out-of-fold linear regression on a few features, with all models fitted in a single pass.

Spark sums the pairwise feature products per fold. Each model is then fitted by solving the normal
equations built from the sums of the other folds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharesift.functions.arrays import literal_array
from sharesift.operators.lineage import materialize_and_measure

FOLDS = 5
# Regularization keeps the system solvable with collinear features or few rows.
RIDGE = 1e-3


def assign_folds(df: DataFrame, key: str, label_col: str) -> DataFrame:
    """Checkpoint the rows and add a ``fold`` column. Unlabelled rows go in the extra fold ``FOLDS``.

    Folds are assigned by key hash, except that the minimum and maximum labelled keys get folds 0
    and 1. With at least two labelled keys, each therefore has training data in another fold.
    """
    labelled_key = F.when(F.isnotnull(label_col), F.col(key))
    df, bounds = materialize_and_measure(
        df, first=F.min(labelled_key), last=F.max(labelled_key)
    )
    fold = (
        F.when(F.isnull(label_col), FOLDS)
        .when(labelled_key == bounds["first"], 0)
        .when(labelled_key == bounds["last"], 1)
    )
    return df.withColumn("fold", fold.otherwise(F.pmod(F.hash(key), F.lit(FOLDS))))


def fit_out_of_fold_models(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, fold_col: str
) -> list[list[float] | None]:
    """Fit an intercept and coefficients for each fold from 0 to ``FOLDS``, training on the other folds.

    A model is None if its training folds have no labelled rows.
    """
    terms = ["1D", *feature_cols, label_col]
    products = ", ".join(
        f"sum({left} * {right})" for left in terms[:-1] for right in terms
    )
    fold_stats = (
        df.dropna(subset=label_col)
        .groupBy(fold_col)
        .agg(F.expr(f"array({products})"))
        .collect()
    )
    fold_sums = {
        fold_id: np.reshape(values, (-1, len(terms)))
        for fold_id, values in sorted(fold_stats)
    }
    return [
        _solve_ridge(
            [matrix for fold_id, matrix in fold_sums.items() if fold_id != held_out]
        )
        for held_out in range(FOLDS + 1)
    ]


def predict(
    models: list[list[float] | None], feature_cols: Sequence[str], fold: Column
) -> Column:
    """Return each row's prediction from the model for its fold."""
    model = F.get(literal_array(models, "array<array<double>>"), fold)
    return sum(
        (model[i] * F.col(name) for i, name in enumerate(feature_cols, 1)),
        start=model[0],
    )


def _solve_ridge(fold_sums: list[np.ndarray]) -> list[float] | None:
    if not fold_sums:
        return None
    products = sum(fold_sums)
    penalty = np.diag([0.0] + [RIDGE] * (len(products) - 1))
    return np.linalg.solve(products[:, :-1] + penalty, products[:, -1]).tolist()
