"""Logistic regression without intercept or penalty, fitted by Newton's method on Spark.

The data are first compressed into weighted patterns: one row per
(model, label, feature values) with the number of rows sharing it.  Each
Newton iteration is then one aggregation over the patterns that returns, for
every model at once, the gradient, the Hessian and the log-likelihood.  Only
those few numbers per model reach the driver, where a small linear system is
solved.  Fitting the k models of a cross-validation therefore takes the same
number of passes as fitting one.

The fit is the likelihood maximiser.  When none exists - features that are
collinear (singular Hessian) or classes that are separable (coefficients run
off to infinity) - :class:`FitError` says so instead of returning a number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class FitError(RuntimeError):
    """The logistic likelihood has no finite, unique maximiser."""


@dataclass(frozen=True)
class ModelFit:
    coefficients: np.ndarray
    rows: int
    iterations: int


def softplus(m: Column) -> Column:
    """``log(1 + exp(m))`` without overflow."""
    return F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m)))


def sigmoid(m: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def margin(features: Sequence[str], coef: Sequence[float] | Sequence[Column]) -> Column:
    terms = [F.col(f) * (c if isinstance(c, Column) else F.lit(float(c))) for f, c in zip(features, coef)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def per_model_coefficients(model: Column, fits: Mapping[int, np.ndarray], j: int) -> Column:
    """Coefficient ``j`` of the model named in column ``model``, as a literal map lookup."""
    pairs = []
    for m, beta in sorted(fits.items()):
        pairs += [F.lit(int(m)), F.lit(float(beta[j]))]
    return F.element_at(F.create_map(*pairs), model)


def probability_of(model: Column, fits: Mapping[int, np.ndarray], features: Sequence[str]) -> Column:
    """Fitted chance of label 1 for each row, using the coefficients of its model."""
    coef = [per_model_coefficients(model, fits, j) for j in range(len(features))]
    return sigmoid(margin(features, coef))


def _stat_columns(features: Sequence[str], label: str, weight: str) -> list[Column]:
    """Aggregates of one Newton step, reading coefficients from columns ``__b0``, ``__b1``..."""
    d = len(features)
    m = margin(features, [F.col(f"__b{j}") for j in range(d)])
    p = sigmoid(m)
    w = F.col(weight).cast("double")
    y = F.col(label)
    aggs = [F.sum(w).alias("n"), F.sum(w * (y * m - softplus(m))).alias("ll")]
    for i, fi in enumerate(features):
        aggs.append(F.sum(w * (y - p) * F.col(fi)).alias(f"g{i}"))
        for j in range(i, d):
            aggs.append(F.sum(w * p * (F.lit(1.0) - p) * F.col(fi) * F.col(features[j])).alias(f"h{i}{j}"))
    return aggs


def _stats(patterns: DataFrame, aggs: list[Column], betas: Mapping[int, np.ndarray], model: str, d: int):
    """Gradient, Hessian and log-likelihood of every model at its coefficients.

    The coefficients travel as a small table (one row per model, so its size
    is the number of models) joined by broadcast; the aggregate expressions
    are built once per fit and reused, so each step only ships that table.
    """
    spark = patterns.sparkSession
    table = spark.createDataFrame(
        [(int(m), *[float(x) for x in b]) for m, b in betas.items()],
        f"{model} int, " + ", ".join(f"__b{j} double" for j in range(d)),
    )
    rows = patterns.join(F.broadcast(table), model).groupBy(model).agg(*aggs).collect()
    out = {}
    for r in rows:
        g = np.array([r[f"g{i}"] for i in range(d)], dtype=float)
        h = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                h[i, j] = h[j, i] = r[f"h{i}{j}"]
        out[int(r[model])] = (float(r["n"]), float(r["ll"]), g, h)
    return out


def fit_models(
    patterns: DataFrame,
    features: Sequence[str],
    model: str = "model",
    label: str = "label",
    weight: str = "w",
    max_iter: int = 100,
    tol: float = 1e-10,
    max_coef: float = 1e4,
    start: np.ndarray | None = None,
) -> dict[int, ModelFit]:
    """Fit one logistic model per value of ``model`` over weighted patterns.

    ``patterns`` holds ``model`` (int), ``label`` (0/1), the feature columns
    and a row-count ``weight``; it should be small and persisted, since every
    iteration reads it once.  ``start`` (for example a fit on all rows) starts
    every model's Newton steps there instead of at zero; the maximiser is the
    same, it is only reached in fewer passes.
    """
    d = len(features)
    ids = sorted(int(r[0]) for r in patterns.select(model).distinct().collect())
    if not ids:
        raise FitError("no rows to fit")
    aggs = _stat_columns(features, label, weight)
    origin = np.zeros(d) if start is None else np.asarray(start, dtype=float)
    betas = {m: origin.copy() for m in ids}
    step = {m: np.zeros(d) for m in ids}
    last_ll = {m: -np.inf for m in ids}
    done: dict[int, ModelFit] = {}
    for it in range(1, max_iter + 1):
        stats = _stats(patterns, aggs, betas, model, d)
        for m in [m for m in ids if m not in done]:
            n, ll, g, h = stats[m]
            if ll < last_ll[m] - 1e-12 * max(1.0, abs(last_ll[m])) and np.max(np.abs(step[m])) > tol:
                # The full step overshot; retreat halfway and evaluate again.
                step[m] = step[m] / 2.0
                betas[m] = betas[m] - step[m]
                continue
            last_ll[m] = ll
            try:
                if np.linalg.cond(h) > 1e13:
                    raise np.linalg.LinAlgError("singular")
                delta = np.linalg.solve(h, g)
            except np.linalg.LinAlgError as exc:
                if np.max(np.abs(betas[m])) > max_coef / 10:
                    raise FitError(f"model {m}: the classes are separable; no finite maximiser") from exc
                raise FitError(f"model {m}: features are collinear; the maximiser is not unique") from exc
            betas[m] = betas[m] + delta
            step[m] = delta
            if np.max(np.abs(betas[m])) > max_coef:
                raise FitError(f"model {m}: coefficients diverge; the classes are separable")
            if np.max(np.abs(delta)) <= tol * (1.0 + np.max(np.abs(betas[m]))):
                done[m] = ModelFit(betas[m].copy(), int(round(n)), it)
        if len(done) == len(ids):
            break
    missing = [m for m in ids if m not in done]
    if missing:
        raise FitError(f"models {missing} did not converge in {max_iter} iterations; the classes may be separable")
    return done


def compress(rows: DataFrame, keys: Sequence[str], weight: str = "w") -> DataFrame:
    """Collapse identical rows into weighted patterns."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(weight))
