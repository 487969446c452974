"""Held-out logistic fits from power sums, at a cost that does not depend on the number of rows.

Leaving out a few rows moves the coefficients only a little.  Around the fit on
all rows, the sums that a Newton step needs are a power series in that move,
whose factors are sums of feature products over the data.  They are added up
once.  After that each held-out fit only takes these factors and the rows it
leaves out, so the work is linear in the number of fits.

The series is cut after :data:`ORDER` terms.  The logistic function is bounded
by 1.1 within distance 2 of the real line, so its k-th term is at most
``1.1 (t / 2)**k`` for a change ``t`` of the margin; what is cut off is bounded
by that, and every fit comes with a bound on the error of its margins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 8
STEPS = 30


def _exponents(size: int, degree: int) -> list[tuple[int, ...]]:
    """Exponents of all products of ``size`` features with the given degree."""
    return [e for e in product(range(degree + 1), repeat=size) if sum(e) == degree]


def _slopes(p: np.ndarray, order: int) -> list[np.ndarray]:
    """The logistic function's derivatives of order 1 to ``order``, divided by k!, where its value is ``p``."""
    out, poly = [], np.polynomial.Polynomial([0, 1])
    for k in range(1, order + 1):
        poly = poly.deriv() * np.polynomial.Polynomial([0, 1, -1])
        out.append(poly(p) / math.factorial(k))
    return out


@dataclass(frozen=True)
class PowerSums:
    """Sums over all rows at the coefficients ``beta`` of their fit."""

    beta: np.ndarray
    gradient: np.ndarray
    #: For each order k the sums of feature products of degree k + 1, weighted by the k-th slope.
    moments: list[np.ndarray]
    largest: np.ndarray
    absolute: np.ndarray


def power_sums(patterns: DataFrame, features: Sequence[str], beta: np.ndarray, order: int = ORDER) -> PowerSums:
    """Add up the factors of the series over weighted ``patterns`` (``label``, features, ``w``) in one pass."""
    size = len(features)
    exponents = [_exponents(size, k + 1) for k in range(1, order + 1)]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, w = batch[list(features)].to_numpy(float), batch["w"].to_numpy(float)
            p = 1 / (1 + np.exp(-(x @ beta)))
            powers = [np.ones_like(x)]
            for _ in range(order + 1):
                powers.append(powers[-1] * x)
            sums = [*((w * (batch["label"].to_numpy(float) - p)) @ x), *(w @ np.abs(x))]
            for slope, products in zip(_slopes(p, order), exponents, strict=True):
                sums += [(w * slope) @ math.prod(powers[e][:, j] for j, e in enumerate(exp)) for exp in products]
            largest = np.abs(x).max(axis=0)
            yield pd.DataFrame({"place": np.arange(len(sums) + size), "total": [*sums, *largest]})

    parts = patterns.select("label", *features, "w").mapInPandas(partial, "place int, total double")
    rows = parts.groupBy("place").agg(F.sum("total").alias("total"), F.max("total").alias("largest")).orderBy("place").collect()
    totals = np.array([r.total for r in rows])
    ends = np.cumsum([size, size, *map(len, exponents)])
    gradient, absolute, *moments = np.split(totals[: ends[-1]], ends[:-1])
    return PowerSums(np.asarray(beta, float), gradient, moments, np.array([r.largest for r in rows[ends[-1] :]]), absolute)


def _series_terms(size: int, order: int) -> list[list[tuple[float, tuple[int, ...], np.ndarray]]]:
    """Per order: factor and exponents of each product of moves, and the places of its moments.

    Products of degree k belong to the gradient and have a place per feature,
    those of degree k - 1 to the curvature and have one per pair of features.
    """
    out = []
    unit = np.eye(size, dtype=int)
    for k in range(1, order + 1):
        place = {e: i for i, e in enumerate(_exponents(size, k + 1))}
        terms = []
        for degree in (k, k - 1):
            for exp in _exponents(size, degree):
                factor = math.factorial(degree) / math.prod(map(math.factorial, exp))
                if degree == k:
                    at = np.array([place[tuple(exp + unit[i])] for i in range(size)])
                else:
                    at = np.array([[place[tuple(exp + unit[i] + unit[j])] for j in range(size)] for i in range(size)])
                terms.append((factor, exp, at))
        out.append(terms)
    return out


def _solve(sums: PowerSums, terms, owner: np.ndarray, x: np.ndarray, y: np.ndarray, count: np.ndarray, fits: int) -> tuple[np.ndarray, np.ndarray]:
    """Moves of the coefficients and error bounds of their margins, for ``fits`` fits without the rows they own."""
    size, order = len(sums.beta), len(sums.moments)
    move = np.zeros((fits, size))
    settled = np.zeros(fits, bool)
    for _ in range(STEPS):
        powers = [np.ones_like(move)]
        for _ in range(order):
            powers.append(powers[-1] * move)
        gradient, curvature = np.tile(sums.gradient, (fits, 1)), np.zeros((fits, size, size))
        for k, (moments, parts) in enumerate(zip(sums.moments, terms, strict=True), start=1):
            for factor, exp, at in parts:
                value = factor * math.prod(powers[e][:, j] for j, e in enumerate(exp))
                if at.ndim == 1:
                    gradient -= value[:, None] * moments[at]
                else:
                    curvature += k * value[:, None, None] * moments[at]
        p = 1 / (1 + np.exp(-((sums.beta + move[owner]) * x).sum(axis=1)))
        np.add.at(gradient, owner, -(count * (y - p))[:, None] * x)
        np.add.at(curvature, owner, -(count * p * (1 - p))[:, None, None] * x[:, :, None] * x[:, None, :])
        sound = np.linalg.cond(curvature) < 1e12
        step = np.zeros_like(move)
        step[sound] = np.linalg.solve(curvature[sound], gradient[sound][:, :, None])[:, :, 0]
        settled = sound & ((np.abs(step) * sums.largest).sum(axis=1) <= 1e-12)
        move = np.where(sound[:, None], np.clip(move + step, -1e3, 1e3), move)
        if settled.all():
            break
    change = (np.abs(move) * sums.largest).sum(axis=1)
    error = np.full(fits, np.inf)
    near = settled & (change < 1)
    if near.any():
        cut = 1.1 * (change[near] / 2) ** (order + 1) / (1 - change[near] / 2)
        # Twice, as the curvature between the two solutions can be smaller than at this one.
        off = 2 * np.abs(np.linalg.inv(curvature[near])) @ sums.absolute * cut[:, None]
        error[near] = off @ sums.largest
    return move, error


def series_fits(sets: DataFrame, features: Sequence[str], sums: PowerSums) -> DataFrame:
    """``sig, b0, b1.., error`` of the fit without each removal set; ``error`` bounds that of any row's margin.

    ``sets`` has ``sig`` and ``removed``, a list of patterns with their count ``c``.
    A set whose removal moves the fit too far for the series has an infinite error.
    """
    terms = _series_terms(len(features), len(sums.moments))
    columns = ["label", *features, "c"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            owner = np.repeat(np.arange(len(batch)), batch["label"].map(len))
            y, *x, count = (np.concatenate(batch[c].to_numpy()).astype(float) for c in columns)
            move, error = _solve(sums, terms, owner, np.column_stack(x), y, count, len(batch))
            yield pd.DataFrame({"sig": batch["sig"]} | {f"b{j}": b for j, b in enumerate((sums.beta + move).T)} | {"error": error})

    schema = "sig string, " + ", ".join(f"b{j} double" for j in range(len(features))) + ", error double"
    return sets.select("sig", *[F.col(f"removed.{c}").alias(c) for c in columns]).mapInPandas(run, schema)
