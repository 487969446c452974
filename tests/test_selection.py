"""Feature selection against fits of every held-out passenger, one by one."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from skiffle.models.passengers import FEATURES, features_from, parse_lines
from skiffle.models.saved import LogisticModel
from skiffle.models.selection import Judged, best_of, select_features

SCHEMA = "line_id long, passenger_id long, label double, pclass double, sex_code double, age double"


def maximiser(x, y):
    """Coefficients by Newton steps with halving, or None if they run away or aren't unique."""
    if not len(y) or np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    value = lambda b: -np.logaddexp(0, (1 - 2 * y) * (x @ b)).sum()
    beta = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-(x @ beta)))
        step = np.linalg.lstsq((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p), rcond=None)[0]
        while value(beta + step) < value(beta) - 1e-12 and np.abs(step).max() > 1e-14:
            step = step / 2
        beta = beta + step
        if np.abs(x @ beta).max() > 30:
            return None
        if np.abs(step).max() < 1e-12:
            return beta
    return None


def by_refits(rows):
    ids, y = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    out = {}
    for size in (1, 2, 3):
        for places in combinations(range(3), size):
            x, total = np.array([[r[3 + j] for j in places] for r in rows], float), 0.0
            for gone in set(ids):
                beta = maximiser(x[ids != gone], y[ids != gone])
                if beta is None:
                    total = None
                    break
                total += np.logaddexp(0, (1 - 2 * y[ids == gone]) * (x[ids == gone] @ beta)).sum()
            out["+".join(FEATURES[j] for j in places)] = None if total is None else total / len(rows)
    return out


def made_up(seed, count):
    """Passengers invented for the test; some have several rows, which may disagree."""
    draw = random.Random(seed)
    rows = []
    for k in range(count):
        pclass, sex, age = float(draw.randint(1, 3)), float(draw.randint(0, 1)), float(draw.choice([0, 4, 22, 35.5, 71]))
        chance = 1 / (1 + np.exp(0.6 * pclass - 1.8 * sex))
        rows.append((k, draw.randint(0, count), float(draw.random() < chance), pclass, sex, age))
    return rows


def _check(spark, rows, path):
    found = {r.features: r for r in select_features(spark.createDataFrame(rows, SCHEMA), path).collect()}
    wanted = by_refits(rows)
    assert list(found) == list(wanted)
    for name, loss in wanted.items():
        assert found[name].log_loss == (None if loss is None else pytest.approx(loss, abs=1e-9)), name
    return found, wanted


@pytest.mark.parametrize("seed,count", [(1, 16), (3, 150)])
def test_matches_refits(spark, tmp_path, seed, count):
    rows = made_up(seed, count)
    found, wanted = _check(spark, rows, str(tmp_path / "model"))
    chosen = [name for name, r in found.items() if r.chosen]
    assert chosen == [min((n for n in wanted if wanted[n] is not None), key=wanted.get)]
    model = LogisticModel.load(spark, str(tmp_path / "model"))
    x, y = np.array([[r[3 + FEATURES.index(f)] for f in model.features] for r in rows]), np.array([r[2] for r in rows])
    assert "+".join(model.features) == chosen[0] and model.fitted_rows == count
    assert np.allclose(model.coefficients, maximiser(x, y), atol=1e-8)


def test_one_passenger_holds_the_fits_together(spark, tmp_path):
    """Without passenger 1, age is nought everywhere; without passenger 2, the classes are separable by class."""
    rows = [(1, 1, 1.0, 2.0, 1.0, 30.0), (2, 1, 0.0, 2.0, 1.0, 30.0), (3, 2, 0.0, 3.0, 1.0, 0.0)]
    rows += [(k, k, float(k % 2), 1.0, float(k % 3 > 0), 0.0) for k in range(4, 20)]
    found, _ = _check(spark, rows, str(tmp_path / "model"))
    assert found["age"].log_loss is None and found["pclass"].log_loss is not None


def test_nothing_to_choose_from(spark, tmp_path):
    for rows in ([], [(1, 1, 1.0, 2.0, 1.0, 30.0), (2, 1, 0.0, 2.0, 1.0, 30.0)]):
        found = select_features(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "model")).collect()
        assert len(found) == 7 and all(r.log_loss is None and not r.chosen for r in found)
    assert not (tmp_path / "model").exists()


def test_equal_losses_go_to_the_smaller_set_then_by_name():
    one, two, three = Judged(("pclass",), 0.5 + 5e-10), Judged(("age",), 0.5 + 9e-10), Judged(("pclass", "age"), 0.5)
    assert best_of([one, three, two]) is two
    assert best_of([one, Judged(("sex_code",), 0.4), Judged(("age",))]).features == ("sex_code",)


def test_stored_passengers(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/passenger_lines.parquet")
    _check(spark, [tuple(r[c] for c in ("line_id", "passenger_id", "label", *FEATURES)) for r in features_from(parse_lines(lines)).collect()], str(tmp_path / "m"))
