"""Passenger parsing, fits and validation schemes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skiffle.models import validation as V
from skiffle.models.logistic import FitError, fit_models
from skiffle.models.passengers import features_from, load_rejects, load_typed, parse_lines, quarantined_lines, split_lines
from skiffle.models.saved import LogisticModel
from skiffle.plans import passengers as P
from tests.oracle import assert_matches


@pytest.mark.parametrize(
    "job,sql",
    [
        (P.passenger_lines_parse, P.LINES_PARSE_SQL),
        (P.passenger_features, P.FEATURES_SQL),
        (P.passenger_fold_assignment, P.FOLD_ASSIGNMENT_SQL),
        (P.cv_fold_sizes, P.FOLD_SIZES_SQL),
        (P.passenger_lines_quarantine, P.LINES_QUARANTINE_SQL),
        (P.passenger_load_rejects, P.LOAD_REJECTS_SQL),
        (P.passenger_outcome_forecast, P.OUTCOME_FORECAST_SQL),
        (P.passenger_logistic_fit, P.LOGISTIC_FIT_SQL),
        (P.passenger_scores, P.SCORES_SQL),
        (P.passenger_confusion_counts, P.CONFUSION_COUNTS_SQL),
        (P.passenger_roc_auc, P.ROC_AUC_SQL),
        (P.cv_3fold, P.CV_3FOLD_SQL),
        (P.cv_5fold, P.CV_5FOLD_SQL),
        (P.cv_10fold, P.CV_10FOLD_SQL),
        (P.cv_kfold_fold_results, P.CV_KFOLD_FOLD_RESULTS_SQL),
        (P.cv_kfold_single_fold_train, P.CV_KFOLD_SINGLE_FOLD_TRAIN_SQL),
        (P.cv_weighted_class_metrics, P.CV_WEIGHTED_CLASS_METRICS_SQL),
        (P.loo_heldout_probabilities, P.LOO_HELDOUT_SQL),
        (P.cv_leave_one_out, P.LEAVE_ONE_OUT_SQL),
        (P.cv_report_all, P.CV_REPORT_ALL_SQL),
        (P.cv_unseen_class, P.UNSEEN_CLASS_SQL),
        (P.cv_coefficient_spread, P.CV_COEFFICIENT_SPREAD_SQL),
    ],
    ids=[
        "parse", "features", "folds", "fold_sizes", "quarantine", "rejects", "forecast", "fit", "scores", "confusion", "roc",
        "cv3", "cv5", "cv10", "fold_results", "single_fold", "weighted", "loo_heldout", "loo", "report_all", "unseen_class", "coef_spread",
    ],
)
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql)


def _lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows, start=1)), "line_id long, line string")


def test_parsing_rules(spark):
    # Made-up passenger lines for the test, covering quoting and malformed cases.
    rows = [
        "PassengerId,Outcome,Class,Name,Sex,Age",
        '1,0,3,"Doe, Mr. John",male,22,1',
        '2,1,1,"Roe, Mrs. Ann (""Annie"")",female,,0',
        '3,?,2,"Poe, Mr. X",male,30',
        '4,1,2,"Cut, Mr',
        '5,1,2,"Case, Mr. Y",Male,4.5',
        'x6,1,2,"Bad, Id",male,1',
        '7,1,2,"Bad, Age",male,old',
        "PassengerId,Outcome,Class,Name,Sex,Age",
    ]
    parsed = {r.line_id: r for r in parse_lines(_lines(spark, rows)).collect()}
    assert sorted(parsed) == [2, 3, 6]
    assert parsed[3].name == 'Roe, Mrs. Ann ("Annie")' and parsed[3].age is None
    feats = {r.line_id: r for r in features_from(parse_lines(_lines(spark, rows))).collect()}
    assert feats[2].sex_code == 0.0 and feats[6].sex_code == 1.0 and feats[3].age == 0.0
    bad = {r.line_id: r.reason for r in quarantined_lines(_lines(spark, rows)).collect()}
    assert bad == {4: "bad_label", 5: "too_few_fields", 7: "bad_passenger_id", 8: "bad_age"}


def _np_fit(x, y, iters=50):
    b = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ b))
        g = x.T @ (y - p)
        h = (x * (p * (1 - p))[:, None]).T @ x
        b = b + np.linalg.solve(h, g)
    return b


def test_fit_matches_numpy_newton(spark, sf_small):
    feats = P.passenger_features(spark, sf_small)
    fit, _ = V.full_fit(feats)
    pdf = feats.toPandas()
    b = _np_fit(pdf[["pclass", "sex_code", "age"]].to_numpy(float), pdf["label"].to_numpy(float))
    assert np.allclose(fit.coefficients, b, atol=1e-9)
    assert fit.rows == len(pdf)


def test_fit_agrees_with_mllib(spark, sf_small):
    from pyspark.ml.classification import LogisticRegression

    from skiffle.models.passengers import to_vectors

    feats = P.passenger_features(spark, sf_small)
    fit, _ = V.full_fit(feats)
    vec = to_vectors(feats)
    model = LogisticRegression(fitIntercept=False, regParam=0.0, tol=1e-10, maxIter=200).fit(vec)
    assert np.allclose(fit.coefficients, model.coefficients.toArray(), atol=1e-4)


def test_separable_data_fails_clearly(spark):
    df = spark.createDataFrame(
        [(0.0, 1.0, 0.0, 1.0, 5), (1.0, 1.0, 1.0, 1.0, 5), (0.0, 2.0, 0.0, 3.0, 5), (1.0, 2.0, 1.0, 3.0, 5)],
        "label double, pclass double, sex_code double, age double, w long",
    ).withColumn("model", F.lit(0))
    with pytest.raises(FitError):
        fit_models(df, ["pclass", "sex_code", "age"])


def test_all_zero_features_score_half_and_predict_one(spark):
    from skiffle.functions.scalar import round_half_up
    from skiffle.models.logistic import margin, sigmoid

    df = spark.createDataFrame([(0.0, 0.0, 0.0)], "pclass double, sex_code double, age double")
    r = df.select(sigmoid(margin(["pclass", "sex_code", "age"], [1.5, -2.0, 0.3])).alias("p")).select(
        "p", round_half_up("p").alias("pred")
    ).first()
    assert r.p == 0.5 and r.pred == 1.0


def test_kfold_rounds_obey_laws(spark, sf_small):
    feats = P.passenger_features(spark, sf_small)
    n = feats.count()
    rounds = V.kfold_rounds(feats, 5).orderBy("fold").collect()
    assert [r.fold for r in rounds] == list(range(5))
    assert sum(r.test_rows for r in rounds) == n
    for r in rounds:
        assert r.train_rows + r.test_rows == n
        assert r.tp + r.tn + r.fp + r.fn == r.test_rows
    # Coefficients equal a fit on exactly the training rows.
    folded = V.with_folds(feats, 5).where("fold <> 2").drop("fold")
    fit, _ = V.full_fit(folded)
    r2 = rounds[2]
    assert np.allclose(fit.coefficients, [r2.coef_pclass, r2.coef_sex, r2.coef_age], atol=1e-8)
    report = V.pooled_report(V.kfold_rounds(feats, 5)).first()
    assert report.tp + report.tn + report.fp + report.fn == n
    assert report.tpr + report.fnr == pytest.approx(1.0)


def test_single_fold_training_sizes(spark):
    # Folds of a chosen size: ids are picked so that their hash falls in the wanted fold.
    ids = spark.range(0, 3000).select(F.col("id").alias("passenger_id"))
    folded = ids.withColumn("fold", V.fold_of("passenger_id", 3)).toPandas()
    wanted = {0: 100, 1: 200, 2: 300}
    chosen = [int(i) for f, n in wanted.items() for i in folded[folded.fold == f].passenger_id[:n]]
    rng = np.random.default_rng(5)
    rows = [
        (i, i, float(rng.random() < 0.4), float(rng.integers(1, 4)), float(rng.integers(0, 2)), float(rng.integers(1, 80)))
        for i in chosen
    ]
    feats = spark.createDataFrame(rows, "line_id long, passenger_id long, label double, pclass double, sex_code double, age double")
    rest = {r.fold: r.train_rows for r in V.kfold_rounds(feats, 3).collect()}
    single = {r.fold: r.train_rows for r in V.kfold_rounds(feats, 3, train="single_fold").collect()}
    assert rest == {0: 500, 1: 400, 2: 300}
    assert single == {0: 200, 1: 100, 2: 100}


def test_folds_do_not_depend_on_partitioning(spark, sf_small):
    feats = P.passenger_features(spark, sf_small)
    a = V.fold_assignment(feats.coalesce(1), 5)
    b = V.fold_assignment(feats.repartition(7), 5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_score_auc_example(spark):
    from skiffle.models.metrics import score_auc

    df = spark.createDataFrame([(0.1, 0.0), (0.2, 0.0), (0.3, 1.0), (0.4, 1.0)], "probability double, label double")
    assert score_auc(df).first().auc_probability == 1.0
    scored = df.withColumn("predicted", F.lit(1.0))
    assert V.roc_report(scored).first().auc == 0.5


def test_exact_loo_matches_brute_force(spark, sf_tiny):
    feats = P.passenger_features(spark, sf_tiny)
    got = {r.line_id: r.probability for r in V.loo_heldout(feats).collect()}
    pdf = feats.toPandas()
    x = pdf[["pclass", "sex_code", "age"]].to_numpy(float)
    y = pdf["label"].to_numpy(float)
    for pid in pdf.passenger_id.unique()[:40]:
        keep = (pdf.passenger_id != pid).to_numpy()
        b = _np_fit(x[keep], y[keep])
        for i in np.where(~keep)[0]:
            p = 1 / (1 + np.exp(-x[i] @ b))
            assert got[int(pdf.line_id[i])] == pytest.approx(p, abs=1e-9)


def test_one_step_close_to_exact(spark, sf_small):
    feats = P.passenger_features(spark, sf_small)
    exact = {r.line_id: r.probability for r in V.loo_heldout(feats).collect()}
    approx = {r.line_id: r.probability for r in V.loo_one_step(feats).collect()}
    assert exact.keys() == approx.keys()
    assert max(abs(exact[k] - approx[k]) for k in exact) < 1e-3


def test_loo_report_auc_is_label_based(spark, sf_tiny):
    row = P.cv_leave_one_out(spark, sf_tiny).first()
    assert row.auc == pytest.approx((row.tpr + row.tnr) / 2)
    assert row.tp + row.tn + row.fp + row.fn == P.passenger_features(spark, sf_tiny).count()


@pytest.mark.parametrize(
    "counts,expected",
    [
        ((232, 468, 81, 110), (0.741214, 0.785634, 0.678363, 0.321637, 0.147541, 0.852459)),
        ((232, 476, 73, 110), (0.760656, 0.794613, 0.678363, 0.321637, 0.132969, 0.867031)),
        ((220, 488, 61, 122), (0.782918, 0.794613, 0.643275, 0.356725, 0.111111, 0.888889)),
        ((233, 468, 81, 109), (0.742038, 0.786756, 0.681287, 0.318713, 0.147541, 0.852459)),
    ],
)
def test_rates_from_known_counts(spark, counts, expected):
    from skiffle.models.metrics import with_rates

    df = spark.createDataFrame([counts], "tp long, tn long, fp long, fn long")
    r = with_rates(df).first()
    got = (r.precision, r.accuracy, r.tpr, r.fnr, r.fpr, r.tnr)
    assert [round(x, 6) for x in got] == list(expected)


def test_percentages_of_known_group_sizes(spark):
    from skiffle.operators.aggregates import group_percent

    sizes = {"a": 16973, "b": 2477, "c": 1901, "d": 1250, "e": 1184, "f": 132, "g": 83}
    df = spark.range(24000).select(
        F.when(F.col("id") < 16973, "a").when(F.col("id") < 19450, "b").when(F.col("id") < 21351, "c")
        .when(F.col("id") < 22601, "d").when(F.col("id") < 23785, "e").when(F.col("id") < 23917, "f")
        .otherwise("g").alias("race")
    )
    got = {r.race: (r["count"], r.percentage) for r in group_percent(df, "race", "race").collect()}
    assert {k: v[0] for k, v in got.items()} == sizes
    assert round(got["a"][1], 6) == 70.720833 and round(got["g"][1], 6) == 0.345833
    assert sum(v[1] for v in got.values()) == pytest.approx(100.0)


def test_text_around_quotes_and_odd_numbers(spark):
    # Made-up passenger lines for the test.
    rows = [
        '1,0,3,"Doe, J" Jr,male,22',
        '2,0,3,Mr. "Bob, Jr" Doe,male,22',
        '3,0,3,"Roe, A",male,NaN',
        '4,0,3,"Roe, B",male,Infinity',
        '5,0,NaN,"Roe, C",male,3',
        '6,0,3,Cut "off, x,male,3',
        '7,0,3,"Roe, D",male,22f',
        '8,0,3d,"Roe, E",male,3',
        '9,0,3,"Roe, F",male, 3',
    ]
    lines = _lines(spark, rows)
    assert {r.line_id: r.name for r in parse_lines(lines).collect()} == {1: '"Doe, J" Jr', 2: 'Mr. "Bob, Jr" Doe'}
    plan = parse_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_lines_are_split_in_one_pass(spark, tmp_path):
    # Made-up passenger lines for the test.
    rows = ["PassengerId,Outcome,Class,Name,Sex,Age", "1,0,3,A,male,22", "2,?,3,B,male,22", "3,1,1,C,female,", "short", "4,1,3d,D,male,2"]
    lines = _lines(spark, rows)
    passengers, quarantine = split_lines(lines, str(tmp_path / "split"))
    assert passengers.schema == parse_lines(lines).schema
    assert sorted(passengers.collect()) == sorted(parse_lines(lines).collect())
    assert sorted(quarantine.collect()) == sorted(quarantined_lines(lines).collect())
    assert [r.line_id for r in quarantine.orderBy("line_id").collect()] == [3, 5, 6]


def test_typed_load_lists_lost_values(spark, tmp_path):
    # Made-up passenger lines for the test.
    rows = [
        "PassengerId,Outcome,Class,Name,Sex,Age,Companions,Dependents,Ticket,Fare,Berth,Port",
        '1,0,3,"Doe, J",male,22.5,1,0,T 1,7.25,,S',
        '2,?,3,"Roe, A",male,22f,1.5, 3,T 2,"",,S',
        '-3,1,,"Roe, B",male,.5,,99999999999999999999,T 2,1e3,,S',
        "x",
    ]
    loaded = load_typed(_lines(spark, rows), str(tmp_path / "typed"))
    assert loaded.count() == 4 and loaded.where("line_id = 2").first().Age == 22.5
    got = {(r.line_id, r.field): r.value for r in load_rejects(loaded).collect()}
    missing = {(5, f): None for f in ("Outcome", "Class", "Age", "Companions", "Dependents", "Fare")}
    assert got == missing | {
        (3, "Outcome"): "?", (3, "Age"): "22f", (3, "Companions"): "1.5", (3, "Dependents"): " 3",
        (4, "Age"): ".5", (4, "Dependents"): "99999999999999999999", (4, "Fare"): "1e3", (5, "PassengerId"): "x",
    }


def test_file_profile(spark, tmp_path):
    # Made-up passenger lines for the test.
    lines = ["PassengerId,Outcome,Class,Name,Sex,Age", "2,1,3,Roe,male,4", "1,0,3,Doe,male,", "", "3,1,3,Poe,male,3d", "4,1"]
    (tmp_path / "part-1.csv").write_text("\n".join(lines[:3]) + "\n")
    (tmp_path / "part-2.csv").write_text("\n".join(lines[3:]))
    found = {tuple(r) for r in P.profile_file(spark, str(tmp_path)).collect()}
    assert found == {("header", 1, lines[0]), ("ok", 2, lines[2]), ("too_few_fields", 2, ""), ("bad_age", 1, lines[4])}


def test_stored_model_forecasts_open_outcomes(spark, sf_tiny, tmp_path):
    # Made-up passenger lines for the test: open outcomes, one of them twice, and lines with other faults too.
    rows = ['5,?,3,"Doe, J",male,30', "6,,1,Roe,female,", '5,?,3,"Doe, J",male,30', "7,?,x,Poe,male,3", "8,1,3,Known,male,3", "x,?,3,Poe,male,3"]
    lines, model = _lines(spark, rows), str(tmp_path / "model")
    P.train_model(spark.read.parquet(f"{sf_tiny}/passenger_lines.parquet"), model)
    b = P.passenger_logistic_fit(spark, sf_tiny).first()
    chance = lambda c, s, a: 1 / (1 + np.exp(-(c * b.coef_pclass + s * b.coef_sex + a * b.coef_age)))
    got = {r.line_id: (r.passenger_id, r.probability, r.predicted) for r in P.forecast_outcomes(lines, model).collect()}
    want = {1: (5, chance(3, 0, 30)), 2: (6, chance(1, 1, 0)), 3: (5, chance(3, 0, 30))}
    assert set(got) == set(want)
    for line, (passenger, p) in want.items():
        assert got[line] == (passenger, pytest.approx(p, abs=1e-12), float(p >= 0.5))
    # Another stored model gives other forecasts, so nothing but the stored one is used.
    LogisticModel(("pclass", "sex_code", "age"), (0.0, 0.0, 1.0), 1).save(spark, model)
    assert {r.line_id: r.probability > 0.9 for r in P.forecast_outcomes(lines, model).collect()} == {1: True, 2: False, 3: True}
    with pytest.raises(FitError):
        P.train_model(lines, str(tmp_path / "none"))


def test_loo_restart_refits_only_missing_slices(spark, sf_tiny, tmp_path, monkeypatch):
    feats = P.passenger_features(spark, sf_tiny)
    refit, calls = V._refit, []

    def stopping(*args):
        calls.append(1)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return refit(*args)

    results = str(tmp_path / "loo")
    sets = V._signatures(feats).select("sig").distinct().count()
    size = -(-sets // 3)
    monkeypatch.setattr(V, "_refit", stopping)
    with pytest.raises(KeyboardInterrupt):
        V.loo_models(feats, results, sets_per_slice=size)
    _, models = V.loo_models(feats, results, sets_per_slice=size)
    assert len(calls) == 4  # two finished, one stopped, and only that one again
    sliced = {r.sig: r.b0 for r in models.collect()}
    assert len(sliced) == sets
    whole = {r.sig: r.b0 for r in V.loo_models(feats)[1].collect()}
    assert sliced == pytest.approx(whole, abs=1e-11)


def test_loo_over_several_pattern_blocks(spark, sf_tiny, monkeypatch):
    feats = P.passenger_features(spark, sf_tiny)
    whole = {r.sig: r.b1 for r in V.loo_models(feats)[1].collect()}
    monkeypatch.setattr(V, "PATTERNS_PER_BLOCK", 20)
    monkeypatch.setattr(V, "MODELS_PER_GROUP", 15)
    # No error is allowed, so every model is fitted over the blocks.
    assert {r.sig: r.b1 for r in V.loo_models(feats, margin_error=-1.0)[1].collect()} == pytest.approx(whole, abs=1e-11)


def test_power_sums_give_the_fits_of_numpy(spark):
    from skiffle.models.holdout_series import power_sums, series_fits

    # Made-up passengers for the test; one of them holds a third of the rows, so its removal moves the fit far.
    rng = np.random.default_rng(6)
    n = 400
    x = np.column_stack([rng.integers(1, 4, n), rng.integers(0, 2, n), rng.integers(0, 80, n)]).astype(float)
    y = (rng.random(n) < 1 / (1 + np.exp(-(x @ [-0.8, 2.0, 0.01])))).astype(float)
    ids = np.where(np.arange(n) < n // 3, 0, np.arange(n) // 2)
    rows = [(int(k), int(ids[k]), y[k], *x[k]) for k in range(n)]
    feats = spark.createDataFrame([tuple(map(lambda v: v.item() if hasattr(v, "item") else v, r)) for r in rows], "line_id long, passenger_id long, label double, pclass double, sex_code double, age double")
    fit, patterns = V.full_fit(feats)
    sigs = V._signatures(feats)
    found = series_fits(V._distinct_sets(sigs), V.FEATURES, power_sums(patterns, V.FEATURES, fit.coefficients))
    errors = {r.passenger_id: r.error for r in sigs.join(found, "sig").collect()}
    assert errors.pop(0) > V.MARGIN_ERROR and np.mean([e <= V.MARGIN_ERROR for e in errors.values()]) > 0.8
    got = {r.line_id: r.probability for r in V.loo_heldout(feats).collect()}
    for passenger in set(ids):
        own = ids == passenger
        b = _np_fit(x[~own], y[~own])
        for k in np.flatnonzero(own):
            assert got[k] == pytest.approx(1 / (1 + np.exp(-x[k] @ b)), abs=1e-10)


def test_weighted_metrics_agree_with_mllib_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    from skiffle.models.metrics import confusion_counts, weighted_class_metrics

    # Made-up predictions for the test: 30 true positives, 50 true negatives, 8 false positives, 12 false negatives.
    rows = [(1.0, 1.0)] * 30 + [(0.0, 0.0)] * 50 + [(1.0, 0.0)] * 8 + [(0.0, 1.0)] * 12
    df = spark.createDataFrame(rows, "prediction double, label double").withColumnRenamed("prediction", "predicted")
    ours = weighted_class_metrics(confusion_counts(df)).first()
    ev = df.withColumnRenamed("predicted", "prediction")

    def metric(name):
        return MulticlassClassificationEvaluator(metricName=name).evaluate(ev)

    assert ours.accuracy == pytest.approx(metric("accuracy"))
    assert ours.weighted_precision == pytest.approx(metric("weightedPrecision"))
    assert ours.weighted_tpr == pytest.approx(metric("weightedTruePositiveRate"))
    assert ours.weighted_fpr == pytest.approx(metric("weightedFalsePositiveRate"))
