"""Passenger classifier jobs: parsing, features, folds, fits, scores and validation reports.

Each job reads the raw ``passenger_lines`` table (line id and CSV text) and
goes through :mod:`skiffle.models.passengers` for parsing, so every report
is computed from the same well-formed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiffle.models import validation as V
from skiffle.models.passengers import (
    FEATURES,
    features_from,
    load_rejects,
    load_typed,
    parse_lines,
    quarantined_lines,
    split_lines,
    tag_lines,
    unlabelled_lines,
)
from skiffle.models.saved import LogisticModel
from skiffle.models.selection import select_features
from skiffle.operators.relational import holdout_by_key
from skiffle.session import fresh_path
from skiffle.sources.csv import text_scan
from skiffle.sources.tables import read_table


# Each runner reads ``passenger_lines`` under ``tables_dir`` and applies the
# matching function of :mod:`skiffle.models.validation` or
# :mod:`skiffle.models.passengers`.


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passenger_lines")


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features_from(parse_lines(_lines(spark, tables_dir)))


def passenger_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store parsed passengers and quarantined lines from one pass; returns the passengers."""
    passengers, _ = split_lines(_lines(spark, tables_dir), fresh_path(spark, "tables", "passengers"))
    return passengers


def passenger_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantined_lines(_lines(spark, tables_dir))


def profile_file(spark: SparkSession, path: str) -> DataFrame:
    """What a delivered passenger file holds, before anything is loaded from it.

    One row per ``status`` (``ok``, ``header`` or the first failed check) with
    the number of its lines and the smallest of them as an example.
    """
    lines = text_scan(spark, path).select(F.lit(None).cast("bigint").alias("line_id"), F.col("value").alias("line"))
    return tag_lines(lines).groupBy("status").agg(F.count("*").alias("lines"), F.min("line").alias("example"))


def passenger_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all lines into a typed table, then list the fields whose values it lost."""
    return load_rejects(load_typed(_lines(spark, tables_dir), fresh_path(spark, "tables", "passenger_fields")))


def passenger_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir)


def passenger_fold_assignment(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = V.DEFAULT_SEED) -> DataFrame:
    return V.fold_assignment(_features(spark, tables_dir), k, seed)


def cv_fold_sizes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return V.fold_sizes(_features(spark, tables_dir), k)


def passenger_logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    fit, _ = V.full_fit(_features(spark, tables_dir))
    b = [float(x) for x in fit.coefficients]
    return spark.createDataFrame(
        [(fit.rows, *b)], "rows bigint, coef_pclass double, coef_sex double, coef_age double"
    )


def train_model(lines: DataFrame, model_path: str) -> None:
    """Fit the classifier on the passengers with a known outcome and store it at ``model_path``."""
    fit, _ = V.full_fit(features_from(parse_lines(lines)))
    LogisticModel(tuple(FEATURES), tuple(fit.coefficients), fit.rows).save(lines.sparkSession, model_path)


def forecast_outcomes(lines: DataFrame, model_path: str) -> DataFrame:
    """Score the passengers without a known outcome by the model stored at ``model_path``."""
    model = LogisticModel.load(lines.sparkSession, model_path)
    scored = model.score(features_from(unlabelled_lines(lines)))
    return scored.select("line_id", "passenger_id", "probability", "predicted")


def passenger_outcome_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and store the classifier, then forecast the open outcomes with the stored model."""
    lines, model_path = _lines(spark, tables_dir), fresh_path(spark, "models", "passenger_outcome")
    train_model(lines, model_path)
    return forecast_outcomes(lines, model_path)


def passenger_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.in_sample_scores(_features(spark, tables_dir))


def passenger_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.confusion_report(V.in_sample_patterns(_features(spark, tables_dir)), weight="w")


def passenger_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.roc_report(V.in_sample_patterns(_features(spark, tables_dir)), weight="w")


def cv_3fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.kfold_report(_features(spark, tables_dir), 3)


def cv_5fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.kfold_report(_features(spark, tables_dir), 5)


def cv_10fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.kfold_report(_features(spark, tables_dir), 10)


def cv_kfold_fold_results(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return V.kfold_rounds(_features(spark, tables_dir), k)


def cv_kfold_single_fold_train(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return V.kfold_report(_features(spark, tables_dir), k, train="single_fold")


def cv_weighted_class_metrics(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return V.kfold_weighted_metrics(_features(spark, tables_dir), k)


def cv_coefficient_spread(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """How stable the classifier is: per feature, the spread of its k round coefficients."""
    rounds = V.kfold_rounds(_features(spark, tables_dir), k)
    names = {"pclass": "coef_pclass", "sex_code": "coef_sex", "age": "coef_age"}
    long = rounds.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(c).alias("coef")) for f, c in names.items()])).alias("x")
    ).select("x.feature", "x.coef")
    return long.groupBy("feature").agg(
        F.min("coef").alias("min_coef"), F.max("coef").alias("max_coef"),
        F.avg("coef").alias("mean_coef"), F.stddev_samp("coef").alias("sd_coef"),
    )


def cv_unseen_class(spark: SparkSession, tables_dir: str, pclass: float = 3.0) -> DataFrame:
    """Whether the classifier carries over to a travel class that it has never seen.

    It is fitted on the passengers of all other classes and judged on those of ``pclass``.
    """
    unseen, others = holdout_by_key(_features(spark, tables_dir), "pclass", pclass)
    fit, _ = V.full_fit(others)
    return V.confusion_report(V.score_rows(unseen, fit.coefficients))


def cv_feature_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every set of features by leave-one-out, and store the best one's model for later scoring."""
    return select_features(_features(spark, tables_dir), fresh_path(spark, "models", "passenger_selected"))


def loo_heldout_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = V.loo_results_path(spark, tables_dir)
    return V.loo_heldout(_features(spark, tables_dir), path)


def loo_approx_one_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.loo_one_step(_features(spark, tables_dir))


def cv_leave_one_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.heldout_report(loo_heldout_probabilities(spark, tables_dir))


def cv_report_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3-, 5- and 10-fold and leave-one-out reports, parsing the lines once for all four.

    The fit on all rows starts the Newton steps of every round near its answer.
    """
    features = V._persist(_features(spark, tables_dir))
    prefit = V.full_fit(features)
    start = prefit[0].coefficients
    rows = [
        V.report_row("3fold", V.kfold_report(features, 3, start=start)),
        V.report_row("5fold", V.kfold_report(features, 5, start=start)),
        V.report_row("10fold", V.kfold_report(features, 10, start=start)),
        V.report_row(
            "loo", V.heldout_report(V.loo_heldout(features, V.loo_results_path(spark, tables_dir), prefit))
        ),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# ------------------------------------------------------------ reference SQL
# DuckDB statements over a view named passenger_lines.  Fields are taken as
# successive comma-led matches of a quoted or unquoted field; the fold hash is
# the first 8 hex digits of md5('17:id').

_SPLIT = r"""
WITH s AS (
  SELECT line_id, line,
         list_transform(regexp_extract_all(',' || line, ',((?:[^",]+|"[^"]*"|"[^"]*$)*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS f
  FROM passenger_lines),
ok AS (
  SELECT * FROM s
  WHERE f[1] <> 'PassengerId' AND len(f) >= 6 AND regexp_matches(f[1], '\A-?[0-9]+\z')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND f[2] IN ('0', '1') AND regexp_matches(f[3], '\A-?[0-9]+(\.[0-9]+)?\z')
    AND regexp_matches(f[6], '\A(-?[0-9]+(\.[0-9]+)?)?\z'))
"""

LINES_PARSE_SQL = _SPLIT + """
SELECT line_id, CAST(f[1] AS BIGINT) AS passenger_id, CAST(f[2] AS DOUBLE) AS label, CAST(f[3] AS DOUBLE) AS pclass,
       f[4] AS name, f[5] AS sex, CASE WHEN f[6] = '' THEN NULL ELSE CAST(f[6] AS DOUBLE) END AS age
FROM ok
"""

FEATURES_SQL = f"""
WITH p AS ({LINES_PARSE_SQL})
SELECT line_id, passenger_id, label, pclass, CASE WHEN sex = 'male' THEN 0.0 ELSE 1.0 END AS sex_code,
       coalesce(age, 0.0) AS age
FROM p
"""

FOLD_ASSIGNMENT_SQL = f"""
WITH p AS ({FEATURES_SQL})
SELECT DISTINCT passenger_id,
       CAST(CAST('0x' || substr(md5('17:' || CAST(passenger_id AS VARCHAR)), 1, 8) AS BIGINT) % 5 AS INTEGER) AS fold
FROM p
"""

FOLD_SIZES_SQL = f"""
WITH p AS ({FEATURES_SQL}),
f AS (SELECT CAST(CAST('0x' || substr(md5('17:' || CAST(passenger_id AS VARCHAR)), 1, 8) AS BIGINT) % 5 AS INTEGER) AS fold FROM p),
spine AS (SELECT CAST(range AS INTEGER) AS fold FROM range(5))
SELECT spine.fold, count(f.fold) AS test_rows, (SELECT count(*) FROM p) - count(f.fold) AS train_rows
FROM spine LEFT JOIN f USING (fold) GROUP BY spine.fold
"""

LINES_QUARANTINE_SQL = _SPLIT.replace("ok AS (", "unused AS (") + r"""
SELECT line_id, line, CASE
    WHEN len(f) < 6 THEN 'too_few_fields'
    WHEN NOT regexp_matches(f[1], '\A-?[0-9]+\z') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'bad_passenger_id'
    WHEN f[2] NOT IN ('0', '1') THEN 'bad_label'
    WHEN NOT regexp_matches(f[3], '\A-?[0-9]+(\.[0-9]+)?\z') THEN 'bad_class'
    WHEN NOT regexp_matches(f[6], '\A(-?[0-9]+(\.[0-9]+)?)?\z') THEN 'bad_age'
  END AS reason
FROM s
WHERE f[1] <> 'PassengerId' AND reason IS NOT NULL
"""


# Logistic fits in SQL: Newton steps from zero as a recursive CTE, one model per
# round m, each step solving the 3x3 system by Cramer's rule.  Twelve steps
# reach the maximiser to machine precision on these data.
_X = ["pclass", "sex_code", "age"]
NEWTON_STEPS = 12
_FOLD_SQL = "CAST(CAST('0x' || substr(md5('17:' || CAST(passenger_id AS VARCHAR)), 1, 8) AS BIGINT) % {k} AS INTEGER)"


def _det3(m: list[list[str]]) -> str:
    return (
        f"(({m[0][0]}) * (({m[1][1]}) * ({m[2][2]}) - ({m[1][2]}) * ({m[2][1]}))"
        f" - ({m[0][1]}) * (({m[1][0]}) * ({m[2][2]}) - ({m[1][2]}) * ({m[2][0]}))"
        f" + ({m[0][2]}) * (({m[1][0]}) * ({m[2][1]}) - ({m[1][1]}) * ({m[2][0]})))"
    )


def _newton_step_sql() -> list[str]:
    g = [f"s.g{i}" for i in range(3)]
    h = [[f"s.h{min(i, j)}{max(i, j)}" for j in range(3)] for i in range(3)]
    d = _det3(h)
    return [f"({_det3([[g[i] if c == j else h[i][c] for c in range(3)] for i in range(3)])}) / ({d})" for j in range(3)]


def _train_filter(train: str) -> str:
    if train == "all":
        return "TRUE"
    if train == "rest":
        return "fold <> it.m"
    if train == "single_fold":
        return "fold = CASE WHEN it.m = 0 THEN 1 ELSE 0 END"
    if train == "other_classes":
        return "pclass <> 3"
    raise ValueError(train)


def _fits_sql(k: int, train: str) -> str:
    """CTEs ``feats`` (with ``fold``) and ``coef(m, b0, b1, b2, train_rows)`` for rounds 0..k-1."""
    step = _newton_step_sql()
    sums = ", ".join(
        [f"sum((label - p) * {_X[i]}) AS g{i}" for i in range(3)]
        + [f"sum(p * (1 - p) * {_X[i]} * {_X[j]}) AS h{i}{j}" for i in range(3) for j in range(i, 3)]
    )
    where = _train_filter(train)
    return f"""
WITH RECURSIVE raw AS ({FEATURES_SQL}),
feats AS (SELECT *, {_FOLD_SQL.format(k=k)} AS fold FROM raw),
it(n, m, b0, b1, b2) AS (
  SELECT 0, CAST(range AS INTEGER), 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE FROM range({k})
  UNION ALL
  SELECT it.n + 1, it.m, it.b0 + {step[0]}, it.b1 + {step[1]}, it.b2 + {step[2]}
  FROM it, LATERAL (
    SELECT {sums}
    FROM (SELECT *, 1 / (1 + exp(-(it.b0 * pclass + it.b1 * sex_code + it.b2 * age))) AS p FROM feats WHERE {where})
  ) s
  WHERE it.n < {NEWTON_STEPS}),
coef AS (
  SELECT m, b0, b1, b2,
         (SELECT count(*) FROM feats, (SELECT it.m) AS it WHERE {where}) AS train_rows
  FROM it WHERE n = {NEWTON_STEPS})"""


def _scored_sql(k: int, train: str) -> str:
    """``_fits_sql`` plus ``scored``: each row under the model of its own fold (or the one model)."""
    fold_match = {"all": "TRUE", "other_classes": "feats.pclass = 3"}.get(train, "coef.m = feats.fold")
    return _fits_sql(k, train) + f""",
scored AS (
  SELECT feats.*, p AS probability, CASE WHEN p >= 0.5 THEN 1.0 ELSE 0.0 END AS predicted
  FROM (SELECT feats.*, coef.m, 1 / (1 + exp(-(coef.b0 * pclass + coef.b1 * sex_code + coef.b2 * age))) AS p
        FROM feats JOIN coef ON {fold_match}) feats)"""


_COUNTS = """
  count(*) FILTER (WHERE predicted = 1 AND label = 1) AS tp,
  count(*) FILTER (WHERE predicted = 0 AND label = 0) AS tn,
  count(*) FILTER (WHERE predicted = 1 AND label = 0) AS fp,
  count(*) FILTER (WHERE predicted = 0 AND label = 1) AS fn"""


def _per_fold_sql(k: int, train: str) -> str:
    """Per-round counts, label AUC and score AUC as CTE ``folds``."""
    return _scored_sql(k, train) + f""",
counts AS (SELECT m, {_COUNTS}, count(*) AS test_rows FROM scored GROUP BY m),
grouped AS (
  SELECT m, probability, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY m, probability),
credited AS (
  SELECT m, pos, neg,
         coalesce(sum(neg) OVER (PARTITION BY m ORDER BY probability ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM grouped),
aucp AS (
  SELECT m, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc_probability
  FROM credited GROUP BY m),
folds AS (
  SELECT coef.m AS fold, coef.train_rows, coalesce(counts.test_rows, 0) AS test_rows,
         coef.b0 AS coef_pclass, coef.b1 AS coef_sex, coef.b2 AS coef_age,
         coalesce(tp, 0) AS tp, coalesce(tn, 0) AS tn, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn,
         (CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) + CAST(tn AS DOUBLE) / NULLIF(tn + fp, 0)) / 2 AS auc,
         auc_probability
  FROM coef LEFT JOIN counts USING (m) LEFT JOIN aucp USING (m))"""


def kfold_report_sql(k: int, train: str = "rest") -> str:
    """One report row: counts summed over rounds, rates from the sums, AUCs averaged."""
    return _per_fold_sql(k, train) + f"""
SELECT tp, tn, fp, fn,
  CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0) AS precision,
  CAST(tp + tn AS DOUBLE) / NULLIF(tp + tn + fp + fn, 0) AS accuracy,
  auc,
  CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) AS tpr,
  CAST(fn AS DOUBLE) / NULLIF(tp + fn, 0) AS fnr,
  CAST(fp AS DOUBLE) / NULLIF(tn + fp, 0) AS fpr,
  CAST(tn AS DOUBLE) / NULLIF(tn + fp, 0) AS tnr,
  auc_probability
FROM (SELECT CAST(sum(tp) AS BIGINT) AS tp, CAST(sum(tn) AS BIGINT) AS tn, CAST(sum(fp) AS BIGINT) AS fp,
             CAST(sum(fn) AS BIGINT) AS fn, avg(auc) AS auc, avg(auc_probability) AS auc_probability FROM folds)
"""


CV_3FOLD_SQL = kfold_report_sql(3)
CV_5FOLD_SQL = kfold_report_sql(5)
CV_10FOLD_SQL = kfold_report_sql(10)
CV_KFOLD_SINGLE_FOLD_TRAIN_SQL = kfold_report_sql(3, "single_fold")

CV_KFOLD_FOLD_RESULTS_SQL = _per_fold_sql(5, "rest") + """
SELECT fold, train_rows, CAST(test_rows AS BIGINT) AS test_rows, coef_pclass, coef_sex, coef_age,
       CAST(tp AS BIGINT) AS tp, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       auc, auc_probability
FROM folds
"""

CV_WEIGHTED_CLASS_METRICS_SQL = _per_fold_sql(5, "rest") + """,
t AS (SELECT CAST(sum(tp) AS DOUBLE) AS tp, CAST(sum(tn) AS DOUBLE) AS tn, CAST(sum(fp) AS DOUBLE) AS fp,
             CAST(sum(fn) AS DOUBLE) AS fn FROM folds),
w AS (
  SELECT (tp + tn) / (tp + tn + fp + fn) AS accuracy,
         (tp + fn) / (tp + tn + fp + fn) AS w1, (tn + fp) / (tp + tn + fp + fn) AS w0,
         coalesce(tp / NULLIF(tp + fp, 0), 0) AS p1, coalesce(tn / NULLIF(tn + fn, 0), 0) AS p0,
         coalesce(tp / NULLIF(tp + fn, 0), 0) AS r1, coalesce(tn / NULLIF(tn + fp, 0), 0) AS r0,
         coalesce(fp / NULLIF(tn + fp, 0), 0) AS f1, coalesce(fn / NULLIF(tp + fn, 0), 0) AS f0
  FROM t)
SELECT accuracy, w1 * p1 + w0 * p0 AS weighted_precision, w1 * r1 + w0 * r0 AS weighted_tpr,
       w1 * f1 + w0 * f0 AS weighted_fpr, 1 - (w1 * r1 + w0 * r0) AS one_minus_tpr, 1 - (w1 * f1 + w0 * f0) AS one_minus_fpr
FROM w
"""

LOGISTIC_FIT_SQL = _fits_sql(1, "all") + """
SELECT train_rows AS rows, b0 AS coef_pclass, b1 AS coef_sex, b2 AS coef_age FROM coef
"""

SCORES_SQL = _scored_sql(1, "all") + """
SELECT line_id, passenger_id, label, probability, predicted FROM scored
"""

_CONFUSION = f""",
c AS (SELECT {_COUNTS} FROM scored)
SELECT tp, tn, fp, fn,
  CAST(tp + tn AS DOUBLE) / NULLIF(tp + tn + fp + fn, 0) AS accuracy,
  CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0) AS precision,
  CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) AS tpr,
  CAST(fn AS DOUBLE) / NULLIF(tp + fn, 0) AS fnr,
  CAST(fp AS DOUBLE) / NULLIF(tn + fp, 0) AS fpr,
  CAST(tn AS DOUBLE) / NULLIF(tn + fp, 0) AS tnr
FROM c
"""

CONFUSION_COUNTS_SQL = _scored_sql(1, "all") + _CONFUSION
UNSEEN_CLASS_SQL = _scored_sql(1, "other_classes") + _CONFUSION

ROC_AUC_SQL = _per_fold_sql(1, "all") + """
SELECT auc, auc_probability FROM folds
"""


def _loo_sql() -> str:
    """``_scored_sql`` of the full fit plus ``heldout``: each line scored by the refit without its id.

    Each distinct passenger id gets Newton steps started at the full fit, over
    the weighted patterns of all rows with that id's own lines at weight -1.
    """
    step = _newton_step_sql()
    sums = ", ".join(
        [f"sum(w * (label - p) * {_X[i]}) AS g{i}" for i in range(3)]
        + [f"sum(w * p * (1 - p) * {_X[i]} * {_X[j]}) AS h{i}{j}" for i in range(3) for j in range(i, 3)]
    )
    return _scored_sql(1, "all") + f""",
pat AS (SELECT label, pclass, sex_code, age, CAST(count(*) AS DOUBLE) AS w FROM feats GROUP BY ALL),
loo(n, pid, b0, b1, b2) AS (
  SELECT 0, ids.passenger_id, coef.b0, coef.b1, coef.b2 FROM (SELECT DISTINCT passenger_id FROM feats) ids, coef
  UNION ALL
  SELECT loo.n + 1, loo.pid, loo.b0 + {step[0]}, loo.b1 + {step[1]}, loo.b2 + {step[2]}
  FROM loo, LATERAL (
    SELECT {sums}
    FROM (SELECT *, 1 / (1 + exp(-(loo.b0 * pclass + loo.b1 * sex_code + loo.b2 * age))) AS p
          FROM (SELECT label, pclass, sex_code, age, w FROM pat
                UNION ALL
                SELECT label, pclass, sex_code, age, -1.0 AS w FROM feats WHERE passenger_id = loo.pid))
  ) s
  WHERE loo.n < {LOO_NEWTON_STEPS}),
heldout AS (
  SELECT line_id, passenger_id, label, p AS probability, CASE WHEN p >= 0.5 THEN 1.0 ELSE 0.0 END AS predicted
  FROM (SELECT f.*, 1 / (1 + exp(-(l.b0 * f.pclass + l.b1 * f.sex_code + l.b2 * f.age))) AS p
        FROM feats f JOIN loo l ON l.pid = f.passenger_id AND l.n = {LOO_NEWTON_STEPS}))"""


LOO_NEWTON_STEPS = 6

LOO_HELDOUT_SQL = _loo_sql() + """
SELECT line_id, passenger_id, label, probability, predicted FROM heldout
"""

LEAVE_ONE_OUT_SQL = _loo_sql() + f""",
c AS (SELECT {_COUNTS} FROM heldout),
grouped AS (
  SELECT probability, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM heldout GROUP BY probability),
credited AS (
  SELECT pos, neg,
         coalesce(sum(neg) OVER (ORDER BY probability ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM grouped),
aucp AS (
  SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc_probability
  FROM credited)
SELECT tp, tn, fp, fn,
  CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0) AS precision,
  CAST(tp + tn AS DOUBLE) / NULLIF(tp + tn + fp + fn, 0) AS accuracy,
  (CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) + CAST(tn AS DOUBLE) / NULLIF(tn + fp, 0)) / 2 AS auc,
  CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) AS tpr,
  CAST(fn AS DOUBLE) / NULLIF(tp + fn, 0) AS fnr,
  CAST(fp AS DOUBLE) / NULLIF(tn + fp, 0) AS fpr,
  CAST(tn AS DOUBLE) / NULLIF(tn + fp, 0) AS tnr,
  auc_probability
FROM c, aucp
"""

CV_REPORT_ALL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{run}' AS run, * FROM ({sql})"
    for run, sql in (("3fold", CV_3FOLD_SQL), ("5fold", CV_5FOLD_SQL), ("10fold", CV_10FOLD_SQL), ("loo", LEAVE_ONE_OUT_SQL))
)

CV_COEFFICIENT_SPREAD_SQL = _per_fold_sql(5, "rest") + """,
long AS (
  SELECT 'pclass' AS feature, coef_pclass AS coef FROM folds
  UNION ALL SELECT 'sex_code', coef_sex FROM folds
  UNION ALL SELECT 'age', coef_age FROM folds)
SELECT feature, min(coef) AS min_coef, max(coef) AS max_coef, avg(coef) AS mean_coef, stddev_samp(coef) AS sd_coef
FROM long GROUP BY feature
"""

FILE_PROFILE_SQL = _SPLIT.replace("ok AS (", "unused AS (") + r"""
SELECT CASE
    WHEN f[1] = 'PassengerId' THEN 'header'
    WHEN len(f) < 6 THEN 'too_few_fields'
    WHEN NOT regexp_matches(f[1], '\A-?[0-9]+\z') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'bad_passenger_id'
    WHEN f[2] NOT IN ('0', '1') THEN 'bad_label'
    WHEN NOT regexp_matches(f[3], '\A-?[0-9]+(\.[0-9]+)?\z') THEN 'bad_class'
    WHEN NOT regexp_matches(f[6], '\A(-?[0-9]+(\.[0-9]+)?)?\z') THEN 'bad_age'
    ELSE 'ok'
  END AS status, count(*) AS lines, min(line) AS example
FROM s GROUP BY status
"""

# Passengers whose outcome is '?' or empty, scored by the fit on all others.
OUTCOME_FORECAST_SQL = _fits_sql(1, "all") + r""",
split AS (
  SELECT line_id, list_transform(regexp_extract_all(',' || line, ',((?:[^",]+|"[^"]*"|"[^"]*$)*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS f
  FROM passenger_lines),
unknown AS (
  SELECT line_id, CAST(f[1] AS BIGINT) AS passenger_id, CAST(f[3] AS DOUBLE) AS pclass,
         CASE WHEN f[5] = 'male' THEN 0.0 ELSE 1.0 END AS sex_code, coalesce(TRY_CAST(f[6] AS DOUBLE), 0.0) AS age
  FROM split
  WHERE len(f) >= 6 AND f[2] IN ('?', '') AND regexp_matches(f[1], '\A-?[0-9]+\z')
    AND regexp_matches(f[3], '\A-?[0-9]+(\.[0-9]+)?\z') AND regexp_matches(f[6], '\A(-?[0-9]+(\.[0-9]+)?)?\z'))
SELECT line_id, passenger_id, p AS probability, CASE WHEN p >= 0.5 THEN 1.0 ELSE 0.0 END AS predicted
FROM (SELECT unknown.*, 1 / (1 + exp(-(b0 * pclass + b1 * sex_code + b2 * age))) AS p FROM unknown, coef)
"""

LOAD_REJECTS_SQL = _SPLIT + r""",
declared(field, place, pattern) AS (VALUES
  ('PassengerId', 1, '\A(-?[0-9]+)?\z'), ('Companions', 7, '\A(-?[0-9]+)?\z'), ('Dependents', 8, '\A(-?[0-9]+)?\z'),
  ('Outcome', 2, '\A(-?[0-9]+(\.[0-9]+)?)?\z'), ('Class', 3, '\A(-?[0-9]+(\.[0-9]+)?)?\z'),
  ('Age', 6, '\A(-?[0-9]+(\.[0-9]+)?)?\z'), ('Fare', 10, '\A(-?[0-9]+(\.[0-9]+)?)?\z'))
SELECT line_id, field, f[place] AS value FROM s, declared
WHERE f[1] <> 'PassengerId' AND (f[place] IS NULL OR NOT regexp_matches(f[place], pattern))
"""
