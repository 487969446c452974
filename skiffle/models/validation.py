"""Cross-validation and leave-one-out validation of the no-intercept logistic classifier.

Rows are feature rows (``line_id``, ``passenger_id``, ``label``, ``pclass``,
``sex_code``, ``age``).  Every stage works on compressed patterns - one row
per distinct (fold or model, label, features) with its row count - so the
fits, the scoring and the metrics touch a table whose size is bounded by the
number of distinct feature combinations, not by the number of rows.

* k-fold: folds come from a seeded hash of the passenger id alone
  (:func:`fold_of`), so an id keeps its fold whatever the partitioning, order
  or other rows.  The k round models are fitted together by
  :func:`skiffle.models.logistic.fit_models`.
* Leave-one-out, exact: passengers whose lines form the same multiset of
  patterns share one held-out model.  Models close to the full fit come from
  power sums of the features (:mod:`skiffle.models.holdout_series`), at a cost
  linear in their number.  The few that lie further away are refitted by Newton
  steps over all patterns: groups of models are joined with blocks of patterns
  and the sums are added up per model.  Refits are stored slice by slice, so a
  restarted job only fits the slices that are missing.
* Leave-one-out, one step: a single Newton step from the full fit per
  passenger (influence approximation), computed with native column
  expressions and linear in the number of rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiffle.functions.scalar import round_half_up, seeded_bucket
from skiffle.models.holdout_series import PowerSums, power_sums, series_fits
from skiffle.models.logistic import FitError, ModelFit, compress, fit_models, margin, probability_of, sigmoid
from skiffle.models.metrics import confusion_counts, score_auc, weighted_class_metrics, with_rates
from skiffle.models.passengers import FEATURES
from skiffle.session import ensure_checkpoint_dir, fresh_path, path_exists, storage_path

DEFAULT_SEED = 17
REPORT_COLUMNS = [
    "tp", "tn", "fp", "fn", "precision", "accuracy", "auc", "tpr", "fnr", "fpr", "tnr", "auc_probability",
]
PATTERN = ["label", *FEATURES]
# Exact leave-one-out: groups of models meet blocks of patterns, which bounds the memory of a task.
PATTERNS_PER_BLOCK = 10_000
MODELS_PER_GROUP = 250
# Copies of each pattern block, so that the groups that meet it are spread over as many tasks.
MAX_LANES = 64
# Removal sets whose refits are written together.
SETS_PER_SLICE = 200_000
# Largest error in a row's margin that a held-out fit from power sums may have.
MARGIN_ERROR = 1e-10
# Features whose determinant is this small a part of the largest possible one count as collinear.
COLLINEAR = 1e-13


def fold_of(key: Column | str, k: int, seed: int = DEFAULT_SEED) -> Column:
    """Fold ``0..k-1`` from a hash of the seed and the key alone."""
    return F.pmod(seeded_bucket(seed, key), F.lit(k)).cast("int")


def with_folds(features: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    return features.withColumn("fold", fold_of("passenger_id", k, seed))


def fold_assignment(features: DataFrame, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per distinct passenger id with its fold."""
    return features.select("passenger_id").distinct().withColumn("fold", fold_of("passenger_id", k, seed))


def _persist(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def training_models(k: int, train: str) -> Column:
    """Models (rounds) whose training set holds a row of fold ``fold``.

    ``rest``: round i trains on every fold but i.  ``single_fold``: round 0
    trains on fold 1 alone and every other round on fold 0 alone.
    """
    fold = F.col("fold")
    if train == "rest":
        return F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: i != fold)
    if train == "single_fold":
        others = F.sequence(F.lit(1), F.lit(k - 1)) if k > 1 else F.array().cast("array<int>")
        return (
            F.when(fold == 1, F.array(F.lit(0)))
            .when(fold == 0, others)
            .otherwise(F.array().cast("array<int>"))
        )
    raise ValueError(f"unknown training scheme {train!r}")


def fold_sizes(features: DataFrame, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Test and training row counts of every round (training on all other folds)."""
    spark = features.sparkSession
    counts = with_folds(features, k, seed).groupBy("fold").agg(F.count(F.lit(1)).alias("test_rows"))
    spine = spark.range(k).select(F.col("id").cast("int").alias("fold"))
    out = spine.join(counts, "fold", "left").withColumn("test_rows", F.coalesce("test_rows", F.lit(0)).cast("bigint"))
    # The total is the sum over the k fold rows, so the input is read once.
    total = F.sum("test_rows").over(Window.partitionBy())
    return out.withColumn("train_rows", (total - F.col("test_rows")).cast("bigint")).select("fold", "test_rows", "train_rows")


def kfold_rounds(
    features: DataFrame, k: int, seed: int = DEFAULT_SEED, train: str = "rest", start: np.ndarray | None = None
) -> DataFrame:
    """Per-round detail: sizes, coefficients, confusion counts and AUCs of each fold.

    ``start`` (a fit on all rows) lets the round fits begin near their answer.
    """
    spark = features.sparkSession
    patterns = _persist(compress(with_folds(features, k, seed), ["fold", *PATTERN]))
    training = (
        patterns.select(F.explode(training_models(k, train)).alias("model"), *PATTERN, "w")
        .groupBy("model", *PATTERN)
        .agg(F.sum("w").alias("w"))
    )
    fits = fit_models(training, FEATURES, start=start)
    betas = {m: f.coefficients for m, f in fits.items()}
    scored = patterns.withColumn("probability", probability_of(F.col("fold"), betas, FEATURES)).withColumn(
        "predicted", round_half_up("probability")
    )
    counts = confusion_counts(scored, ["fold"], weight="w")
    aucs = score_auc(scored, ["fold"], weight="w")
    sizes = patterns.groupBy("fold").agg(F.sum("w").cast("bigint").alias("test_rows"))
    coef_rows = [
        (i, fits[i].rows if i in fits else 0, *(float(x) for x in betas.get(i, [None] * len(FEATURES))))
        for i in range(k)
    ]
    coefs = spark.createDataFrame(
        coef_rows, "fold int, train_rows bigint, coef_pclass double, coef_sex double, coef_age double"
    )
    out = (
        coefs.join(sizes, "fold", "left")
        .join(with_rates(counts).select("fold", "tp", "tn", "fp", "fn", "auc"), "fold", "left")
        .join(aucs, "fold", "left")
    )
    for c in ("test_rows", "tp", "tn", "fp", "fn"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out.select(
        "fold", "train_rows", "test_rows", "coef_pclass", "coef_sex", "coef_age",
        "tp", "tn", "fp", "fn", "auc", "auc_probability",
    )


def pooled_report(rounds: DataFrame) -> DataFrame:
    """Counts summed over rounds, rates from the sums, AUCs averaged over rounds (nulls skipped)."""
    sums = rounds.agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("tp", "tn", "fp", "fn")],
        F.avg("auc").alias("mean_auc"),
        F.avg("auc_probability").alias("auc_probability"),
    )
    return with_rates(sums).withColumn("auc", F.col("mean_auc")).select(*REPORT_COLUMNS)


def kfold_report(
    features: DataFrame, k: int, seed: int = DEFAULT_SEED, train: str = "rest", start: np.ndarray | None = None
) -> DataFrame:
    """One-row k-fold report (see :func:`kfold_rounds` and :func:`pooled_report`)."""
    return pooled_report(kfold_rounds(features, k, seed, train, start))


def kfold_weighted_metrics(features: DataFrame, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Class-weighted precision, TPR and FPR of the pooled k-fold predictions."""
    rounds = kfold_rounds(features, k, seed)
    sums = rounds.agg(*[F.sum(c).cast("bigint").alias(c) for c in ("tp", "tn", "fp", "fn")])
    return weighted_class_metrics(sums)


# ------------------------------------------------------------------ full fit


def full_fit(features: DataFrame) -> tuple[ModelFit, DataFrame]:
    """Fit on every row; returns the fit and the persisted pattern table."""
    patterns = _persist(compress(features, PATTERN))
    fit = fit_models(patterns.withColumn("model", F.lit(0)), FEATURES)[0]
    return fit, patterns


def score_rows(features: DataFrame, beta: np.ndarray) -> DataFrame:
    """Probability and predicted label of every row under one coefficient vector."""
    p = sigmoid(margin(FEATURES, [float(b) for b in beta]))
    return features.select("line_id", "passenger_id", "label", p.alias("probability")).withColumn(
        "predicted", round_half_up("probability")
    )


def in_sample_scores(features: DataFrame) -> DataFrame:
    fit, _ = full_fit(features)
    return score_rows(features, fit.coefficients)


def confusion_report(scored: DataFrame, weight: str | None = None) -> DataFrame:
    """Counts and rates of scored rows (or weighted patterns)."""
    return with_rates(confusion_counts(scored, weight=weight)).select(
        "tp", "tn", "fp", "fn", "accuracy", "precision", "tpr", "fnr", "fpr", "tnr"
    )


def roc_report(scored: DataFrame, weight: str | None = None) -> DataFrame:
    """Label-based and score-based AUC of scored rows (or weighted patterns)."""
    auc = with_rates(confusion_counts(scored, weight=weight)).select("auc")
    return auc.join(score_auc(scored, weight=weight), how="inner").select("auc", "auc_probability")


def in_sample_patterns(features: DataFrame) -> DataFrame:
    """The persisted (label, features) patterns with their weight, scored by the full fit.

    In-sample metrics only need each distinct pattern once with its row
    count, so they never read or parse the raw rows again.
    """
    fit, patterns = full_fit(features)
    p = sigmoid(margin(FEATURES, [float(b) for b in fit.coefficients]))
    return patterns.withColumn("probability", p).withColumn("predicted", round_half_up("probability"))


def heldout_report(heldout: DataFrame) -> DataFrame:
    """One report row from pooled held-out predictions."""
    counts = with_rates(confusion_counts(heldout))
    return counts.join(score_auc(heldout), how="inner").select(*REPORT_COLUMNS)


# ----------------------------------------------------------- leave one out


def _signatures(features: DataFrame) -> DataFrame:
    """Each passenger id with the key of its removal multiset (its patterns and their counts)."""
    per_id = features.groupBy("passenger_id", *PATTERN).agg(F.count(F.lit(1)).alias("c"))
    sig = per_id.groupBy("passenger_id").agg(
        F.sort_array(F.collect_list(F.struct(*PATTERN, "c"))).alias("removed")
    )
    return sig.withColumn("sig", F.sha2(F.to_json("removed"), 256))


def _distinct_sets(signatures: DataFrame) -> DataFrame:
    return signatures.groupBy("sig").agg(F.first("removed").alias("removed"))


def _triangle(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i, size)]


def _sum_terms(x: list[Column], residual: Column, curvature: Column) -> list[Column]:
    """One row's part of the gradient (``g``) and of the upper Hessian triangle (``h``)."""
    return [(residual * a).alias(f"g{i}") for i, a in enumerate(x)] + [
        (curvature * x[i] * x[j]).alias(f"h{i}{j}") for i, j in _triangle(len(x))
    ]


def _block_sums(features: Sequence[str]):
    """Gradient and Hessian sums of one group of models over one block of patterns, per row."""
    pairs = _triangle(len(features))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                x = np.column_stack([getattr(row, f"patterns_{f}") for f in features])
                y, w = np.asarray(row.patterns_label), np.asarray(row.patterns_w, float)
                b = np.column_stack([getattr(row, f"models_b{j}") for j in range(len(features))])
                p = 1.0 / (1.0 + np.exp(-(x @ b.T)))
                g = (x * w[:, None]).T @ (y[:, None] - p)
                products = np.column_stack([x[:, i] * x[:, j] for i, j in pairs])
                h = (products * w[:, None]).T @ (p * (1.0 - p))
                yield pd.DataFrame(
                    {"sig": row.models_sig}
                    | {f"g{i}": g[i] for i in range(len(features))}
                    | {f"h{i}{j}": h[k] for k, (i, j) in enumerate(pairs)}
                )

    return run


def _pattern_blocks(patterns: DataFrame, lanes: int, features: Sequence[str]) -> tuple[DataFrame, int]:
    """The patterns in blocks of bounded size, one copy per lane, and the number of blocks."""
    n = max(1, -(-patterns.count() // PATTERNS_PER_BLOCK))
    pattern = ["label", *features]
    block = F.pmod(F.xxhash64(*pattern), F.lit(n)).cast("int").alias("block")
    packed = patterns.select(block, F.struct(*pattern, "w").alias("p")).groupBy("block").agg(F.collect_list("p").alias("p"))
    columns = [F.col(f"p.{c}").alias(f"patterns_{c}") for c in [*pattern, "w"]]
    return _persist(packed.select("block", *columns)).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))), n


def _refit(
    sets: DataFrame,
    patterns: DataFrame,
    sums: PowerSums,
    tol: float,
    max_iter: int,
    margin_error: float = MARGIN_ERROR,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Held-out coefficients ``sig, b0, b1..`` of every removal set.

    They come from the power sums of the full fit where these are known to give
    all margins to within ``margin_error``.  The other sets, which move the fit
    far, are refitted over all patterns.
    """
    near = _persist(series_fits(sets, features, sums))
    close = F.col("error") <= margin_error
    fitted = near.where(close).drop("error")
    far = near.where(~close).select("sig")
    n_far = far.count()
    if not n_far:
        return fitted
    return fitted.unionByName(_refit_over_patterns(sets.join(far, "sig"), n_far, patterns, sums, tol, max_iter, features))


def _refit_over_patterns(
    sets: DataFrame, n_sets: int, patterns: DataFrame, start: PowerSums, tol: float, max_iter: int, features: Sequence[str]
) -> DataFrame:
    """Held-out coefficients ``sig, b0, b1..`` of every removal set, by Newton steps from the full fit.

    Groups of models meet blocks of patterns, and the sums are added up per
    model.  What a set removes enters the same sums with a minus sign.  A step
    that would change some row's margin by ``t`` is shortened to ``log(1 + t)``,
    so that steps from afar don't overshoot.
    """
    size = len(features)
    groups = -(-n_sets // MODELS_PER_GROUP)
    lanes = min(groups, MAX_LANES)
    blocks, n_blocks = _pattern_blocks(patterns, lanes, features)
    coef = [f"b{j}" for j in range(size)]
    sums = [f"g{i}" for i in range(size)] + [f"h{i}{j}" for i, j in _triangle(size)]
    state = sets.select("sig", "removed", *[F.lit(float(b)).alias(c) for b, c in zip(start.beta, coef, strict=True)])
    for _ in range(max_iter):
        group = F.pmod(F.xxhash64("sig"), F.lit(groups)).cast("int").alias("group")
        packed = state.select(group, F.struct("sig", *coef).alias("m")).groupBy("group").agg(F.collect_list("m").alias("m"))
        models = packed.select(
            F.pmod("group", F.lit(lanes)).alias("lane"),
            F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
            *[F.col(f"m.{c}").alias(f"models_{c}") for c in ["sig", *coef]],
        )
        schema = "sig string, " + ", ".join(f"{c} double" for c in sums)
        over_all = models.join(blocks, ["block", "lane"]).drop("block", "lane").mapInPandas(_block_sums(features), schema)
        gone = state.select("sig", *coef, F.explode("removed").alias("r"))
        x = [F.col(f"r.{f}") for f in features]
        p = sigmoid(sum((F.col(c) * a for c, a in zip(coef, x, strict=True)), F.lit(0.0)))
        count = -F.col("r.c").cast("double")
        removed = gone.select("sig", *_sum_terms(x, count * (F.col("r.label") - p), count * p * (F.lit(1.0) - p)))
        total = over_all.unionByName(removed).groupBy("sig").agg(*[F.sum(c).alias(c) for c in sums])
        h = [[F.col(f"h{min(i, j)}{max(i, j)}") for j in range(size)] for i in range(size)]
        step = F.array(*_solve(h, [F.col(f"g{i}") for i in range(size)])).alias("step")
        change = sum((F.abs(F.get("step", F.lit(j))) * F.lit(float(most)) for j, most in enumerate(start.largest)), F.lit(0.0))
        stepped = total.select("sig", step).withColumn("part", F.when(change > 0, F.log1p(change) / change).otherwise(F.lit(1.0)))
        moved = state.join(stepped, "sig").select(
            "sig", "removed", *[(F.col(c) + F.get("step", F.lit(j)) * F.col("part")).alias(c) for j, c in enumerate(coef)],
            F.array_max(F.transform("step", F.abs)).alias("moved"),
            F.exists("step", lambda s: s.isNull() | F.isnan(s)).alias("singular"),
        )
        state = _persist(moved)
        largest = F.greatest(*[F.abs(c) for c in coef]) if size > 1 else F.abs(coef[0])
        singular, moving = state.agg(F.count_if("singular"), F.count_if(F.col("moved") > tol * (F.lit(1.0) + largest))).first()
        if singular:
            raise FitError("a held-out fit has collinear features; no unique maximiser")
        if not moving:
            return state.select("sig", *coef)
    raise FitError("a held-out fit did not converge; the classes may be separable")


def loo_models(
    features: DataFrame,
    results_path: str | None = None,
    tol: float = 1e-9,
    max_iter: int = 50,
    sets_per_slice: int = SETS_PER_SLICE,
    prefit: tuple[ModelFit, DataFrame] | None = None,
    margin_error: float = MARGIN_ERROR,
) -> tuple[DataFrame, DataFrame]:
    """Exact held-out coefficients for every distinct removal multiset.

    Returns ``(signatures, models)``: each passenger id with its multiset key,
    and one coefficient row per key.  The multisets are refitted in slices of
    about ``sets_per_slice``, each written under ``results_path`` when it is
    done, so a restarted job refits only the slices that are missing.  Newton
    steps end when none moves a coefficient by more than ``tol``; as they
    converge quadratically, what is left is far smaller.  ``prefit`` is the
    result of :func:`full_fit` on the same rows, when the caller has it, and
    ``margin_error`` what a fit from power sums may be off in any row's margin.
    """
    spark = features.sparkSession
    fit, patterns = prefit if prefit is not None else full_fit(features)
    sigs = _persist(_signatures(features))
    sets = _persist(_distinct_sets(sigs))
    n_sets = sets.count()
    # Results belong to these very patterns and removal sets.
    marks = [
        df.agg(F.count("*"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)"))).first()
        for df, cols in ((patterns, [*PATTERN, "w"]), (sets, ["sig"]))
    ]
    slices = max(1, -(-n_sets // sets_per_slice))
    sums = power_sums(patterns, FEATURES, fit.coefficients)
    mark = hashlib.sha1(repr((slices, [tuple(map(str, m)) for m in marks])).encode()).hexdigest()[:12]
    root = f"{results_path}/fit-{mark}" if results_path else fresh_path(spark, "models", "loo")
    for k in range(slices):
        path = f"{root}/slice={k}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            continue
        part = sets.where(F.pmod(F.xxhash64(F.lit(1), "sig"), F.lit(slices)) == k)
        _refit(part, patterns, sums, tol, max_iter, margin_error).write.mode("append").parquet(path)
    schema = "sig string, " + ", ".join(f"b{j} double" for j in range(len(FEATURES))) + ", slice int"
    models = spark.read.schema(schema).parquet(root).drop("slice").dropDuplicates(["sig"])
    return sigs.select("passenger_id", "sig"), models


def loo_heldout(
    features: DataFrame, results_path: str | None = None, prefit: tuple[ModelFit, DataFrame] | None = None
) -> DataFrame:
    """Each line scored by the exact fit on all rows of other passenger ids."""
    sigs, models = loo_models(features, results_path, prefit=prefit)
    coef = [F.col(f"b{j}") for j in range(len(FEATURES))]
    joined = features.join(sigs, "passenger_id").join(models, "sig")
    p = sigmoid(margin(FEATURES, coef))
    return joined.select("line_id", "passenger_id", "label", p.alias("probability")).withColumn(
        "predicted", round_half_up("probability")
    )


def _determinant(m: list[list[Column]]) -> Column:
    if len(m) == 1:
        return m[0][0]
    terms = [m[0][j] * _determinant([row[:j] + row[j + 1 :] for row in m[1:]]) for j in range(len(m))]
    return sum((-t if j % 2 else t for j, t in enumerate(terms[1:], start=1)), terms[0])


def _solve(h: list[list[Column]], g: list[Column]) -> list[Column]:
    """Solve a small Hessian system per row with Cramer's rule, as column expressions; null where it is singular."""
    size = len(g)
    d = _determinant(h)
    most = math.prod((h[i][i] for i in range(1, size)), start=h[0][0])
    regular = F.when(d > most * F.lit(COLLINEAR), d)
    return [_determinant([[g[i] if c == j else h[i][c] for c in range(size)] for i in range(size)]) / regular for j in range(size)]


def loo_one_step(features: DataFrame) -> DataFrame:
    """Approximate held-out probabilities from one Newton step away from the full fit.

    For a passenger whose lines R are removed, the held-out coefficients are
    ``b - (H - H_R)^-1 g_R``, where ``H`` is the full Hessian at the full fit
    ``b`` and ``g_R``, ``H_R`` are the gradient and Hessian of R alone.  All
    of it is a per-passenger aggregate and a 3x3 solve in column expressions.
    """
    fit, patterns = full_fit(features)
    beta = fit.coefficients
    m = margin(FEATURES, [float(b) for b in beta])
    p = sigmoid(m)
    pq = p * (F.lit(1.0) - p)
    hess_full = patterns.agg(
        *[
            F.sum(F.col("w") * pq * F.col(a) * F.col(b)).alias(f"h{i}{j}")
            for i, a in enumerate(FEATURES)
            for j, b in enumerate(FEATURES)
        ]
    ).first()
    per_id = features.groupBy("passenger_id").agg(
        *[F.sum((F.col("label") - p) * F.col(a)).alias(f"g{i}") for i, a in enumerate(FEATURES)],
        *[
            F.sum(pq * F.col(a) * F.col(b)).alias(f"r{i}{j}")
            for i, a in enumerate(FEATURES)
            for j, b in enumerate(FEATURES)
        ],
    )
    h = [[F.lit(float(hess_full[f"h{i}{j}"])) - F.col(f"r{i}{j}") for j in range(3)] for i in range(3)]
    step = _solve(h, [F.col(f"g{i}") for i in range(3)])
    loo_coef = per_id.select(
        "passenger_id", *[(F.lit(float(beta[j])) - step[j]).alias(f"b{j}") for j in range(3)]
    )
    coef = [F.col(f"b{j}") for j in range(3)]
    joined = features.join(loo_coef, "passenger_id")
    prob = sigmoid(margin(FEATURES, coef))
    return joined.select("line_id", "passenger_id", "label", prob.alias("probability")).withColumn(
        "predicted", round_half_up("probability")
    )


# ------------------------------------------------------------------ helpers


def loo_results_path(spark: SparkSession, *inputs: str) -> str:
    tag = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return storage_path(spark, "models", f"loo-{tag}")


def report_row(run: str, report: DataFrame) -> DataFrame:
    return report.select(F.lit(run).alias("run"), *REPORT_COLUMNS)
