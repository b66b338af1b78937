"""Baseline risk model: feature matrix, folds, screens, a cross-validated stacked ensemble, scores.

The model matrix is long while it is built (one row per participant and feature, so imputation and
scaling are grouped aggregates) and becomes one ``array<double>`` column for fitting. Fitting follows
the usual two-level scheme: five outer folds give held-out predictions for evaluation; inside each
outer training set five inner folds give held-out predictions from which the ensemble weights are
learnt; the final model repeats the inner step on all training rows. Screens are refitted on every
training subset. Logistic and lasso candidates are fitted in batches (see ``glm``), and so are tree candidates
(see ``trees``).
"""

from __future__ import annotations

import hashlib
import sys
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialspark.functions.exprs import keyed_uniform
from trialspark.operators import glm, trees
from trialspark.operators.ranking import exact_percentiles, row_numbers
from trialspark.session import run_folder

# Tasks run NumPy code defined here; shipping this module's functions with the task (by value)
# means executors need only NumPy and pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Baseline covariates of the risk model, in model-matrix order. Region enters as dummies for
# regions 1 and 2 (region 0 is the reference level); sex codes other than 0 and 1 count as missing.
RACE_FEATURES = [
    "race_black", "race_asian", "race_natamer", "race_pacisl", "race_multiracial", "race_other",
    "race_not_reported", "race_unknown",
]
RISK_FEATURES = (
    ["age", "bmi", "sex", "high_risk_ind", "urm_for_subcohort_sampling", "ethnicity_hispanic"]
    + RACE_FEATURES
    + ["region_1", "region_2", "hiv_infection", "trial_stage"]
)
MAX_MISSING_SHARE = 0.05
MIN_CASES_PER_LEVEL = 3
N_FOLDS = 5
PVALUE_ALPHA = 0.1
PVALUE_MIN_VARS = 2
HIGHCOR_THRESHOLD = 0.9
LASSO_PATH = 8
LASSO_RATIO = 0.01
CANDIDATES = ["mean", "glm_top", "glm_pvalue", "glm_lasso", "glm_highcor", "lasso", "boosting", "forest"]
ENSEMBLES = ["ensemble", "discrete"]
PRED_CLIP = 1e-5
#: Least number of fits that run side by side; more where Spark has more cores.
PARALLEL_FITS = 8
TREE_BINS = 32
MIN_ROWS_PER_LEAF = 5


# ---------------------------------------------------------------------------------------------
# Cohort and model matrix
# ---------------------------------------------------------------------------------------------


def scoring_cohort(current: DataFrame, population: str = "bserostatus = 0") -> DataFrame:
    """Per-protocol participants of a population, given as an SQL condition, with outcome ``y`` and raw features."""
    c = current.where(F.col("perprotocol") == 1).where(population)
    feats = {
        "sex": F.when(F.col("sex").isin(0, 1), F.col("sex")),
        "region_1": (F.col("region") == 1).cast("int"),
        "region_2": (F.col("region") == 2).cast("int"),
    }
    out = c.withColumns(feats).withColumn("y", F.coalesce((F.col("event_ind_primary_d29") == 1).cast("int"), F.lit(0)))
    return out.select("ptid", F.col("trt").cast("int").alias("trt"), "y", *[F.col(f).cast("double").alias(f) for f in RISK_FEATURES])


def features_long(cohort: DataFrame, features=RISK_FEATURES) -> DataFrame:
    """(ptid, trt, y, feature, x) with nulls kept."""
    items = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("x")) for f in features]
    return cohort.select("ptid", "trt", "y", F.inline(F.array(*items)))


def value_counts(long: DataFrame) -> DataFrame:
    """(trt, feature, x) with the number of rows ``n`` and of cases ``y``: all that drops and scalers depend on."""
    return long.groupBy("trt", "feature", "x").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"))


def feature_drops(long: DataFrame, rows: Column | None = None) -> DataFrame:
    """(feature, reason) for features to drop: 'high_missing' (share of nulls above 5%), else
    'sparse_binary' (no values but 0 and 1, and at most 3 cases at one of them; a level that never occurs
    has none). ``long`` holds the rows that decide: those the model is trained on. ``rows`` says for how many
    a row of ``long`` stands."""
    rows = F.lit(1) if rows is None else rows
    per_level = long.where(F.col("x").isNotNull()).groupBy("feature", "x").agg(F.sum("y").alias("cases"))
    levels = per_level.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_levels"), F.min("cases").alias("min_cases"), F.bool_and(F.col("x").isin(0, 1)).alias("binary")
    )
    miss = long.groupBy("feature").agg((F.sum(F.when(F.col("x").isNull(), rows).otherwise(0)) / F.sum(rows)).alias("share_missing"))
    j = miss.join(levels, "feature", "left")
    reason = F.when(F.col("share_missing") > MAX_MISSING_SHARE, F.lit("high_missing")).when(
        F.col("binary") & ((F.col("n_levels") < 2) | (F.col("min_cases") <= MIN_CASES_PER_LEVEL)), F.lit("sparse_binary")
    )
    return j.select("feature", reason.alias("reason")).where(F.col("reason").isNotNull())


def scaler_params(counts: DataFrame) -> DataFrame:
    """Per (trt, feature) of ``value_counts``: median (for filling nulls), then mean and sample sd after filling."""
    g = ["trt", "feature"]
    med = exact_percentiles(counts, g, "x", [0.5], rows=F.col("n")).select(*g, F.col("value").alias("median")).checkpoint()
    filled = counts.join(F.broadcast(med), g).withColumn("x", F.coalesce("x", "median"))
    means = filled.groupBy(*g).agg((F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("mean"), F.sum("n").alias("_n"), (F.min("x") < F.max("x")).alias("_varies"))
    off = F.col("x") - F.col("mean")
    spread = filled.join(F.broadcast(means), g).groupBy(*g).agg(F.sum(F.col("n") * off * off).alias("_ss"))
    sd = F.when(F.col("_n") > 1, F.when(F.col("_varies"), F.sqrt(F.col("_ss") / (F.col("_n") - 1))).otherwise(0.0))
    return med.join(means, g).join(spread, g).select(*g, "median", "mean", sd.alias("sd"))


def scale_long(long: DataFrame, params: DataFrame) -> DataFrame:
    """(ptid, trt, y, feature, value): nulls filled with the arm median, then z-scored with the arm's
    mean and sd; a feature constant within an arm scores 0 there."""
    j = long.join(F.broadcast(params), ["trt", "feature"], "inner")
    x = F.coalesce(F.col("x"), F.col("median"))
    value = F.when(F.coalesce(F.col("sd"), F.lit(0.0)) > 0, (x - F.col("mean")) / F.col("sd")).otherwise(F.lit(0.0))
    return j.select("ptid", "trt", "y", "feature", value.alias("value"))


def to_matrix(scaled_long: DataFrame, features: list[str]) -> DataFrame:
    """(ptid, trt, y, x array in ``features`` order)."""
    pos = F.create_map(*[v for i, f in enumerate(features) for v in (F.lit(f), F.lit(i))])
    entries = F.collect_list(F.struct(F.element_at(pos, F.col("feature")).alias("i"), F.col("value").alias("v")))
    return scaled_long.groupBy("ptid", "trt", "y").agg(
        F.transform(F.array_sort(entries), lambda s: s["v"]).alias("x")
    )


def scaled_matrix(cohort: DataFrame, params: DataFrame, features: list[str]) -> DataFrame:
    """``to_matrix(scale_long(...))`` of a cohort, row by row: the parameters go to the rows, and no row is moved."""
    arms = params.groupBy("trt").agg(F.count("*").alias("_n"), *[F.max(F.when(F.col("feature") == f, F.struct("median", "mean", "sd"))).alias(f"_{f}") for f in features])

    def scaled(f: str) -> Column:
        arm = F.col(f"_{f}")
        return F.when(arm["sd"] > 0, (F.coalesce(F.col(f), arm["median"]) - arm["mean"]) / arm["sd"]).otherwise(F.lit(0.0))

    rows = cohort.join(F.broadcast(arms), "trt")
    return rows.select("ptid", "trt", "y", F.array(*[scaled(f) for f in features]).alias("x"))


# ---------------------------------------------------------------------------------------------
# Folds
# ---------------------------------------------------------------------------------------------


def stratified_folds(df: DataFrame, label: str = "y", v: int = N_FOLDS, seed: int = 42, tag: str = "fold",
                     group_cols=()) -> DataFrame:
    """Adds ``fold`` in 1..v: rows ranked at random within (group, label), dealt round-robin, so within
    each label the fold sizes differ by at most one."""
    g = list(group_cols)
    keyed = df.withColumn("_u", keyed_uniform(tag, *(g + ["ptid"]), seed=seed))
    ranked = row_numbers(keyed, g + [label], "_u", ["ptid"], out="_rn")
    return ranked.withColumn("fold", (F.pmod(F.col("_rn") - F.lit(1), F.lit(v)) + F.lit(1)).cast("int")).drop("_u", "_rn")


def fold_memberships(train: DataFrame, v: int = N_FOLDS, seed: int = 42) -> DataFrame:
    """Adds ``mem``: for outer set 0 (all rows) and each outer fold's training set 1..v, the row's
    stratified inner fold there, or 0 when the row is held out of that set. ``train`` is read several times."""
    sets = train.select("ptid", "y", "fold").withColumn("set", F.explode(F.sequence(F.lit(0), F.lit(v))))
    sets = sets.where((F.col("set") == 0) | (F.col("set") != F.col("fold")))
    inner = stratified_folds(sets, "y", v, seed, tag="inner", group_cols=["set"])
    mem = inner.groupBy("ptid").agg(*[F.max(F.when(F.col("set") == s, F.col("fold")).otherwise(0)).alias(f"_{s}") for s in range(v + 1)])
    return train.join(mem.select("ptid", F.array(*[f"_{s}" for s in range(v + 1)]).alias("mem")), "ptid", "inner")


# ---------------------------------------------------------------------------------------------
# Screens
# ---------------------------------------------------------------------------------------------


def average_ranks(values: list[float]) -> list[float]:
    order = sorted(range(len(values)), key=lambda i: values[i])
    ranks = [0.0] * len(values)
    i = 0
    while i < len(order):
        j = i
        while j + 1 < len(order) and values[order[j + 1]] == values[order[i]]:
            j += 1
        for k in range(i, j + 1):
            ranks[order[k]] = (i + j) / 2.0 + 1.0
        i = j + 1
    return ranks


def max_vars(n_cases: int) -> int:
    return max(20, n_cases // 20)


def screen_top(pvals: list[float], cap: int) -> list[int]:
    ranks = average_ranks(pvals)
    return [j for j, r in enumerate(ranks) if r <= cap]


def screen_pvalue(pvals: list[float], cap: int) -> list[int]:
    ranks = average_ranks(pvals)
    keep = [j for j, p in enumerate(pvals) if p <= PVALUE_ALPHA]
    if len(keep) < PVALUE_MIN_VARS:
        keep = [j for j, r in enumerate(ranks) if r <= PVALUE_MIN_VARS]
    return [j for j in keep if ranks[j] <= cap]


def screen_highcor(corr: np.ndarray, seed: int, names: list[str], pvals: list[float], cap: int) -> list[int]:
    """Features with no correlation above the threshold, plus one member of each such pair picked by
    a keyed coin; then the rank cap."""
    p = corr.shape[0]
    high = [(a, b) for a in range(p) for b in range(a + 1, p) if corr[a, b] > HIGHCOR_THRESHOLD]
    in_pair = {a for a, _ in high} | {b for _, b in high}
    keep = [j for j in range(p) if j not in in_pair]
    for a, b in high:
        h = int.from_bytes(hashlib.md5(f"{seed}:highcor:{names[a]}:{names[b]}".encode()).digest()[:8], "big")
        pick = a if h % 2 == 0 else b
        if pick not in keep:
            keep.append(pick)
    ranks = average_ranks(pvals)
    return sorted(j for j in keep if ranks[j] <= cap)


def univariate_pvalues(train: DataFrame, p: int, splits: list[tuple[int, int]], v_count: int) -> dict:
    """Wald p-value of each feature alone, per split: {(v, u): [p_0, ..., p_{p-1}]}."""
    fits, key = [], {}
    for s, (v, u) in enumerate(splits):
        for j in range(p):
            fid = s * p + j
            fits.append(glm.FitSpec(fid, v, u, [j]))
            key[fid] = ((v, u), j)
    glm.fit_logistic(train, fits, v_count)
    out = {sp: [1.0] * p for sp in splits}
    for f in fits:
        sp, j = key[f.fit_id]
        out[sp][j] = glm.wald_pvalue(f, 1)
    return out


# ---------------------------------------------------------------------------------------------
# Ensemble weights on held-out predictions
# ---------------------------------------------------------------------------------------------


def _project_simplex(a: np.ndarray) -> np.ndarray:
    u = np.sort(a)[::-1]
    css = np.cumsum(u)
    rho = np.nonzero(u * np.arange(1, len(a) + 1) > (css - 1))[0][-1]
    theta = (css[rho] - 1) / (rho + 1.0)
    return np.maximum(a - theta, 0.0)


def clip_logit(p):
    p = np.clip(p, PRED_CLIP, 1 - PRED_CLIP)
    return np.log(p / (1 - p))


# ---------------------------------------------------------------------------------------------
# Cross-validated ensemble
# ---------------------------------------------------------------------------------------------


@dataclass
class EnsembleResult:
    """Everything a scoring or reporting step needs from one cross-validated fit."""

    features: list[str]
    held_out: DataFrame  # (ptid, v, u, y, a column per candidate) held-out predictions of every fit
    weights: dict[int, np.ndarray]  # outer set -> candidate weights
    discrete: dict[int, str]  # outer set -> chosen candidate
    glm_fits: dict[tuple[str, int, int], glm.FitSpec] = field(default_factory=dict)
    tree_models: dict[tuple[str, int, int], object] = field(default_factory=dict)
    tree_bins: dict[int, list[float]] = field(default_factory=dict)
    means: dict[tuple[int, int], float] = field(default_factory=dict)
    lambdas: dict[int, float] = field(default_factory=dict)
    screens: dict[tuple[str, int, int], list[int]] = field(default_factory=dict)
    n_cases: int = 0

    @property
    def predictions(self) -> DataFrame:
        """The held-out predictions as (ptid, v, u, candidate, pred)."""
        names = [c for c in self.held_out.columns if c not in ("ptid", "v", "u", "y")]
        items = [F.struct(F.lit(n).alias("candidate"), F.col(n).alias("pred")) for n in names]
        return self.held_out.select("ptid", "v", "u", F.inline(F.array(*items)))


def _splits(v: int = N_FOLDS) -> list[tuple[int, int]]:
    return [(s, u) for s in range(v + 1) for u in range(v + 1)]


def tree_bins(train: DataFrame) -> dict[int, list[float]]:
    """Upper bounds of at most ``TREE_BINS`` equally full value ranges, per feature with more distinct values than that."""
    values = train.select(F.posexplode("x").alias("feature", "value"))
    many = values.distinct().groupBy("feature").count().where(F.col("count") > TREE_BINS).select("feature")
    shares = [i / TREE_BINS for i in range(1, TREE_BINS)]
    found: dict[int, list[float]] = {}
    for r in exact_percentiles(values.join(F.broadcast(many), "feature"), ["feature"], "value", shares).orderBy("feature", "p").collect():
        bounds = found.setdefault(r["feature"], [])
        if r["value"] not in bounds:
            bounds.append(r["value"])
    return found


def binned(x: Column, p: int, bins: dict[int, list[float]]) -> Column:
    """The ``p`` features of the array ``x``, those in ``bins`` as the number of their value range."""

    def number(j: int) -> Column:
        out = F.when(x[j] <= bins[j][0], F.lit(0.0))
        for i, bound in enumerate(bins[j][1:], 1):
            out = out.when(x[j] <= bound, F.lit(float(i)))
        return out.otherwise(F.lit(float(len(bins[j]))))

    return F.array(*[number(j) if j in bins else x[j] for j in range(p)])


def _tree_estimators(seed: int, n_rows: int):
    """The tree candidates with their settings, as MLlib names them."""
    shared = {"featuresCol": "features", "labelCol": "label", "weightCol": "weight", "seed": seed}
    return {
        "boosting": GBTClassifier(maxIter=20, maxDepth=2, stepSize=0.15, **shared),
        "forest": RandomForestClassifier(
            numTrees=100, featureSubsetStrategy="sqrt", maxDepth=6,
            minWeightFractionPerNode=min(MIN_ROWS_PER_LEAF / max(n_rows, 1), 0.49), **shared,
        ),
    }


def _side_by_side(spark: SparkSession) -> ThreadPoolExecutor:
    """Threads for fits of their own: while some wait for the next job, others keep the cores busy."""
    return ThreadPoolExecutor(max(PARALLEL_FITS, spark.sparkContext.defaultParallelism * 3 // 2))


def fit_trees(data: DataFrame, sizes: dict[tuple[int, int], int], seed: int):
    """Tree candidates on every split's training rows: ``{(candidate, v, u): model}``.

    ``data`` has ``y``, ``mem`` and the features as ``binned`` gives them. Trees only see in which of a few ranges a value lies, so participants alike in all ranges and in the outcome
    are one weighted row. Its weights, one per split, are counted in a single pass over ``data``; the fits then cost
    little more on many participants than on few. A forest draws such rows with replacement. ``sizes`` has each
    split's number of training rows. All splits are fitted together, boosting beside the forests.
    """

    def inside(v: int, u: int) -> Column:
        inner = F.element_at("mem", v + 1)
        return (inner > 0) & (inner != F.lit(u))

    names = [f"w_{v}_{u}" for v, u in sizes]
    counted = data.groupBy("binned", F.col("y").cast("double").alias("label")).agg(
        *[F.count_if(inside(v, u)).cast("double").alias(name) for (v, u), name in zip(sizes, names)]
    )
    alike = counted.select(F.xxhash64("binned", "label").alias("id"), "binned", "label", F.array(*names).alias("weights")).checkpoint()
    packed = trees.pack(alike, len(sizes))
    learners = [_tree_estimators(seed, n) for n in sizes.values()]
    boosting, forest = learners[0]["boosting"], learners[0]["forest"]
    least = [each["forest"].getMinWeightFractionPerNode() * n for each, n in zip(learners, sizes.values())]
    with ThreadPoolExecutor(2) as pool:
        fits = {
            "boosting": pool.submit(trees.fit_boosting, packed, boosting.getMaxIter(), boosting.getMaxDepth(), boosting.getStepSize()),
            "forest": pool.submit(trees.fit_forests, packed, forest.getNumTrees(), forest.getMaxDepth(), least, seed),
        }
    return {(name, *split): model for name, fit in fits.items() for split, model in zip(sizes, fit.result())}


def tree_probabilities(rows: DataFrame, models: dict[str, object]) -> DataFrame:
    """Adds each tree model's probability for the features in ``binned``, under the model's name."""
    if not models:
        return rows
    df = rows.withColumn("_features", array_to_vector("binned"))
    for name, model in models.items():
        model = model.copy().setFeaturesCol("_features").setProbabilityCol("_probability").setRawPredictionCol("").setPredictionCol("")
        df = model.transform(df).withColumn(name, vector_to_array("_probability").getItem(1)).drop("_probability")
    return df.drop("_features")


def cross_validate(train: DataFrame, features: list[str], corr: np.ndarray, seed: int = 42,
                   v: int = N_FOLDS, trees: bool = True) -> EnsembleResult:
    """Nested cross-validation of the candidate library on a prepared training frame.

    ``train`` has ptid, y, x, fold and mem (see ``fold_memberships``) and should be materialised.
    """
    spark = train.sparkSession
    p = len(features)
    v_count = v + 1
    splits = _splits(v)
    n_cases = int(train.agg(F.sum("y")).first()[0] or 0)
    cap = max_vars(n_cases)

    # candidate: mean
    means_rows = (
        train.select("y", F.posexplode("mem").alias("set", "inner"))
        .where(F.col("inner") > 0)
        .select("y", "set", "inner")
    )
    means = {}
    agg_rows = means_rows.groupBy("set", "inner").agg(F.sum("y").alias("sy"), F.count(F.lit(1)).alias("n")).collect()
    per_set = {}
    for r in agg_rows:
        per_set.setdefault(r["set"], []).append((r["inner"], r["sy"], r["n"]))
    for s, rows in per_set.items():
        tot_y, tot_n = sum(r[1] for r in rows), sum(r[2] for r in rows)
        means[(s, 0)] = tot_y / tot_n
        for inner, sy, n in rows:
            rest_n = tot_n - n
            means[(s, inner)] = (tot_y - sy) / rest_n if rest_n else 0.0

    # univariate p-values per split (top-k and p-value screens)
    pvals = univariate_pvalues(train, p, splits, v_count)

    # lasso path per split; penalty per outer set chosen by inner held-out deviance
    lmax = glm.lambda_max(train, v_count, splits, p)
    lasso_fits, lid = {}, 0
    path = {}
    for sp in splits:
        top = lmax.get(sp, 0.0) or 1e-6
        path[sp] = [top * (LASSO_RATIO ** (i / (LASSO_PATH - 1))) for i in range(LASSO_PATH)]
        for i, lam in enumerate(path[sp]):
            lasso_fits[(sp, i)] = glm.FitSpec(lid, sp[0], sp[1], list(range(p)), lam=lam)
            lid += 1
    glm.fit_logistic(train, list(lasso_fits.values()), v_count)
    loss_by_fit = glm.held_out_loss(train, [f for (sp, i), f in lasso_fits.items() if sp[1] > 0], v_count)
    chosen = {}
    for s in range(v + 1):
        totals = []
        for i in range(LASSO_PATH):
            totals.append(sum(loss_by_fit.get(lasso_fits[((s, u), i)].fit_id, 0.0) for u in range(1, v + 1)))
        chosen[s] = int(np.argmin(totals))
    lasso_at = {sp: lasso_fits[(sp, chosen[sp[0]])] for sp in splits}

    # logistic candidates on each split's screened features
    screens = {}
    names_idx = list(range(p))
    for sp in splits:
        pv = pvals[sp]
        screens[("glm_top", *sp)] = screen_top(pv, cap)
        screens[("glm_pvalue", *sp)] = screen_pvalue(pv, cap)
        nz = [j for j in names_idx if abs(lasso_at[sp].beta[j + 1]) > 1e-12]
        if len(nz) < PVALUE_MIN_VARS:
            ranks = average_ranks(pv)
            nz = sorted(set(nz) | {j for j, r in enumerate(ranks) if r <= PVALUE_MIN_VARS})
        screens[("glm_lasso", *sp)] = [j for j in nz if average_ranks(pv)[j] <= cap]
        screens[("glm_highcor", *sp)] = screen_highcor(corr, seed, features, pv, cap)
    glm_fits, fid = {}, 0
    for key, feats in screens.items():
        glm_fits[key] = glm.FitSpec(fid, key[1], key[2], feats)
        fid += 1
    glm.fit_logistic(train, list(glm_fits.values()), v_count)
    for sp in splits:
        glm_fits[("lasso", *sp)] = lasso_at[sp]

    tree_models, bins = {}, {}
    if trees:
        bins = tree_bins(train)
        train = train.withColumn("binned", binned(F.col("x"), p, bins)).checkpoint()
        sizes = {(s, u): sum(n for inner, _, n in per_set.get(s, []) if inner != u) for s, u in splits}
        tree_models = fit_trees(train, sizes, seed)

    cands = CANDIDATES if trees else [c for c in CANDIDATES if c not in ("boosting", "forest")]

    def held_out(s: int, u: int) -> DataFrame:
        """All candidates' predictions for the rows that split (s, u) leaves out."""
        rows = train.where(F.element_at("mem", s + 1) == u if u else F.col("fold") == s)
        rows = tree_probabilities(rows, {name: m for (name, *sp), m in tree_models.items() if sp == [s, u]})
        known = {name: glm.probability(f) for (name, *sp), f in glm_fits.items() if sp == [s, u]}
        known["mean"] = F.lit(float(means.get((s, u), 0.0)))
        return rows.select("ptid", F.lit(s).alias("v"), F.lit(u).alias("u"), "y", *[known.get(c, F.col(c)).alias(c) for c in cands])

    # the weights, the leaderboard and the scores all read these predictions: score each model once
    written = run_folder(spark, "fit_predictions")

    def write(split: tuple[int, int]) -> tuple[str, StructType]:
        path, rows = f"{written}/{split[0]}_{split[1]}", held_out(*split)
        rows.write.parquet(path)
        return path, rows.schema

    with _side_by_side(spark) as pool:
        parts = list(pool.map(write, [sp for sp in splits if sp != (0, 0)]))
    predicted = spark.read.schema(parts[0][1]).parquet(*[path for path, _ in parts])
    weights, discrete = _stack(predicted.where("u > 0"), cands, v)

    return EnsembleResult(
        features=features,
        held_out=predicted,
        weights=weights,
        discrete=discrete,
        glm_fits=glm_fits,
        tree_models=tree_models,
        tree_bins=bins,
        means=means,
        lambdas={s_: path[(s_, 0)][chosen[s_]] for s_ in range(v + 1)},
        screens=screens,
        n_cases=n_cases,
    )


def _ensemble_pass(zdf: DataFrame, plan: dict[int, list[np.ndarray]], k: int) -> dict[tuple[int, int], np.ndarray]:
    """For each outer set and each trial weight vector: [H (k*k), g (k), loss] over the set's rows."""
    frozen = {s: [np.asarray(w, dtype=float) for w in ws] for s, ws in plan.items()}
    keys = [(s, i) for s, ws in frozen.items() for i in range(len(ws))]

    def stats(batches):
        acc = {}
        for batch in batches:
            if not len(batch):
                continue
            sv, y = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            z = glm.matrix_of(batch.column(2))
            for s, ws in frozen.items():
                m = sv == s
                if not m.any():
                    continue
                zz, yy = z[m], y[m]
                for i, w in enumerate(ws):
                    eta = zz @ w
                    mu = 1 / (1 + np.exp(-eta))
                    h = zz.T @ (zz * (mu * (1 - mu))[:, None])
                    g = zz.T @ (mu - yy)
                    loss = float(np.sum(np.logaddexp(0, eta) - yy * eta))
                    part = keys.index((s, i))
                    acc[part] = acc.get(part, 0.0) + np.concatenate([h.ravel(), g, [loss]])
        yield glm._sum_batch(acc)

    found = zdf.select("v", "y", "z").mapInArrow(stats, glm._SUM_SCHEMA).toArrow()
    return {keys[part]: total for part, total in glm._totals(found.to_batches()).items()}


def stack_candidates(preds: DataFrame, train: DataFrame, cands: list[str], v: int = N_FOLDS, steps: int = 25):
    """Ensemble weights and the discrete choice per outer set, from inner held-out predictions ``ptid, v, u, candidate, pred``."""
    inner = preds.where(F.col("u") > 0).join(train.select("ptid", "y"), "ptid")
    return _stack(inner.groupBy("ptid", "v", "y").pivot("candidate", cands).agg(F.first("pred")).checkpoint(), cands, v, steps)


def _stack(wide: DataFrame, cands: list[str], v: int, steps: int = 25):
    """``stack_candidates`` on rows with ``v``, ``y`` and a column per candidate, which are read in every pass.

    The held-out matrix stays distributed: each pass sums, per outer set and per trial weight
    vector, the log loss with its gradient and Hessian on the executors (K x K numbers per trial).
    The first pass also scores each candidate alone (unit weight vectors), which gives the discrete
    choice. Later passes evaluate damped projected-Newton proposals and keep the best.
    """
    k = len(cands)
    ok_row = wide.groupBy("v").agg(*[F.count(F.col(c)).alias(c) for c in cands], F.count(F.lit(1)).alias("_n")).collect()
    ok = {r["v"]: np.array([r[c] == r["_n"] for c in cands]) for r in ok_row}

    def clip(c):
        return F.least(F.greatest(F.coalesce(F.col(c), F.lit(0.5)), F.lit(PRED_CLIP)), F.lit(1 - PRED_CLIP))

    zdf = wide.select(
        "v", F.col("y").cast("double").alias("y"), F.array(*[F.log(clip(c) / (1 - clip(c))) for c in cands]).alias("z")
    )
    sets = sorted(ok)
    eye = np.eye(k)
    start = {}
    for s in sets:
        idx = np.nonzero(ok[s])[0]
        w = np.zeros(k)
        if len(idx):
            w[idx] = 1.0 / len(idx)
        start[s] = w
    first = _ensemble_pass(zdf, {s: [start[s]] + [eye[j] for j in range(k)] for s in sets}, k)
    discrete, weights, cur, cur_loss, cur_stats = {}, {}, {}, {}, {}
    for s in sets:
        losses = np.array([first[(s, j + 1)][-1] if (s, j + 1) in first else np.inf for j in range(k)])
        losses[~ok[s]] = np.inf
        discrete[s] = cands[int(np.argmin(losses))]
        cur[s], cur_stats[s] = start[s], first.get((s, 0))
        cur_loss[s] = cur_stats[s][-1] if cur_stats[s] is not None else np.inf
    active = [s for s in sets if cur_stats[s] is not None and ok[s].any()]
    ts = [1.0, 0.5, 0.25, 0.1]
    for _ in range(steps):
        if not active:
            break
        plan = {}
        for s in active:
            vec = cur_stats[s]
            h = vec[: k * k].reshape(k, k)
            g = vec[k * k : k * k + k]
            idx = np.nonzero(ok[s])[0]
            hs, gs, ws = h[np.ix_(idx, idx)] + 1e-9 * np.eye(len(idx)), g[idx], cur[s][idx]
            step = 1.0 / max(float(np.linalg.eigvalsh(hs).max()), 1e-12)
            target = ws.copy()
            for _ in range(300):
                target = _project_simplex(target - step * (gs + hs @ (target - ws)))
            props = []
            for t in ts:
                w = np.zeros(k)
                w[idx] = ws + t * (target - ws)
                props.append(w)
            plan[s] = props
        res = _ensemble_pass(zdf, plan, k)
        still = []
        for s in active:
            best_i = min(range(len(ts)), key=lambda i: res[(s, i)][-1])
            best = res[(s, best_i)]
            if best[-1] < cur_loss[s] - 1e-9 * max(1.0, abs(cur_loss[s])):
                cur[s], cur_stats[s], cur_loss[s] = plan[s][best_i], best, best[-1]
                still.append(s)
        active = still
    for s in range(v + 1):
        weights[s] = cur.get(s, np.zeros(k))
        discrete.setdefault(s, cands[0])
    return weights, discrete


