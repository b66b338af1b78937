"""Baseline risk-score jobs: model matrix, screens, folds, the cross-validated ensemble, its
leaderboard and explanation, scores for new cohorts, reuse of an earlier run, score densities."""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialspark.operators import glm
from trialspark.operators import risk as rk
from trialspark.operators.ranking import exact_percentiles, value_prefix_sums
from trialspark.operators.stats import _auc_sums
from trialspark.operators.trees import TreeModel
from trialspark.plans.common import current
from trialspark.session import run_folder
from trialspark.sources.tables import read_table

PLACEBO = 0
SERONEGATIVE = "bserostatus = 0"
#: Ranks of up to this many distinct values of a feature are sent to all tasks.
BROADCAST_VALUES = 100_000


# ---------------------------------------------------------------------------------------------
# Model matrix
# ---------------------------------------------------------------------------------------------


class RiskInputs:
    """Cohort, drops, kept features, per-arm scalers and the scaled matrix of one scoring run."""

    def __init__(self, cur: DataFrame, population: str = SERONEGATIVE):
        # The cohort and the scalers are reread by every later step; checkpointing them keeps each
        # step's plan short and lets a lost executor recompute from here, not from the raw extract.
        self.cohort = rk.scoring_cohort(cur, population).checkpoint()
        long = rk.features_long(self.cohort)
        counts = rk.value_counts(long).checkpoint()
        # vaccinees never decide which features the model sees
        self.drops = rk.feature_drops(counts.where(F.col("trt") == PLACEBO), F.col("n"))
        dropped = {r["feature"] for r in self.drops.collect()}
        self.features = [f for f in rk.RISK_FEATURES if f not in dropped]
        kept = F.col("feature").isin(*self.features) if self.features else F.lit(False)
        self.params = rk.scaler_params(counts.where(kept)).checkpoint()
        self.scaled_long = rk.scale_long(long.where(kept), self.params)


def prepare_risk_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Model matrix of the scoring cohort in long form; writes the drop report and per-arm scalers."""
    inp = RiskInputs(current(spark, root))
    out = out or run_folder(spark, "risk_features")
    inp.drops.write.mode("errorifexists").parquet(os.path.join(out, "dropped_features"))
    inp.params.write.mode("errorifexists").parquet(os.path.join(out, "scalers"))
    return inp.scaled_long.select("ptid", "feature", "trt", "value")


def _training_frame(inp: RiskInputs, seed: int) -> DataFrame:
    """Placebo rows as (ptid, y, x, fold, mem), checkpointed: every fit pass rereads it.

    They are sorted, since a forest draws its samples by the place of a row.
    """
    mat = rk.scaled_matrix(inp.cohort.where(F.col("trt") == PLACEBO), inp.params, inp.features).checkpoint()
    folded = rk.stratified_folds(mat, "y", rk.N_FOLDS, seed).checkpoint()
    return rk.fold_memberships(folded, rk.N_FOLDS, seed).sortWithinPartitions("ptid").checkpoint()


def assign_folds(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Five outer folds for placebo scoring-cohort members, stratified by outcome."""
    cohort = rk.scoring_cohort(current(spark, root)).where(F.col("trt") == PLACEBO)
    return rk.stratified_folds(cohort.select("ptid", "y"), "y", rk.N_FOLDS, seed).select("ptid", "fold")


def _placebo_pvalues(spark: SparkSession, root: str, seed: int):
    inp = RiskInputs(current(spark, root))
    train = _training_frame(inp, seed)
    pv = rk.univariate_pvalues(train, len(inp.features), [(0, 0)], rk.N_FOLDS + 1)[(0, 0)]
    return inp, train, pv


def univariate_logistic_pvalues(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Wald p-value of each kept risk feature alone in a logistic model of the outcome, placebo arm."""
    inp, _, pv = _placebo_pvalues(spark, root, seed)
    ranks = rk.average_ranks(pv)
    rows = [(f, float(p), float(r)) for f, p, r in zip(inp.features, pv, ranks)]
    return spark.createDataFrame(rows, "feature string, p double, rank double")


def placebo_spearman(train: DataFrame, p: int) -> np.ndarray:
    """Spearman matrix of the scaled features over placebo rows (Pearson on average ranks); 0 for a constant feature."""
    values = train.select(F.posexplode("x").alias("feature", "value"))
    rank = F.col("n_below") + (F.col("n") + 1) / 2 - (F.col("n_total") + 1) / 2
    ranks = value_prefix_sums(values, ["feature"], "value").select("feature", "value", (rank / F.col("n_total")).alias("rank")).checkpoint()
    sizes = {r["feature"]: r["count"] for r in ranks.groupBy("feature").count().collect()}
    ranked = train
    for j in range(p):
        own = ranks.where(F.col("feature") == j).select(F.col("value").alias(f"_v{j}"), F.col("rank").alias(f"_r{j}"))
        own = F.broadcast(own) if sizes.get(j, 0) <= BROADCAST_VALUES else own
        ranked = ranked.join(own, F.col("x")[j] == F.col(f"_v{j}")).drop(f"_v{j}")
    ranked = ranked.select("y", "mem", F.array(*[F.col(f"_r{j}") for j in range(p)]).alias("x"))
    products = glm.cross_products(ranked, list(range(p)), rk.N_FOLDS + 1)[1:, 1:]
    size = np.sqrt(np.diag(products))
    varies = size > 1e-9
    scale = np.where(varies, size, 1.0)
    return np.where(np.outer(varies, varies), products / np.outer(scale, scale), 0.0)


def feature_screens(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Features kept by the top-k, p-value and correlation screens on all placebo rows."""
    inp, train, pv = _placebo_pvalues(spark, root, seed)
    n_cases = int(train.agg(F.sum("y")).first()[0] or 0)
    cap = rk.max_vars(n_cases)
    corr = placebo_spearman(train, len(inp.features))
    rows = [("top", inp.features[j]) for j in rk.screen_top(pv, cap)]
    rows += [("pvalue", inp.features[j]) for j in rk.screen_pvalue(pv, cap)]
    rows += [("highcor", inp.features[j]) for j in rk.screen_highcor(corr, seed, inp.features, pv, cap)]
    return spark.createDataFrame(rows, "screen string, feature string")


# ---------------------------------------------------------------------------------------------
# Fitted ensemble: scoring with the full-data fits
# ---------------------------------------------------------------------------------------------


def _logit(p: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(rk.PRED_CLIP)), F.lit(1 - rk.PRED_CLIP))
    return F.log(q / (F.lit(1.0) - q))


def _combine(cands: list[str], weights: Column) -> Column:
    """expit(sum_k a_k logit(p_k)) over the candidate columns, weights an array column.

    A candidate that could not be fitted has weight 0; its missing prediction doesn't count.
    """
    z = F.array(*[_logit(F.coalesce(F.col(c), F.lit(0.5))) for c in cands])
    eta = F.aggregate(F.zip_with(z, weights, lambda a, b: a * b), F.lit(0.0), lambda acc, t: acc + t)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


class SavedEnsemble:
    """The full-data fit: candidate parameters, tree models, weights, scalers and feature order."""

    def __init__(self, features, cands, weights, discrete, mean, coefs, trees, tree_bins, params: DataFrame):
        self.features, self.cands, self.weights, self.discrete = features, cands, weights, discrete
        self.mean, self.coefs, self.trees, self.tree_bins, self.params = mean, coefs, trees, tree_bins, params

    @classmethod
    def from_result(cls, res: rk.EnsembleResult, params: DataFrame, cands: list[str]) -> "SavedEnsemble":
        coefs = {}
        for (name, v, u), f in res.glm_fits.items():
            if v == 0 and u == 0:
                coefs[name] = (list(f.features), [float(b) for b in f.beta])
        trees = {name: m for (name, v, u), m in res.tree_models.items() if v == 0 and u == 0}
        return cls(res.features, cands, [float(w) for w in res.weights[0]], res.discrete[0], res.means[(0, 0)], coefs, trees, res.tree_bins, params)

    def save(self, path: str) -> None:
        spark = self.params.sparkSession
        meta = {
            "features": self.features, "candidates": self.cands, "weights": self.weights,
            "discrete": self.discrete, "mean": self.mean, "coefficients": self.coefs,
            "trees": {name: model.parts() for name, model in self.trees.items()}, "tree_bins": self.tree_bins,
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("errorifexists").json(
            os.path.join(path, "ensemble")
        )
        self.params.write.mode("errorifexists").parquet(os.path.join(path, "scalers"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SavedEnsemble":
        meta = json.loads(spark.read.json(os.path.join(path, "ensemble")).first()["meta"])
        trees = {name: TreeModel(**parts) for name, parts in meta["trees"].items()}
        coefs = {k: (v[0], v[1]) for k, v in meta["coefficients"].items()}
        params = spark.read.parquet(os.path.join(path, "scalers"))
        bins = {int(j): bounds for j, bounds in meta["tree_bins"].items()}
        return cls(meta["features"], meta["candidates"], meta["weights"], meta["discrete"], meta["mean"], coefs, trees, bins, params)

    def matrix(self, cohort: DataFrame) -> DataFrame:
        """Scaled feature array of any cohort, with this fit's features and per-arm scalers."""
        return rk.scaled_matrix(cohort, self.params, self.features)

    def predict(self, mat: DataFrame) -> DataFrame:
        """(ptid, trt, y, pred): the ensemble's probability from the full-data candidate fits."""
        df = mat
        for name, (feats, beta) in self.coefs.items():
            eta = glm.linear_predictor(np.array(beta), feats)
            df = df.withColumn(name, F.lit(1.0) / (F.lit(1.0) + F.exp(-eta)))
        df = df.withColumn("mean", F.lit(float(self.mean)))
        if self.trees:
            df = df.withColumn("binned", rk.binned(F.col("x"), len(self.features), self.tree_bins))
            df = rk.tree_probabilities(df, self.trees)
        w = F.array(*[F.lit(float(x)) for x in self.weights])
        return df.select("ptid", "trt", "y", _combine(self.cands, w).alias("pred"))


# ---------------------------------------------------------------------------------------------
# Baseline run
# ---------------------------------------------------------------------------------------------


class BaselineRun:
    """One cross-validated fit with its saved outputs under ``out``."""

    def __init__(self, spark: SparkSession, cur: DataFrame, out: str, seed: int = 42, trees: bool = True, population: str = SERONEGATIVE):
        self.spark, self.out, self.seed = spark, out, seed
        self.inputs = RiskInputs(cur, population)
        self.train = _training_frame(self.inputs, seed)
        corr = placebo_spearman(self.train, len(self.inputs.features))
        self.result = rk.cross_validate(self.train, self.inputs.features, corr, seed, trees=trees)
        self.cands = rk.CANDIDATES if trees else [c for c in rk.CANDIDATES if c not in ("boosting", "forest")]
        self.model = SavedEnsemble.from_result(self.result, self.inputs.params, self.cands)
        self.model.save(os.path.join(out, "model"))
        held = self.held_out()
        held.write.mode("errorifexists").parquet(os.path.join(out, "held_out"))
        self.held = self.spark.read.parquet(os.path.join(out, "held_out"))
        leaderboard(self.held).write.mode("errorifexists").parquet(os.path.join(out, "leaderboard"))
        self.board = self.spark.read.parquet(os.path.join(out, "leaderboard"))

    def held_out(self) -> DataFrame:
        """(ptid, fold, y, candidate, pred): outer-fold held-out predictions of every candidate and
        of the weighted and discrete ensembles."""
        res = self.result
        wide = res.held_out.where((F.col("u") == 0) & (F.col("v") > 0))
        wmap = F.create_map(*[x for s in range(1, rk.N_FOLDS + 1) for x in (F.lit(s), F.array(*[F.lit(float(a)) for a in res.weights[s]]))])
        dmap = F.create_map(*[x for s in range(1, rk.N_FOLDS + 1) for x in (F.lit(s), F.lit(res.discrete[s]))])
        cand_map = F.create_map(*[x for c in self.cands for x in (F.lit(c), F.col(c))])
        wide = wide.withColumns(
            {
                "ensemble": _combine(self.cands, F.element_at(wmap, F.col("v"))),
                "discrete": F.element_at(cand_map, F.element_at(dmap, F.col("v"))),
            }
        )
        names = self.cands + rk.ENSEMBLES
        items = [F.struct(F.lit(n).alias("candidate"), F.col(n).alias("pred")) for n in names]
        return wide.select("ptid", F.col("v").alias("fold"), F.inline(F.array(*items)), "y")

    def scores(self) -> DataFrame:
        """(ptid, trt, risk_score, standardized_risk_score) for the whole scoring cohort."""
        placebo = self.held.where(F.col("candidate") == "ensemble").select("ptid", F.lit(PLACEBO).alias("trt"), "pred")
        mat_other = self.model.matrix(self.inputs.cohort.where(F.col("trt") != PLACEBO))
        other = self.model.predict(mat_other).select("ptid", "trt", "pred")
        both = placebo.unionByName(other).withColumn("risk_score", _logit(F.col("pred")))
        return standardize_within_arm(both)


def standardize_within_arm(scores: DataFrame) -> DataFrame:
    """Adds standardized_risk_score: within-arm z-score with the sample sd (0 when constant)."""
    stats = scores.groupBy("trt").agg(F.avg("risk_score").alias("_m"), F.stddev_samp("risk_score").alias("_s"))
    j = scores.join(F.broadcast(stats), "trt")
    z = F.when(F.coalesce(F.col("_s"), F.lit(0.0)) > 0, (F.col("risk_score") - F.col("_m")) / F.col("_s")).otherwise(F.lit(0.0))
    return j.select("ptid", F.col("trt").cast("int").alias("trt"), "risk_score", z.alias("standardized_risk_score"))


def leaderboard(held: DataFrame) -> DataFrame:
    """CV-AUC per candidate: mean of fold AUCs (ties one half), influence-based se, Wald interval.

    Per (candidate, fold) the case and control placement values come from prefix sums over distinct
    predictions; the influence of a case is (placement - AUC) / P(case), of a control
    (placement - AUC) / P(control). se = sqrt(mean over folds of mean squared influence / n).
    """
    d = held.where(F.col("pred").isNotNull()).withColumn("_y", F.col("y") == 1)
    bad = held.where(F.col("pred").isNull()).select("candidate").distinct()
    ps = _auc_sums(d, ["candidate", "fold"], "pred", "_y", None)
    pl_c = F.try_divide(F.col("k_below") + F.lit(0.5) * F.col("k"), F.col("k_total"))
    pl_k = F.try_divide(F.col("c_total") - F.col("c_below") - F.lit(0.5) * F.col("c"), F.col("c_total"))
    per = ps.groupBy("candidate", "fold").agg(
        F.max("c_total").alias("nc"), F.max("k_total").alias("nk"),
        F.sum(F.col("c") * pl_c).alias("s1c"), F.sum(F.col("c") * pl_c * pl_c).alias("s2c"),
        F.sum(F.col("k") * pl_k).alias("s1k"), F.sum(F.col("k") * pl_k * pl_k).alias("s2k"),
    )
    # a fold without cases or without controls has no AUC and drops out of the averages
    per = per.where((F.col("nc") > 0) & (F.col("nk") > 0))
    a = F.try_divide(F.col("s1c"), F.col("nc"))
    n = F.col("nc") + F.col("nk")
    ssc = F.col("s2c") - F.lit(2.0) * a * F.col("s1c") + a * a * F.col("nc")
    ssk = F.col("s2k") - F.lit(2.0) * a * F.col("s1k") + a * a * F.col("nk")
    p1, p0 = F.try_divide(F.col("nc"), n), F.try_divide(F.col("nk"), n)
    infl2 = F.try_divide(F.try_divide(ssc, p1 * p1) + F.try_divide(ssk, p0 * p0), n)
    per = per.select("candidate", a.alias("auc"), n.alias("n"), infl2.alias("infl2"))
    agg = per.groupBy("candidate").agg(F.avg("auc").alias("cv_auc"), F.avg("infl2").alias("_s2"), F.sum("n").alias("_n"))
    agg = agg.join(bad, "candidate", "left_anti")
    se = F.sqrt(F.try_divide(F.col("_s2"), F.col("_n")))
    out = agg.select("candidate", "cv_auc", se.alias("se"))
    out = out.withColumns({"ci_low": F.col("cv_auc") - F.lit(1.96) * F.col("se"), "ci_high": F.col("cv_auc") + F.lit(1.96) * F.col("se")})
    # one row per candidate: the ranking window runs on that small table
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.col("cv_auc").desc(), F.col("candidate"))).cast("int"))


# Fitted runs of this session, by (data folder, cohort, seed, content of the rows): the leaderboard, explanation, density
# and scoring jobs of one folder share a single cross-validated fit instead of refitting it.
_RUNS: dict[tuple, BaselineRun] = {}


def _content(rows: DataFrame) -> tuple:
    """Changes whenever the rows do, in whatever order they come."""
    row = F.xxhash64(*sorted(rows.columns))
    return tuple(rows.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(F.pmod(row, F.lit(1_000_003)))).first())


def _baseline(spark: SparkSession, cur: DataFrame, name: str, seed: int, key: tuple | None = None, population: str = SERONEGATIVE) -> BaselineRun:
    full_key = (id(spark), key, seed, population, _content(cur)) if key is not None else None
    if full_key is not None and full_key in _RUNS:
        return _RUNS[full_key]
    run = BaselineRun(spark, cur, run_folder(spark, name), seed, population=population)
    if full_key is not None:
        _RUNS[full_key] = run
    return run


def _scores_of(run: BaselineRun) -> DataFrame:
    """The run's scores, written once under its folder and read back."""
    out = os.path.join(run.out, "scores")
    if not getattr(run, "_scores_written", False):
        run.scores().write.mode("errorifexists").parquet(out)
        run._scores_written = True
    return run.spark.read.parquet(out)


def baseline_run(spark: SparkSession, root: str, seed: int = 42) -> BaselineRun:
    """The fit on the current rows, shared by all jobs that report on it."""
    return _baseline(spark, current(spark, root), "risk_score_baseline", seed, key=(root, "current"))


def risk_score_baseline(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Baseline risk score of every scoring-cohort member: held-out for placebo rows, full fit for
    vaccinees; saves the ensemble, scalers, held-out predictions and leaderboard."""
    run = baseline_run(spark, root, seed)
    return _scores_of(run)


def cross_validated_leaderboard(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Candidates and ensembles ranked by cross-validated AUC on the placebo arm."""
    run = baseline_run(spark, root, seed)
    return run.board.select("candidate", "cv_auc", "se", "ci_low", "ci_high", "rank")


def ensemble_explanation(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The full-data ensemble explained: per candidate its weight, and per feature its coefficient
    and odds ratio (linear candidates) or importance (tree candidates).

    Columns: candidate, weight, is_discrete, term, coefficient, odds_ratio, importance. Rows with a
    null term carry the candidate's weight alone (mean, or a candidate without kept features).
    """
    run = baseline_run(spark, root, seed)
    m = run.model
    rows = []
    for c, w in zip(m.cands, m.weights):
        disc = c == m.discrete
        if c in m.coefs:
            feats, beta = m.coefs[c]
            rows.append((c, w, disc, "(intercept)", beta[0], float(np.exp(beta[0])), None))
            for j, b in zip(feats, beta[1:]):
                rows.append((c, w, disc, m.features[j], b, float(np.exp(b)), None))
        elif c in m.trees:
            imp = m.trees[c].featureImportances.toArray()
            for j, f in enumerate(m.features):
                rows.append((c, w, disc, f, None, None, float(imp[j])))
        else:
            rows.append((c, w, disc, None, None, None, None))
    schema = "candidate string, weight double, is_discrete boolean, term string, coefficient double, odds_ratio double, importance double"
    return spark.createDataFrame(rows, schema)


def score_new_cohort(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Score participants new in the latest cut with the ensemble saved from the cut-1 run.

    The earlier run is the baseline fitted on the current rows of data cut 1 alone; its scores and
    saved model are reused as they are. Participants of the current (latest-cut) scoring cohort
    already scored keep their earlier score; the others are scored by the saved model after filling
    and scaling with the saved per-arm parameters. Nothing is refitted.
    """
    parts = read_table(spark, root, "participants")
    earlier = _baseline(spark, current_of(parts.where(F.col("data_cut") == 1)), "risk_cut1", seed, key=(root, "cut1"))
    return score_with_saved(spark, current_of(parts), _scores_of(earlier), os.path.join(earlier.out, "model"))


def current_of(participants: DataFrame) -> DataFrame:
    from trialspark.operators.cohort import current_rows

    return current_rows(participants)


def score_with_saved(spark: SparkSession, cur: DataFrame, old_scores: DataFrame, model_path: str) -> DataFrame:
    """(ptid, risk_score, is_new) for the scoring cohort of ``cur``: old scores kept, new ids scored."""
    model = SavedEnsemble.load(spark, model_path)
    cohort = rk.scoring_cohort(cur)
    kept = cohort.select("ptid").join(old_scores.select("ptid", "risk_score"), "ptid", "inner")
    new = cohort.join(old_scores.select("ptid"), "ptid", "left_anti")
    pred = model.predict(model.matrix(new)).select("ptid", _logit(F.col("pred")).alias("risk_score"))
    return kept.withColumn("is_new", F.lit(False)).unionByName(pred.withColumn("is_new", F.lit(True)))


def compared_inputs(cur: DataFrame) -> DataFrame:
    """What decides whether stored scores still apply: per scoring-cohort member, id, arm, outcome
    and every candidate risk feature, before any drop."""
    return rk.scoring_cohort(cur)


def score_reuse_or_refit(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Reuse the previous run's scores if its compared inputs equal today's; otherwise refit.

    The previous run is the baseline on data cut 1, stored with its compared inputs. Today's inputs
    are the current rows. Sets are compared both ways with ``exceptAll`` after ``distinct`` (order and
    repeats ignored; null equals null). The compared inputs are saved with the new scores. A refit
    runs beside the fit on data cut 1, as neither needs the other.
    """
    parts = read_table(spark, root, "participants")
    cur, prev_cur = current_of(parts), current_of(parts.where(F.col("data_cut") == 1))
    with ThreadPoolExecutor(1) as pool:
        fit = pool.submit(_baseline, spark, prev_cur, "risk_cut1", seed, (root, "cut1"))
        if not same_inputs(compared_inputs(cur), compared_inputs(prev_cur)):
            _baseline(spark, cur, "risk_refit", seed, (root, "current"))
        prev = fit.result()
    _scores_of(prev)
    saved = os.path.join(prev.out, "compared_inputs")
    if not getattr(prev, "_inputs_written", False):
        compared_inputs(prev_cur).write.mode("errorifexists").parquet(saved)
        prev._inputs_written = True
    return reuse_or_refit(spark, cur, prev.out, seed, key=(root, "current"))


def same_inputs(now: DataFrame, before: DataFrame) -> bool:
    """Whether both hold the same rows, whatever their order and repeats; null equals null."""
    now, before = now.distinct(), before.distinct()
    return now.exceptAll(before).isEmpty() and before.exceptAll(now).isEmpty()


def reuse_or_refit(spark: SparkSession, cur: DataFrame, previous: str, seed: int = 42, key: tuple | None = None) -> DataFrame:
    """(ptid, risk_score, standardized_risk_score, reused) against the run stored in ``previous``."""
    if same_inputs(compared_inputs(cur), spark.read.parquet(os.path.join(previous, "compared_inputs"))):
        old = spark.read.parquet(os.path.join(previous, "scores"))
        return old.select("ptid", "risk_score", "standardized_risk_score", F.lit(True).alias("reused"))
    run = _baseline(spark, cur, "risk_refit", seed, key=key)
    scores = _scores_of(run)
    if not getattr(run, "_inputs_written", False):
        compared_inputs(cur).write.mode("errorifexists").parquet(os.path.join(run.out, "compared_inputs"))
        run._inputs_written = True
    return scores.select("ptid", "risk_score", "standardized_risk_score", F.lit(False).alias("reused"))


# ---------------------------------------------------------------------------------------------
# One model per population
# ---------------------------------------------------------------------------------------------

#: Populations that share no participant: their scores form one column.
DISJOINT = {"seronegative": SERONEGATIVE, "seropositive": "bserostatus = 1"}
DOMESTIC = "bserostatus = 0 and region = 0"


class OverlapError(RuntimeError):
    """A participant belongs to several populations that must share none."""


def population_scores(spark: SparkSession, cur: DataFrame, name: str, population: str, seed: int = 42, key: tuple | None = None) -> DataFrame:
    """(ptid, trt, risk_score, standardized_risk_score) of a population by a model of its own, whose parts are saved.

    Without both outcomes among its placebo recipients there is nothing to learn, and the scores are null.
    """
    cohort = rk.scoring_cohort(cur, population)
    if cohort.where(F.col("trt") == PLACEBO).select("y").distinct().count() < 2:
        none = F.lit(None).cast("double")
        return cohort.select("ptid", "trt", none.alias("risk_score"), none.alias("standardized_risk_score"))
    return _scores_of(_baseline(spark, cur, f"risk_{name}", seed, key, population))


def stack_populations(scores: dict[str, DataFrame]) -> DataFrame:
    """The scores of populations under each other, with ``population``; fails if a participant comes twice."""
    stacked = reduce(DataFrame.unionByName, [s.withColumn("population", F.lit(name)) for name, s in scores.items()])
    twice = stacked.groupBy("ptid").count().where("count > 1")
    examples = [r["ptid"] for r in twice.orderBy("ptid").limit(5).collect()]
    if examples:
        raise OverlapError(f"{twice.count()} participants in several populations, such as {', '.join(examples)}")
    return stacked


def score_subpopulations(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Scores of seronegative and seropositive participants by a model for each, and of domestic seronegative ones by a third.

    The three fits don't depend on each other and run side by side.
    """
    cur = current(spark, root)
    populations = DISJOINT | {"domestic": DOMESTIC}
    with ThreadPoolExecutor(len(populations)) as pool:
        fits = {name: pool.submit(population_scores, spark, cur, name, p, seed, (root, "current")) for name, p in populations.items()}
    scores = {name: fit.result() for name, fit in fits.items()}
    domestic = scores.pop("domestic")
    stacked = stack_populations(scores)
    second = domestic.select("ptid", F.col("risk_score").alias("risk_score2"), F.col("standardized_risk_score").alias("standardized_risk_score2"))
    return stacked.join(second, "ptid", "left").select(
        "ptid", "trt", "population", "risk_score", "standardized_risk_score", "risk_score2", "standardized_risk_score2"
    )


# ---------------------------------------------------------------------------------------------
# Score densities
# ---------------------------------------------------------------------------------------------

GRID_POINTS = 101


def kernel_density(df: DataFrame, group_cols, value_col: str, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density per group on an even grid from min to max of the group.

    Bandwidth 0.9 * min(sd, IQR / 1.34) * n^(-1/5) (sd alone when the IQR is 0). The grid is a
    fixed number of points per group, so rows x grid is a bounded expansion summed map-side.
    """
    g = list(group_cols)
    q = exact_percentiles(df, g, value_col, [0.25, 0.75]).groupBy(*g).agg(
        (F.max(F.when(F.col("p") == 0.75, F.col("value"))) - F.max(F.when(F.col("p") == 0.25, F.col("value")))).alias("iqr")
    )
    mom = df.groupBy(*g).agg(
        F.count(value_col).alias("n"), F.stddev_samp(value_col).alias("sd"),
        F.min(value_col).alias("lo"), F.max(value_col).alias("hi"),
    )
    bw = mom.join(q, g).withColumn(
        "h",
        F.lit(0.9)
        * F.when(F.col("iqr") > 0, F.least(F.col("sd"), F.col("iqr") / F.lit(1.34))).otherwise(F.col("sd"))
        * F.pow(F.col("n"), F.lit(-0.2)),
    )
    grid = bw.select(*g, "n", "h", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_k"))
    grid = grid.withColumn(
        "x", F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("_k") / F.lit(points - 1)
    )
    pts = df.select(*g, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    # each row meets its group's grid points; the grid is small and broadcast
    j = pts.join(F.broadcast(grid.select(*g, "_k", "x", "h", "n")), g)
    u = (F.col("x") - F.col("_v")) / F.col("h")
    dens = j.groupBy(*g, "_k", "x").agg(
        (F.sum(F.exp(F.lit(-0.5) * u * u)) / (F.first("n") * F.first("h") * F.lit(np.sqrt(2 * np.pi)))).alias("density")
    )
    return dens.drop("_k")


def risk_score_density(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Kernel density of raw and standardised baseline risk scores per arm on a 101-point grid."""
    scores = risk_score_baseline(spark, root, seed)
    items = [
        F.struct(F.lit("raw").alias("scale"), F.col("risk_score").alias("score")),
        F.struct(F.lit("standardized").alias("scale"), F.col("standardized_risk_score").alias("score")),
    ]
    long = scores.select("trt", F.inline(F.array(*items)))
    return kernel_density(long, ["trt", "scale"], "score").select("trt", "scale", "x", "density")

