"""Risk model: batched fits against a plain NumPy fit, screens, folds and the contract of the scores."""

from __future__ import annotations

import threading
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from trialspark.operators import glm
from trialspark.operators import risk as rk
from trialspark.plans import risk


def _synthetic(spark, n=600, seed=3):
    # made-up training rows with a planted signal on the first two of three features
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    eta = -1.0 + 1.2 * x[:, 0] - 0.8 * x[:, 1]
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float)
    fold = np.arange(n) % 5 + 1
    inner = (np.arange(n) // 5) % 5 + 1
    rows = []
    for i in range(n):
        mem = [int(inner[i])] + [0 if fold[i] == v else int(inner[i]) for v in range(1, 6)]
        rows.append((f"P{i:04d}", float(y[i]), [float(t) for t in x[i]], int(fold[i]), mem))
    df = spark.createDataFrame(rows, "ptid string, y double, x array<double>, fold int, mem array<int>")
    return df, x, y, fold


def _numpy_logistic(x, y):
    xs = np.hstack([np.ones((len(x), 1)), x])
    b = np.zeros(xs.shape[1])
    for _ in range(50):
        mu = 1 / (1 + np.exp(-xs @ b))
        h = xs.T @ (xs * (mu * (1 - mu))[:, None])
        step = np.linalg.solve(h, xs.T @ (y - mu))
        b += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return b


def test_batched_fits_equal_separate_numpy_fits(spark):
    df, x, y, fold = _synthetic(spark)
    fits = [glm.FitSpec(0, 0, 0, [0, 1, 2]), glm.FitSpec(1, 2, 0, [0, 2]), glm.FitSpec(2, 0, 3, [1])]
    glm.fit_logistic(df, fits, 6)
    assert np.allclose(fits[0].beta, _numpy_logistic(x, y), atol=1e-6)
    keep = fold != 2
    assert np.allclose(fits[1].beta, _numpy_logistic(x[keep][:, [0, 2]], y[keep]), atol=1e-6)
    inner0 = np.array([r.mem[0] for r in df.orderBy("ptid").collect()])
    keep = inner0 != 3
    assert np.allclose(fits[2].beta, _numpy_logistic(x[keep][:, [1]], y[keep]), atol=1e-6)
    assert all(f.converged for f in fits)
    assert glm.wald_pvalue(fits[0], 1) < 1e-6


def test_tasks_take_fewer_rows_at_once_for_more_fits(spark, monkeypatch):
    df, x, y, _ = _synthetic(spark)
    monkeypatch.setattr(glm, "BLOCK_VALUES", 200)
    largest = spark.sparkContext.accumulator(0)
    sums = glm._group_sums

    def watched(group, rows, *rest):
        largest.add(len(rows) > 64)
        return sums(group, rows, *rest)

    monkeypatch.setattr(glm, "_group_sums", watched)
    fits = [glm.FitSpec(i, 0, 0, [0, 1, 2]) for i in range(4)]
    glm.fit_logistic(df.coalesce(1), fits, 6)
    assert largest.value == 0
    assert all(np.allclose(f.beta, _numpy_logistic(x, y), atol=1e-6) for f in fits)


def test_lasso_path_ends_at_zero_and_recovers_the_signal(spark):
    df, x, y, _ = _synthetic(spark)
    lmax = glm.lambda_max(df, 6, [(0, 0)], 3)[(0, 0)]
    big = glm.FitSpec(0, 0, 0, [0, 1, 2], lam=lmax * 1.01)
    small = glm.FitSpec(1, 0, 0, [0, 1, 2], lam=lmax * 0.01)
    glm.fit_logistic(df, [big, small], 6)
    assert np.allclose(big.beta[1:], 0.0)
    assert abs(small.beta[1]) > 0.5 and abs(small.beta[2]) > 0.3


def test_stacking_weights_lie_on_the_simplex(spark):
    df, x, y, fold = _synthetic(spark)
    rows = []
    rng = np.random.default_rng(1)
    for i, r in enumerate(df.collect()):
        good = 1 / (1 + np.exp(-(-1 + 1.2 * r.x[0] - 0.8 * r.x[1])))
        for v in range(6):
            if r.mem[v] > 0:
                rows.append((r.ptid, v, r.mem[v], "good", float(good)))
                rows.append((r.ptid, v, r.mem[v], "noise", float(rng.random())))
    preds = spark.createDataFrame(rows, "ptid string, v int, u int, candidate string, pred double")
    weights, discrete = rk.stack_candidates(preds, df, ["good", "noise"])
    for s in range(6):
        assert abs(weights[s].sum() - 1) < 1e-9 and (weights[s] >= 0).all()
        assert weights[s][0] > 0.8
        assert discrete[s] == "good"


def test_screens():
    pv = [0.5, 0.01, 0.2, 0.05, 0.9]
    assert rk.screen_pvalue(pv, 20) == [1, 3]
    assert rk.screen_pvalue([0.5, 0.3, 0.2], 20) == [1, 2]
    assert rk.screen_top(pv, 2) == [1, 3]
    corr = np.eye(3)
    corr[0, 1] = corr[1, 0] = 0.95
    kept = rk.screen_highcor(corr, 42, ["a", "b", "c"], [0.1, 0.2, 0.3], 20)
    assert 2 in kept and len(kept) == 2
    assert rk.average_ranks([3.0, 1.0, 3.0]) == [2.5, 1.0, 2.5]


def test_outer_folds_are_balanced_within_outcome(spark, medium_dir):
    folds = risk.assign_folds(spark, medium_dir)
    cohort = rk.scoring_cohort(risk.current(spark, medium_dir)).where("trt = 0").select("ptid", "y")
    j = folds.join(cohort, "ptid")
    assert j.count() == cohort.count() == folds.count()
    sizes = j.groupBy("y", "fold").count().groupBy("y").agg(F.min("count").alias("lo"), F.max("count").alias("hi")).collect()
    assert all(r.hi - r.lo <= 1 for r in sizes)


def test_scores_meet_their_contract_without_tree_learners(spark, medium_dir, tmp_path):
    run = risk.BaselineRun(spark, risk.current(spark, medium_dir), str(tmp_path / "run"), 42, trees=False)
    scores = run.scores()
    cohort = rk.scoring_cohort(risk.current(spark, medium_dir))
    assert scores.count() == cohort.count()
    assert scores.where(F.col("risk_score").isNull() | F.col("standardized_risk_score").isNull()).count() == 0
    for r in scores.groupBy("trt").agg(F.avg("standardized_risk_score").alias("m"), F.stddev_samp("standardized_risk_score").alias("s")).collect():
        assert abs(r.m) < 1e-6 and abs(r.s - 1) < 1e-6
    board = {r.candidate: r for r in run.board.collect()}
    best = max(r.cv_auc for r in board.values())
    assert best >= 0.55
    assert board["ensemble"].cv_auc >= best - 0.05
    assert sorted(r.rank for r in board.values()) == list(range(1, len(board) + 1))
    # scoring with the saved model reproduces the full-fit predictions of the vaccinees
    saved = risk.SavedEnsemble.load(spark, str(tmp_path / "run" / "model"))
    vacc = cohort.where("trt = 1")
    a = {r.ptid: r.pred for r in saved.predict(saved.matrix(vacc)).collect()}
    b = {r.ptid: r.pred for r in run.model.predict(run.model.matrix(vacc)).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_trees_on_merged_rows_equal_trees_on_single_rows(spark):
    df, *_ = _synthetic(spark)
    df = df.withColumn("x", F.transform("x", lambda v: F.round(v * 2) / 2))
    df = df.withColumn("binned", rk.binned(F.col("x"), 3, rk.tree_bins(df))).checkpoint()
    models = rk.fit_trees(df, {(0, 0): 600, (2, 1): 384}, 42)
    for v, u in ((0, 0), (2, 1)):
        single = df.where((F.get("mem", F.lit(v)) > 0) & (F.get("mem", F.lit(v)) != u))
        single = single.select(array_to_vector("binned").alias("features"), F.col("y").alias("label"), F.lit(1.0).alias("weight"))
        n = single.count()
        plain = rk._tree_estimators(42, n)["boosting"].fit(single)
        merged = models[("boosting", v, u)]
        rows = rk.tree_probabilities(rk.tree_probabilities(df, {"merged": merged}), {"plain": plain}).select("merged", "plain").collect()
        assert max(abs(r.merged - r.plain) for r in rows) < 1e-9
        assert len({round(r.plain, 6) for r in rows}) > 3
    assert models[("forest", 0, 0)].getNumTrees == 100


def test_values_are_cut_into_equally_full_ranges(spark):
    df = spark.range(1000).select(F.array(F.col("id").cast("double"), (F.col("id") % 2).cast("double")).alias("x"))
    bins = rk.tree_bins(df)
    assert list(bins) == [0]
    sizes = df.groupBy(rk.binned(F.col("x"), 2, bins)[0].alias("range")).count().collect()
    assert len(sizes) == rk.TREE_BINS and all(30 <= r["count"] <= 33 for r in sizes)


def test_held_out_loss_equals_that_of_the_predictions(spark):
    df, *_ = _synthetic(spark)
    fits = [glm.FitSpec(0, 0, 2, [0, 1], beta=np.array([-1.0, 1.0, 0.5])), glm.FitSpec(1, 3, 1, [0, 1], beta=np.array([0.2, 0.0, 3.0]))]
    y = {r.ptid: r.y for r in df.collect()}
    want = {0: 0.0, 1: 0.0}
    for r in glm.held_out_predictions(df, fits, 6).collect():
        want[r.fit_id] -= np.log(r.pred if y[r.ptid] else 1 - r.pred)
    got = glm.held_out_loss(df, fits, 6)
    assert all(abs(got[i] - want[i]) < 1e-8 for i in want)


def _cohort(spark, n=400):
    # made-up participants: a value that every arm lacks at times, one that is constant in an arm, and a continuous one
    rng = np.random.default_rng(8)
    rows = [(f"P{i:03d}", i % 2, int(rng.random() < 0.2), None if i % 7 == 0 else float(i % 5), 1.3 if i % 2 else float(i % 4), float(rng.normal())) for i in range(n)]
    return spark.createDataFrame(rows, "ptid string, trt int, y int, a double, b double, c double"), ["a", "b", "c"]


def test_features_are_filled_and_scaled_within_the_arm(spark):
    cohort, names = _cohort(spark)
    long = rk.features_long(cohort, names)
    params = rk.scaler_params(rk.value_counts(long))
    found = {r.ptid: r.x for r in rk.scaled_matrix(cohort, params, names).collect()}
    rows = cohort.toPandas()
    for trt, arm in rows.groupby("trt"):
        filled = arm[names].fillna(arm[names].median())
        want = (filled - filled.mean()) / filled.std()
        want.loc[:, filled.nunique() == 1] = 0.0
        assert np.allclose([found[p] for p in arm.ptid], want.to_numpy(), atol=1e-9)
    slow = {r.ptid: r.x for r in rk.to_matrix(rk.scale_long(long, params), names).collect()}
    assert slow.keys() == found.keys() and all(np.allclose(slow[p], found[p], atol=1e-12) for p in found)


@pytest.mark.parametrize("sent", [0, 1000])
def test_rank_correlations_equal_those_of_pandas(spark, monkeypatch, sent):
    monkeypatch.setattr(risk, "BROADCAST_VALUES", sent)
    df, x, *_ = _synthetic(spark)
    x = np.column_stack([x[:, 0], np.round(x[:, 0] + x[:, 1]), x[:, 2] * 0])
    both = spark.createDataFrame([(f"P{i:04d}", [float(t) for t in row]) for i, row in enumerate(x)], "ptid string, x array<double>")
    found = risk.placebo_spearman(df.drop("x").join(both, "ptid"), 3)
    want = pd.DataFrame(x).corr("spearman").fillna(0.0).to_numpy()
    assert np.allclose(found, want, atol=1e-9)


def test_inner_folds_are_balanced_in_every_training_set(spark):
    rows = spark.range(500).select(F.concat(F.lit("P"), "id").alias("ptid"), (F.col("id") % 10 == 0).cast("int").alias("y"))
    found = rk.fold_memberships(rk.stratified_folds(rows).checkpoint()).toPandas()
    mem = np.array(found.mem.tolist())
    assert len(found) == 500 and (mem[:, 0] > 0).all()
    for s in range(1, 6):
        assert ((mem[:, s] == 0) == (found.fold == s)).all()
        sizes = found[mem[:, s] > 0].groupby(["y", mem[mem[:, s] > 0, s]]).size()
        assert all(n.max() - n.min() <= 1 for _, n in sizes.groupby("y"))


def test_a_refit_runs_beside_the_fit_on_the_first_cut(spark, monkeypatch, tmp_path):
    # made-up participants, of whom one is new in the second cut; each fit waits for the other to begin
    rows = spark.createDataFrame([("a", 1, 0), ("b", 2, 1)], "ptid string, data_cut int, y int")
    both, runs = threading.Barrier(2), {}

    def fit(session, cur, name, *args, **options):
        if name not in runs:
            both.wait(timeout=30)
            runs[name] = SimpleNamespace(out=str(tmp_path / name))
        return runs[name]

    monkeypatch.setattr(risk, "read_table", lambda *args: rows)
    monkeypatch.setattr(risk, "compared_inputs", lambda cur: cur.select("ptid", "y"))
    monkeypatch.setattr(risk, "_baseline", fit)
    monkeypatch.setattr(risk, "_scores_of", lambda run: rows.select("ptid", F.lit(1.0).alias("risk_score"), F.lit(0.0).alias("standardized_risk_score")))
    found = risk.score_reuse_or_refit(spark, "participants").collect()
    assert sorted(runs) == ["risk_cut1", "risk_refit"]
    assert len(found) == 2 and not any(r.reused for r in found)
