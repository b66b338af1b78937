"""Learners added to the risk ensemble and stepwise selection, against plain NumPy fits on rows made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialspark.operators import glm
from trialspark.operators.candidates import Candidate, curves, fit_candidates, naive_bayes_learner
from trialspark.operators.terms import Product, with_products
from trialspark.plans import risk
from trialspark.plans.common import current

NAMES = ["d", "c", "b", "a"]
SPLITS = [(0, 1), (0, 2), (1, 0), (2, 0)]


def made_up(seed=5, n=240):
    """Four features, of which b is a combination of the first two, and an outcome with a product effect."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    x[:, 2] = x[:, 0] - 2 * x[:, 1] + 1
    eta = -0.5 + 0.9 * x[:, 3] + 1.1 * x[:, 0] * x[:, 3]
    return x, (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float)


def frame(spark, x, y):
    rows = [(f"P{i:04d}", float(b), [float(t) for t in a], i % 2 + 1, [i // 2 % 2 + 1] + [0 if i % 2 + 1 == v else i // 2 % 2 + 1 for v in (1, 2)]) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "ptid string, y double, x array<double>, fold int, mem array<int>")


def fitted(x, y):
    """Coefficients and log-likelihood of a logistic model with an intercept; separated rows reach the supremum."""
    x = np.column_stack([np.ones(len(y)), *x])
    b = np.zeros(x.shape[1])
    for _ in range(60):
        mu = 1 / (1 + np.exp(-np.clip(x @ b, -35, 35)))
        b += np.linalg.pinv(x.T @ (x * (mu * (1 - mu))[:, None]), rcond=1e-13) @ (x.T @ (y - mu))
    return b, float(np.sum(y * (x @ b) - np.logaddexp(0, x @ b)))


def selected(x, y, start, pool):
    """Forward selection by fitting every model anew."""

    def aic(names):
        columns = [values[t] for t in names]
        return 2 * np.linalg.matrix_rank(np.column_stack([np.ones(len(y)), *columns])) - 2 * fitted(columns, y)[1]

    values = dict(zip(NAMES, x.T)) | {f"{a}:{b}": x[:, NAMES.index(a)] * x[:, NAMES.index(b)] for a, b in itertools.combinations(sorted(NAMES), 2)}
    model, steps = list(start), [(None, aic(start))]
    while True:
        tried = [(aic([*model, t]), t) for t in pool if t not in model]
        least = min(tried)[0] if tried else np.inf
        if steps[-1][1] - least <= 1e-7:
            return steps
        value, term = min((t for t in tried if t[0] <= least + 1e-7), key=lambda t: t[1])
        model.append(term)
        steps.append((term, value))


def test_interaction_and_additive_learners_equal_numpy_fits(spark):
    x, y = made_up()
    x = x[:, [0, 1, 3]]
    x[:, 1] = x[:, 1] > 0
    train = frame(spark, x, y).checkpoint()
    bends = curves(train)
    assert sorted(bends) == [0, 2]
    found = fit_candidates(train, ["p", "q", "r"], {}, [Candidate("interaction"), Candidate("additive")], SPLITS, 3).toPandas()
    fold, inner = np.arange(len(y)) % 2 + 1, np.arange(len(y)) // 2 % 2 + 1
    designs = {"interaction/none": [*x.T, *(x[:, a] * x[:, b] for a, b in ((0, 1), (0, 2), (1, 2)))], "additive/none": [*x.T, bends[0].values(x), bends[2].values(x)]}
    for name, columns in designs.items():
        for v, u in SPLITS:
            out = inner == u if u else fold == v
            b, _ = fitted([c[~out] for c in columns], y[~out])
            want = 1 / (1 + np.exp(-np.column_stack([np.ones(out.sum()), *(c[out] for c in columns)]) @ b))
            got = found[(found.candidate == name) & (found.v == v) & (found.u == u)].sort_values("ptid")
            assert np.allclose(got.pred, want, atol=1e-6)


def test_a_curve_is_a_natural_spline_in_numpy_and_in_spark(spark):
    rows = frame(spark, *made_up())
    curve = curves(rows)[3]
    grid = np.array([curve.low - 2, curve.low, curve.high, curve.high + 1, curve.high + 2])
    x = np.zeros((5, 4))
    x[:, 3] = grid
    v = curve.values(x)
    assert v[0] == v[1] == 0 and np.isclose(v[4] - v[3], v[3] - v[2])
    beta, terms = np.array([0.5, 2.0, -1.0, 3.0]), [1, curve, Product(0, 3)]
    got = rows.select("x", glm.linear_predictor(beta, terms).alias("eta")).collect()
    x = np.array([r.x for r in got])
    assert np.allclose([r.eta for r in got], 0.5 + 2 * x[:, 1] - curve.values(x) + 3 * x[:, 0] * x[:, 3])
    assert len(with_products([0, 1, 3])) == 6


def test_a_callers_learner_and_screen_see_training_rows_only(spark):
    x, y = made_up(n=40)
    train = frame(spark, x, y).checkpoint()

    def last_two(rows, features):
        return features[2:]

    def mean_of_a(rows, features):
        assert features == ["b", "a"]
        mean = rows.agg(F.avg(F.col("x")[1])).first()[0]
        return lambda column: column[1] * 0 + mean

    def nothing(rows, features):
        return None

    added = [Candidate("own", "last", mean_of_a, last_two), Candidate("nothing", fit=nothing), Candidate("bayes", fit=naive_bayes_learner)]
    found = fit_candidates(train, NAMES, {}, added, SPLITS, 3).toPandas()
    fold = np.arange(40) % 2 + 1
    own = found[(found.candidate == "own/last") & (found.v == 1) & (found.u == 0)]
    assert len(own) == 20 and np.allclose(own.pred, x[fold != 1, 3].mean())
    assert found[found.candidate == "nothing/none"].pred.isna().all() and (found.candidate == "nothing/none").sum() == 80
    assert found[found.candidate == "bayes/none"].pred.between(0, 1).all()
    # with one outcome only, no candidate can be fitted
    none = fit_candidates(frame(spark, x, y * 0), NAMES, {}, [*added, Candidate("interaction")], SPLITS, 3).toPandas()
    assert len(none) == 4 * 80 and none.pred.isna().all()


def test_naive_bayes_learner_on_a_hand_worked_case(spark):
    rows = spark.createDataFrame([("a", 1.0, [0.0]), ("b", 1.0, [2.0]), ("c", 0.0, [-2.0]), ("d", 0.0, [0.0])], "ptid string, y double, x array<double>")
    found = naive_bayes_learner(rows, ["f"])(F.array(F.lit(1.0)))
    assert abs(spark.range(1).select(found).first()[0] - 1 / (1 + np.exp(-1))) < 1e-12
    assert naive_bayes_learner(rows.where("y = 1"), ["f"]) is None
