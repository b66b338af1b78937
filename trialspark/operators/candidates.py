"""Adds learners and screens to the risk ensemble, among them a caller's own.

A learner is a function of training rows (``ptid, y, x``) and the names of the features in the array ``x``. It returns a
function from such an array column to the column of probabilities, or None when it can't learn from these rows. A
screen is a function of the same rows and names that returns the names to keep. Both run once per training set.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.operators import glm
from trialspark.operators.naive_bayes import class_moments
from trialspark.operators.ranking import exact_percentiles
from trialspark.operators.terms import Curve, Term, with_products

Probability = Callable[[Column], Column]
Learner = Callable[[DataFrame, list[str]], Probability | None]
Screen = Callable[[DataFrame, list[str]], list[str]]

#: Screens that every run of the ensemble has computed, with the names of their results.
KNOWN_SCREENS = {"top": "glm_top", "pvalue": "glm_pvalue", "lasso": "glm_lasso", "highcor": "glm_highcor"}
#: Features with more distinct values than this are continuous.
FEW_VALUES = 4
KNOTS = (0.1, 0.5, 0.9)


@dataclass(frozen=True)
class Candidate:
    """A learner on the features that a screen keeps.

    Without ``fit``, ``learner`` is ``interaction`` (logistic with all products of two features) or ``additive``
    (logistic with a smooth curve per continuous feature). Without ``keep``, ``screen`` is ``none`` or one of
    ``KNOWN_SCREENS``.
    """

    learner: str
    screen: str = "none"
    fit: Learner | None = None
    keep: Screen | None = None

    @property
    def name(self) -> str:
        return f"{self.learner}/{self.screen}"


def curves(train: DataFrame) -> dict[int, Curve]:
    """The curve of each continuous feature, with knots at quantiles over all training rows."""
    values = train.select(F.posexplode("x").alias("feature", "value"))
    many = values.distinct().groupBy("feature").count().where(F.col("count") > FEW_VALUES).select("feature")
    found: dict[int, list[float]] = {}
    for r in exact_percentiles(values.join(F.broadcast(many), "feature"), ["feature"], "value", list(KNOTS)).orderBy("feature", "p").collect():
        found.setdefault(r["feature"], []).append(r["value"])
    return {j: Curve(j, *knots) for j, knots in found.items() if len(set(knots)) == len(KNOTS)}


def fit_candidates(train: DataFrame, features: list[str], screens: dict, candidates: list[Candidate], splits: list[tuple[int, int]], v_count: int) -> DataFrame:
    """Held-out predictions ``ptid, v, u, candidate, pred`` of every candidate on every split.

    ``train`` and ``screens`` are those of the cross-validated ensemble. ``pred`` is null where a candidate could not
    be fitted, which is so for all of them when the training rows lack an outcome.
    """
    m = train.select("y", "fold", "mem", F.inline(F.array(*[F.struct(F.lit(v).alias("v"), F.lit(u).alias("u")) for v, u in splits])))
    outcomes = m.where(_in_training(F.col("v"), F.col("u"))).groupBy("v", "u").agg(F.count_distinct("y").alias("n")).collect()
    able = {(r["v"], r["u"]) for r in outcomes if r["n"] == 2}

    def kept(c: Candidate, split: tuple[int, int], rows: DataFrame) -> list[int]:
        if c.keep is not None:
            return [features.index(name) for name in c.keep(rows.select("ptid", "y", "x"), features)]
        return list(range(len(features))) if c.screen == "none" else screens[(KNOWN_SCREENS[c.screen], *split)]

    def training_rows(split: tuple[int, int]) -> DataFrame:
        return train.where(_in_training(F.lit(split[0]), F.lit(split[1])))

    bends = curves(train) if any(c.fit is None and c.learner == "additive" for c in candidates) else {}

    def terms(c: Candidate, chosen: list[int]) -> list[Term]:
        if c.learner == "interaction":
            return with_products(chosen)
        if c.learner == "additive":
            return [*chosen, *(bends[j] for j in chosen if j in bends)]
        raise ValueError(f"learner {c.learner} needs a function that fits it")

    def own(job: tuple[Candidate, tuple[int, int]]) -> Probability | None:
        c, split = job
        rows = training_rows(split)
        chosen = kept(c, split, rows)

        def narrow(x: Column) -> Column:
            return F.array(*[x[j] for j in chosen]) if chosen else F.array().cast("array<double>")

        found = c.fit(rows.select("ptid", "y", narrow(F.col("x")).alias("x")), [features[j] for j in chosen])
        return None if found is None else lambda x: found(narrow(x))

    jobs = [(c, s) for c in candidates for s in splits if s in able]
    logistic = [(c, s) for c, s in jobs if c.fit is None]
    fits = [glm.FitSpec(i, *s, terms(c, kept(c, s, training_rows(s)))) for i, (c, s) in enumerate(logistic)]
    glm.fit_logistic(train, fits, v_count)
    names = [(i, *s, c.name) for i, (c, s) in enumerate(logistic)]
    table = train.sparkSession.createDataFrame(names, "fit_id int, v int, u int, candidate string")
    found = glm.held_out_predictions(train, fits, v_count).join(F.broadcast(table), "fit_id").select("ptid", "v", "u", "candidate", "pred")

    others = [(c, s) for c, s in jobs if c.fit is not None]
    with ThreadPoolExecutor(8) as pool:
        learnt = list(pool.map(own, others))
    none = F.lit(None).cast("double")
    items = [
        F.struct(F.lit(v).alias("v"), F.lit(u).alias("u"), F.lit(c.name).alias("candidate"), (none if p is None else p(F.col("x")).cast("double")).alias("pred"))
        for (c, (v, u)), p in zip(others, learnt)
    ]
    items += [
        F.struct(F.lit(v).alias("v"), F.lit(u).alias("u"), F.lit(c.name).alias("candidate"), none.alias("pred"))
        for c in candidates for v, u in splits if (v, u) not in able
    ]
    if items:
        rest = train.select("ptid", "fold", "mem", F.inline(F.array(*items))).where(_held_out(F.col("v"), F.col("u")))
        found = found.unionByName(rest.select("ptid", "v", "u", "candidate", "pred"))
    return found.withColumn("pred", F.when(~F.isnan("pred"), F.col("pred")))


def _in_training(v: Column, u: Column) -> Column:
    inner = F.get("mem", v)
    return (inner > 0) & ((u == 0) | (inner != u))


def _held_out(v: Column, u: Column) -> Column:
    return F.when(u > 0, F.get("mem", v) == u).otherwise((v > 0) & (F.col("fold") == v))


def naive_bayes_learner(rows: DataFrame, features: list[str]) -> Probability | None:
    """Naive Bayes with normal features, as a learner of the ensemble."""
    long = rows.select(F.lit(1).alias("fold"), "y", F.posexplode("x").alias("feature", "value"))
    moments = {(r["feature"], int(r["y"])): r for r in class_moments(long, 1).where("split = 0").collect()}
    if any((j, y) not in moments for j in range(max(len(features), 1)) for y in (0, 1)):
        return None

    def probability(x: Column) -> Column:
        odds = F.log(F.lit(moments[(0, 1)]["n"] / moments[(0, 0)]["n"]))
        for (j, y), r in moments.items():
            z = (x[j] - r["mean"]) / r["sd"]
            odds = odds + (2 * y - 1) * (-z * z / 2 - F.log(F.lit(r["sd"])))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))

    return probability
