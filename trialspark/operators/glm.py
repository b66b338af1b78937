"""Batched logistic and lasso-logistic fits for many training subsets at once.

Cross-validating an ensemble needs hundreds of small logistic fits: every candidate on every outer
and inner training subset, plus one fit per feature for univariate screens. Each fit here is a
``FitSpec`` (which rows, which features, optional L1 penalty). All fits advance together: one
Spark pass per Newton step, in which every task sums, for its rows, the gradient and Hessian of every
fit (NumPy on Arrow batches); a few more tasks add these up, and only small matrices reach the driver,
where the Newton (or, for the lasso, coordinate-descent) step is solved. Rows are never replicated per
fit: membership is decided inside the task from the row's fold columns.

Training frame columns: ``x`` array<double> (length p), ``y`` double (0/1), ``mem`` array<int> where
``mem[v]`` is the row's inner fold (1..V) within outer training set ``v`` (index 0 is the whole set)
or 0 when the row is outside it.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialspark.operators.terms import Term, term_column, term_values

# Tasks run NumPy code defined here; shipping this module's functions with the task (by value)
# means executors need only NumPy and pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


MAX_ITER = 25
TOL = 1e-8
RIDGE = 1e-9
CLIP = 30.0
#: A fit has lost a contest if even this many times the gain that its next step promises leaves it behind.
BEHIND = 10
#: Tasks that add up the sums of all others.
ADDING_TASKS = 4


@dataclass
class FitSpec:
    """One logistic fit: rows of outer set ``v`` whose inner fold is not ``u`` (all when ``u`` = 0)."""

    fit_id: int
    v: int
    u: int
    features: list[Term]
    lam: float = 0.0
    beta: np.ndarray = field(default=None)
    converged: bool = False
    n_iter: int = 0
    hessian: np.ndarray = field(default=None)
    n_rows: float = 0.0
    log_likelihood: float = 0.0

    def __post_init__(self):
        if self.beta is None:
            self.beta = np.zeros(len(self.features) + 1)


def _train_mask(mem: np.ndarray, v: int, u: int) -> np.ndarray:
    m = mem[:, v]
    return (m > 0) & ((u == 0) | (m != u))


def _test_mask(mem: np.ndarray, fold: np.ndarray, v: int, u: int) -> np.ndarray:
    """Held-out rows of a fit: inner fold ``u`` of set ``v``; for an outer fit, outer fold ``v``."""
    if u > 0:
        return mem[:, v] == u
    if v > 0:
        return fold == v
    return np.zeros(len(fold), dtype=bool)


def _design(x: np.ndarray, feats: list[Term]) -> np.ndarray:
    return np.column_stack([np.ones(x.shape[0]), *(term_values(x, t) for t in feats)])


def _sigmoid(eta: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(eta, -CLIP, CLIP)))


def matrix_of(column: pa.Array, kind: type = float) -> np.ndarray:
    """Rows of an Arrow column of equally long lists as a NumPy matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


#: Most rows that a task handles at once, and most values of one kind over all fits: they then stay in the processor's cache.
BLOCK_ROWS = 2048
BLOCK_VALUES = 80_000
#: Up to this many shared columns, their products are formed once for all fits instead of once per fit.
SHARED_COLUMNS = 40


@dataclass
class _Group:
    """Fits with the same leading columns: the intercept and ``terms``. Each may have one more column of its own."""

    terms: list[Term]
    fits: list[FitSpec] = field(default_factory=list)
    own: list[Term | None] = field(default_factory=list)
    places: list[list[int]] = field(default_factory=list)

    def add(self, fit: FitSpec, own: Term | None, places: list[int]) -> None:
        self.fits.append(fit)
        self.own.append(own)
        self.places.append(places)


def _grouped(fits: list[FitSpec]) -> list[_Group]:
    """Fits on several plain features share the columns of all of these; others share all but their last term."""
    plain = [f for f in fits if len(f.features) != 1 and all(isinstance(t, int) for t in f.features)]
    union = sorted({t for f in plain for t in f.features})
    if len(union) >= SHARED_COLUMNS:
        plain = []
    groups: dict[tuple, _Group] = {}
    chosen = {f.fit_id for f in plain}
    for f in fits:
        if f.fit_id in chosen:
            groups.setdefault(("plain",), _Group(union)).add(f, None, [0, *(union.index(t) + 1 for t in f.features)])
        else:
            shared = list(f.features[:-1])
            own = f.features[-1] if f.features else None
            groups.setdefault((own is None, *shared), _Group(shared)).add(f, own, list(range(len(f.features) + 1)))
    return list(groups.values())


def _group_sums(group: tuple, x: np.ndarray, y: np.ndarray, masks: np.ndarray, likelihood: bool) -> tuple[np.ndarray, ...]:
    """Per fit of a group, summed over the rows: the shared columns' part of the Hessian, the own column's part,
    the gradient, the log-likelihood (0 unless asked for) and the number of rows."""
    terms, beta, own_terms, own_at, own_beta, split = group
    shared = _design(x, terms)
    k = shared.shape[1]
    member = masks[:, split]
    eta = shared @ beta
    own = None
    if own_terms:
        own = np.column_stack([term_values(x, t) for t in own_terms])[:, own_at]
        eta += own * own_beta
    mu = _sigmoid(eta)
    rest = (y[:, None] - mu) * member
    weight = mu * (1.0 - mu) * member
    if k <= SHARED_COLUMNS:
        a, b = np.triu_indices(k)
        half = (shared[:, a] * shared[:, b]).T @ weight
    else:
        upper = np.triu_indices(k)
        half = np.column_stack([(shared.T @ (shared * w[:, None]))[upper] for w in weight.T])
    grad = shared.T @ rest
    if own is None:
        side = np.zeros((0, len(split)))
    else:
        weighted = weight * own
        side = np.vstack([shared.T @ weighted, np.sum(weighted * own, axis=0)])
        grad = np.vstack([grad, np.sum(rest * own, axis=0)])
    fit = np.zeros(len(split))
    if likelihood:
        fit = np.sum((y[:, None] * eta - np.logaddexp(0.0, eta)) * member, axis=0)
    return np.vstack([half, side, grad, fit, member.sum(axis=0)])


_SUM_SCHEMA = "part int, sums binary"


def _sum_batch(total: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"part": pa.array(list(total), pa.int32()), "sums": pa.array([t.tobytes() for t in total.values()], pa.binary())})


def _totals(batches) -> dict[int, np.ndarray]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[part] = total.get(part, 0.0) + np.frombuffer(sums.as_buffer())
    return total


def _added(batches):
    yield _sum_batch(_totals(batches))


def _newton_stats(train: DataFrame, fits: list[FitSpec], v_count: int, likelihood: bool = False) -> dict[int, np.ndarray]:
    """One pass: per fit, [H (k*k), g (k), loglik, n] summed over its training rows; loglik is 0 unless asked for.

    Fits that share columns are computed together, as products of matrices whose columns are the fits.
    """
    groups = _grouped(fits)
    splits = sorted({(f.v, f.u) for f in fits})
    number = {s: i for i, s in enumerate(splits)}
    plan = []
    for g in groups:
        beta, own_beta = np.zeros((len(g.terms) + 1, len(g.fits))), np.zeros(len(g.fits))
        has_own = g.own[0] is not None
        for i, (f, places) in enumerate(zip(g.fits, g.places)):
            if has_own:
                beta[:, i], own_beta[i] = f.beta[:-1], f.beta[-1]
            else:
                beta[places, i] = f.beta
        own_terms = list(dict.fromkeys(g.own)) if has_own else []
        own_at = [own_terms.index(t) for t in g.own] if has_own else []
        plan.append((g.terms, beta, own_terms, own_at, own_beta, [number[(f.v, f.u)] for f in g.fits]))

    block = max(64, min(BLOCK_ROWS, BLOCK_VALUES // max(len(fits), 1)))

    def stats(batches):
        total = [0.0] * len(plan)
        seen = False
        for batch in batches:
            if not len(batch):
                continue
            seen = True
            x, mem = matrix_of(batch.column(0)), matrix_of(batch.column(2), int)
            y = batch.column(1).to_numpy(zero_copy_only=False).astype(float)
            for at in range(0, len(y), block):
                rows = slice(at, at + block)
                masks = np.column_stack([_train_mask(mem[rows], v, u) for v, u in splits]).astype(float)
                for i, group in enumerate(plan):
                    total[i] = total[i] + _group_sums(group, x[rows], y[rows], masks, likelihood)
        if seen:
            yield _sum_batch(dict(enumerate(total)))

    sums = train.select("x", "y", "mem").mapInArrow(stats, _SUM_SCHEMA).repartition(ADDING_TASKS).mapInArrow(_added, _SUM_SCHEMA)
    out = {}
    for part, total in _totals(sums.toArrow().to_batches()).items():
        g = groups[part]
        total = total.reshape(-1, len(g.fits))
        k = len(g.terms) + 1
        half = k * (k + 1) // 2
        for i, (f, places) in enumerate(zip(g.fits, g.places)):
            col = total[:, i]
            if not col[-1]:
                continue
            size = k + (g.own[0] is not None)
            h = np.zeros((size, size))
            a, b = np.triu_indices(k)
            h[a, b] = h[b, a] = col[:half]
            rest = col[half:]
            if size > k:
                h[k, :], h[:, k] = rest[:size], rest[:size]
                rest = rest[size:]
            out[f.fit_id] = np.concatenate([h[np.ix_(places, places)].ravel(), rest[:size][places], rest[size:]])
    return out


def _lasso_steps(h: np.ndarray, c: np.ndarray, lam: np.ndarray, n: np.ndarray, start: np.ndarray, sweeps: int = 200) -> np.ndarray:
    """Coordinate descent for min 1/(2n) b'Hb - c'b/n + lam * |b[1:]|_1 (intercept unpenalised), for many fits
    of the same size at once; the first axis of every argument counts the fits."""
    b = start.copy()
    hn, cn = h / n[:, None, None], c / n[:, None]
    going = np.arange(len(b))
    for _ in range(sweeps):
        old, now, hg, cg = b[going], b[going], hn[going], cn[going]
        for j in range(b.shape[1]):
            d = hg[:, j, j]
            r = cg[:, j] - np.einsum("fk,fk->f", hg[:, j], now) + d * now[:, j]
            if j:
                r = np.sign(r) * np.maximum(np.abs(r) - lam[going], 0.0)
            now[:, j] = np.where(d > 0, r / np.where(d > 0, d, 1.0), 0.0)
        b[going] = now
        going = going[np.max(np.abs(now - old), axis=1) >= 1e-10]
        if not len(going):
            break
    return b


def _penalised(fits: list[FitSpec], stats: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """The next coefficients of the lasso fits among ``fits``."""
    sizes: dict[int, list[FitSpec]] = {}
    for f in fits:
        if f.lam > 0 and f.fit_id in stats:
            sizes.setdefault(len(f.beta), []).append(f)
    found = {}
    for k, same in sizes.items():
        sums, beta = np.array([stats[f.fit_id] for f in same]), np.array([f.beta for f in same])
        h = sums[:, : k * k].reshape(-1, k, k)
        c = np.einsum("fjk,fk->fj", h, beta) + sums[:, k * k : k * k + k]
        new = _lasso_steps(h, c, np.array([f.lam for f in same]), np.maximum(sums[:, -1], 1.0), beta)
        found |= {f.fit_id: b for f, b in zip(same, new)}
    return found


def fit_logistic(train: DataFrame, fits: list[FitSpec], v_count: int, max_iter: int = MAX_ITER) -> list[FitSpec]:
    """Advance every fit to convergence (or ``max_iter`` steps) with batched Newton passes.

    Plain fits take Newton steps with a tiny ridge; lasso fits (``lam`` > 0) take a proximal Newton
    step, solving the penalised quadratic model by coordinate descent. A fit whose subset has no
    rows keeps its zero start and is marked not converged.
    """
    active = list(fits)
    for it in range(max_iter):
        if not active:
            break
        stats = _newton_stats(train, active, v_count)
        penalised = _penalised(active, stats)
        still = []
        for f in active:
            vec = stats.get(f.fit_id)
            if vec is None:
                continue
            k = len(f.beta)
            h = vec[: k * k].reshape(k, k)
            g = vec[k * k : k * k + k]
            f.n_rows = vec[k * k + k + 1]
            f.hessian = h
            if f.lam > 0:
                new = penalised[f.fit_id]
                step = new - f.beta
            else:
                try:
                    step = np.linalg.solve(h + RIDGE * np.eye(k), g)
                except np.linalg.LinAlgError:
                    step = np.linalg.lstsq(h + RIDGE * np.eye(k), g, rcond=None)[0]
                new = f.beta + step
            f.beta = new
            f.n_iter = it + 1
            if np.max(np.abs(step)) < TOL * (1 + np.max(np.abs(new))):
                f.converged = True
            elif np.max(np.abs(new)) > 50:
                f.converged = False
            else:
                still.append(f)
        active = still
    return fits


def maximise_likelihood(train: DataFrame, fits: list[FitSpec], v_count: int, tolerance: float = 1e-10, max_iter: int = 80,
                        rivals: dict[int, object] | None = None) -> list[FitSpec]:
    """Newton steps, halved where they overshoot, until no step raises a fit's ``log_likelihood``.

    Rows that a fit separates let its coefficients grow without end while the likelihood nears its supremum; that
    counts as success here. Without rows the log-likelihood is 0. Where only the best of several fits matters, ``rivals``
    gives each fit's contest: a fit ends early once it is so far behind that its remaining steps can't win it.
    """
    rivals = rivals or {}
    lead: dict[object, float] = {}
    best = {f.fit_id: (-math.inf, f.beta) for f in fits}
    active = list(fits)
    for it in range(max_iter):
        if not active:
            break
        stats = _newton_stats(train, active, v_count, likelihood=True)
        for f in active:
            if f.fit_id in rivals and f.fit_id in stats:
                lead[rivals[f.fit_id]] = max(lead.get(rivals[f.fit_id], -math.inf), stats[f.fit_id][-2])
        still = []
        for f in active:
            vec = stats.get(f.fit_id)
            if vec is None:
                continue
            k = len(f.beta)
            before, beta = best[f.fit_id]
            now = vec[-2]
            if now < before - tolerance:
                f.beta = (f.beta + beta) / 2
                still.append(f)
                continue
            best[f.fit_id] = (now, f.beta)
            f.log_likelihood, f.n_rows, f.hessian = now, vec[-1], vec[: k * k].reshape(k, k)
            if now - before <= tolerance:
                f.converged = True
                continue
            g = vec[k * k : k * k + k]
            step = np.linalg.lstsq(f.hessian + RIDGE * np.eye(k), g, rcond=None)[0]
            # a step promises half of g'step; separated rows give up to twice that in all
            if it > 1 and f.fit_id in rivals and now + BEHIND * float(g @ step) / 2 + 1e-6 < lead[rivals[f.fit_id]]:
                continue
            f.beta = f.beta + step
            still.append(f)
        active = still
    for f in fits:
        f.beta = best[f.fit_id][1]
    return fits


def cross_products(train: DataFrame, terms: list[Term], v_count: int) -> np.ndarray:
    """X'X of the intercept and ``terms`` over all training rows, in one pass; zeros without rows."""
    k = len(terms) + 1
    found = _newton_stats(train, [FitSpec(0, 0, 0, terms)], v_count)
    # with all coefficients 0 every row weighs 1/4
    return 4 * found[0][: k * k].reshape(k, k) if found else np.zeros((k, k))


def wald_pvalue(f: FitSpec, j: int = 1) -> float:
    """Two-sided Wald p-value of coefficient ``j``; 1 when not estimable."""
    if f.hessian is None or not f.converged:
        return 1.0
    try:
        cov = np.linalg.inv(f.hessian)
    except np.linalg.LinAlgError:
        return 1.0
    var = cov[j, j]
    if not np.isfinite(var) or var <= 0:
        return 1.0
    z = f.beta[j] / math.sqrt(var)
    return math.erfc(abs(z) / math.sqrt(2.0))


def lambda_max(train: DataFrame, v_count: int, splits: list[tuple[int, int]], p: int) -> dict[tuple[int, int], float]:
    """Per split, the smallest L1 penalty that zeroes every coefficient: max |x_j'(y - ybar)| / n."""
    probe = []
    for i, (v, u) in enumerate(splits):
        probe.append(FitSpec(i, v, u, list(range(p))))
    # intercept-only start at the split's mean outcome: one pass for the means, one for gradients
    base = _newton_stats(train, [FitSpec(i, v, u, []) for i, (v, u) in enumerate(splits)], v_count)
    for f in probe:
        vec = base.get(f.fit_id)
        if vec is None:
            continue
        n, sy = vec[-1], vec[1] + 0.0
        # with beta = 0 the intercept gradient is sum(y - 1/2); recover mean(y) from it
        ybar = (sy + 0.5 * n) / n if n else 0.5
        ybar = min(max(ybar, 1e-6), 1 - 1e-6)
        f.beta = np.zeros(p + 1)
        f.beta[0] = math.log(ybar / (1 - ybar))
    grads = _newton_stats(train, probe, v_count)
    out = {}
    for f in probe:
        vec = grads.get(f.fit_id)
        if vec is None:
            continue
        k = p + 1
        g = vec[k * k : k * k + k]
        n = vec[-1]
        out[splits[f.fit_id]] = float(np.max(np.abs(g[1:])) / n) if n and p else 0.0
    return out


_PRED_SCHEMA = T.StructType(
    [
        T.StructField("ptid", T.StringType()),
        T.StructField("fit_id", T.IntegerType()),
        T.StructField("pred", T.DoubleType()),
    ]
)


def held_out_predictions(data: DataFrame, fits: list[FitSpec], v_count: int) -> DataFrame:
    """(ptid, fit_id, pred) for each fit on its held-out rows (see ``_test_mask``)."""
    plan = [(f.fit_id, f.v, f.u, list(f.features), f.beta.copy()) for f in fits]

    def predict(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x, mem = np.vstack(pdf["x"].to_numpy()), np.vstack(pdf["mem"].to_numpy()).astype(int)
            fold = pdf["fold"].to_numpy(dtype=int)
            ids = pdf["ptid"].to_numpy()
            parts = []
            for fid, v, u, feats, beta in plan:
                mask = _test_mask(mem, fold, v, u)
                if not mask.any():
                    continue
                p = _sigmoid(_design(x[mask], feats) @ beta)
                parts.append(pd.DataFrame({"ptid": ids[mask], "fit_id": fid, "pred": p}))
            if parts:
                yield pd.concat(parts, ignore_index=True)

    return data.select("ptid", "x", "y", "mem", "fold").mapInPandas(predict, _PRED_SCHEMA)


def held_out_loss(train: DataFrame, fits: list[FitSpec], v_count: int) -> dict[int, float]:
    """Log loss of each fit, summed over its held-out rows (see ``_test_mask``); all fits have the same terms."""
    terms, beta = fits[0].features, np.column_stack([f.beta for f in fits])
    splits = sorted({(f.v, f.u) for f in fits})
    split = [splits.index((f.v, f.u)) for f in fits]

    def losses(batches):
        total = np.zeros(len(split))
        for batch in batches:
            if not len(batch):
                continue
            x, mem = matrix_of(batch.column(0)), matrix_of(batch.column(2), int)
            y, fold = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 3))
            for at in range(0, len(y), BLOCK_ROWS):
                rows = slice(at, at + BLOCK_ROWS)
                masks = np.column_stack([_test_mask(mem[rows], fold[rows], v, u) for v, u in splits])
                p = np.clip(_sigmoid(_design(x[rows], terms) @ beta), 1e-15, 1 - 1e-15)
                total += np.sum(-np.log(np.where(y[rows, None] == 1, p, 1 - p)) * masks[:, split], axis=0)
        yield _sum_batch({0: total})

    found = _totals(train.select("x", "y", "mem", "fold").mapInArrow(losses, _SUM_SCHEMA).toArrow().to_batches())
    return {f.fit_id: float(loss) for f, loss in zip(fits, found.get(0, np.zeros(len(fits))))}


def probability(f: FitSpec, x: F.Column | None = None) -> F.Column:
    """The fit's probability for the feature array ``x`` as a JVM expression."""
    eta = F.least(F.greatest(linear_predictor(f.beta, f.features, x), F.lit(-CLIP)), F.lit(CLIP))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def linear_predictor(beta: np.ndarray, features: list[Term], x: F.Column | None = None) -> F.Column:
    """``beta0 + sum beta_j term_j`` over the feature array ``x`` as a JVM expression, for scoring without Python."""
    x = F.col("x") if x is None else x
    expr = F.lit(float(beta[0]))
    for coef, term in zip(beta[1:], features):
        expr = expr + F.lit(float(coef)) * term_column(x, term)
    return expr
