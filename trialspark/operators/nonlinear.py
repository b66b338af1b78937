"""Nonlinear one-unit components of a standardised marker panel, fitted per group.

Each component is a small autoencoder with a one-number code: the code is a weighted sum of the
markers, z = w'x, and each marker is rebuilt by a monotone curve of it, a_j + b_j tanh(z). Components
are added one at a time, each fitted to what the earlier ones left unexplained. Fitting is full-batch
gradient descent (Adam) where every step is one Spark pass: tasks sum the squared-error gradient of
their rows per group (NumPy on Arrow batches) and only parameter-sized vectors reach the driver.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks run NumPy code defined here; shipping this module's functions with the task (by value)
# means executors need only NumPy and pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS = 120
LEARNING_RATE = 0.05


def _unpack(theta: np.ndarray, p: int):
    return theta[:p], theta[p : 2 * p], theta[2 * p : 3 * p]


def _grad_pass(df: DataFrame, group_col: str, x_col: str, params: dict, p: int) -> dict:
    """Per group: [gradient (3p), squared error, rows] of the current parameters."""
    frozen = {g: t.copy() for g, t in params.items()}

    def grads(batches):
        acc = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            for g, part in pdf.groupby(group_col):
                if g not in frozen:
                    continue
                x = np.vstack(part[x_col].to_numpy())
                w, a, b = _unpack(frozen[g], p)
                t = np.tanh(x @ w)
                r = a + np.outer(t, b) - x
                ga = 2 * r.sum(axis=0)
                gb = 2 * (r * t[:, None]).sum(axis=0)
                gw = 2 * x.T @ ((r @ b) * (1 - t * t))
                vec = np.concatenate([gw, ga, gb, [float((r * r).sum()), float(len(x))]])
                acc[g] = acc[g] + vec if g in acc else vec
        if acc:
            yield pd.DataFrame([(int(g), i, float(v)) for g, vec in acc.items() for i, v in enumerate(vec)],
                               columns=["g", "pos", "val"])

    rows = (
        df.select(group_col, x_col)
        .mapInPandas(grads, "g int, pos int, val double")
        .groupBy("g", "pos")
        .agg(F.sum("val").alias("val"))
        .collect()
    )
    out: dict[int, dict[int, float]] = {}
    for r in rows:
        out.setdefault(r["g"], {})[r["pos"]] = r["val"]
    return {g: np.array([d[i] for i in range(len(d))]) for g, d in out.items()}


def fit_component(df: DataFrame, group_col: str, x_col: str, starts: dict, p: int, steps: int = STEPS) -> tuple[dict, dict]:
    """Adam on the mean squared reconstruction error; returns (parameters, mse) per group."""
    theta = {g: s.copy() for g, s in starts.items()}
    m = {g: np.zeros_like(s) for g, s in starts.items()}
    v = {g: np.zeros_like(s) for g, s in starts.items()}
    mse = {}
    for step in range(1, steps + 1):
        stats = _grad_pass(df, group_col, x_col, theta, p)
        for g, vec in stats.items():
            n = max(vec[-1], 1.0)
            grad = vec[: 3 * p] / n
            mse[g] = vec[3 * p] / (n * p)
            m[g] = 0.9 * m[g] + 0.1 * grad
            v[g] = 0.999 * v[g] + 0.001 * grad * grad
            mh, vh = m[g] / (1 - 0.9**step), v[g] / (1 - 0.999**step)
            theta[g] = theta[g] - LEARNING_RATE * mh / (np.sqrt(vh) + 1e-8)
    final = _grad_pass(df, group_col, x_col, theta, p)
    mse = {g: vec[3 * p] / (max(vec[-1], 1.0) * p) for g, vec in final.items()}
    return theta, mse


def nonlinear_components(df: DataFrame, group_col: str, x_col: str, starts: dict, p: int, k: int = 2):
    """``k`` components per group, each fitted to the residual of the earlier ones.

    ``starts`` gives a start direction per group (for example the leading principal direction).
    Returns [(component, parameters per group, mse per group)] and the final residual frame.
    """
    out = []
    cur = df
    for comp in range(1, k + 1):
        init = {g: np.concatenate([s, np.zeros(p), s.copy()]) for g, s in starts.items()}
        theta, mse = fit_component(cur.checkpoint(), group_col, x_col, init, p)
        out.append((comp, theta, mse))
        expr = None
        for g, t in theta.items():
            w, a, b = _unpack(t, p)
            z = F.tanh(F.aggregate(F.zip_with(F.col(x_col), F.array(*[F.lit(float(c)) for c in w]), lambda x, y: x * y),
                                   F.lit(0.0), lambda s, y: s + y))
            res = F.transform(F.col(x_col), lambda xj, j: xj - (F.element_at(F.array(*[F.lit(float(c)) for c in a]), j + 1)
                                                               + F.element_at(F.array(*[F.lit(float(c)) for c in b]), j + 1) * z))
            expr = F.when(F.col(group_col) == g, res) if expr is None else expr.when(F.col(group_col) == g, res)
        cur = cur.withColumn(x_col, expr)
    return out, cur
