"""Composite scores: the leading direction of many markers, from moments summed where the rows are."""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks run NumPy code defined here; shipping it by value means executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _summed_products(rows: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Weighted cross-products of (1, x - centre) over all rows of ``x array<double>, w double``."""
    size = len(centre) + 1

    def products(batches):
        import pandas as pd

        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                z = np.column_stack([np.ones(len(batch)), np.vstack(batch["x"].to_numpy()) - centre])
                total += z.T @ (z * batch["w"].to_numpy(dtype=float)[:, None])
        yield pd.DataFrame({"at": np.arange(size * size), "total": total.ravel()})

    sums = rows.select("x", "w").mapInPandas(products, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    out = np.zeros(size * size)
    for r in sums:
        out[r["at"]] = r["total"]
    return out.reshape(size, size)


def weighted_covariance_matrix(rows: DataFrame, p: int) -> np.ndarray:
    """Covariance of the ``p`` entries of ``x`` with weights ``w`` scaled to sum to 1; NaN without weight.

    The first pass finds the means, the second sums products around them. Only matrices of p x p leave the tasks.
    """
    first = _summed_products(rows, np.zeros(p))
    if first[0, 0] <= 0:
        return np.full((p, p), np.nan)
    around = _summed_products(rows, first[0, 1:] / first[0, 0])
    return around[1:, 1:] / around[0, 0]


def leading_direction(cov: np.ndarray) -> np.ndarray | None:
    """Unit eigenvector of the largest eigenvalue, with a positive sum; None if nothing varies."""
    if not cov.size or not np.isfinite(cov).all() or cov.diagonal().max() < 1e-20:
        return None
    vector = np.linalg.eigh(cov)[1][:, -1]
    return -vector if vector.sum() < 0 else vector


def composite(values: str, loadings: np.ndarray) -> Column:
    """Sum of loading times value over an array column."""
    return reduce(lambda a, b: a + b, [F.get(F.col(values), F.lit(i)) * float(w) for i, w in enumerate(loadings)])
