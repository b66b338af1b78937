"""Marker-panel jobs built on small p x p matrices: diversity weights and nonlinear components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialspark.operators import stats as st
from trialspark.operators.panels import diversity_weights as tree_weights
from trialspark.plans.common import current
from trialspark.plans.markers import DAY29_MARKERS, _complete_day29, _matrices


def diversity_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per arm, weights of the day-29 main markers from an average-linkage tree on 1 - Pearson r.

    The correlation matrix is aggregated by Spark over participants with all five markers; the tree
    over five leaves is built on the driver.
    """
    rows = _complete_day29(current(spark, root)).select("ptid", "trt", *DAY29_MARKERS)
    mats = _matrices(st.pearson_matrix(rows, DAY29_MARKERS, ["trt"]), "r")
    out = []
    for trt, m in sorted(mats.items()):
        w = tree_weights(m)
        out += [(int(trt), name, float(x)) for name, x in zip(DAY29_MARKERS, w)]
    return spark.createDataFrame(out, "trt int, marker string, weight double")


def nonlinear_components(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Nonlinear one-unit components of the standardised day-29 main markers per arm.

    One row per (trt, component, marker): the code weight, the decoder offset and scale, and the mean
    squared reconstruction error per marker cell left after that component (``mse``; the markers are
    standardised, so this is close to the share of variance still unexplained).
    """
    import numpy as np
    from pyspark.sql import functions as F

    from trialspark.operators.nonlinear import nonlinear_components as fit
    from trialspark.plans.markers import _eig_desc, _standardized_complete

    z = _standardized_complete(spark, root)
    mats = _matrices(st.pearson_matrix(z, DAY29_MARKERS, ["trt"]), "r")
    starts = {}
    for trt, m in mats.items():
        vals, vecs = _eig_desc(np.nan_to_num(m))
        starts[int(trt)] = vecs[:, 0] * 0.5
    data = z.select(F.col("trt").cast("int").alias("trt"), F.array(*[F.col(c) for c in DAY29_MARKERS]).alias("x"))
    comps, _ = fit(data, "trt", "x", starts, len(DAY29_MARKERS), k)
    p = len(DAY29_MARKERS)
    rows = []
    for comp, theta, mse in comps:
        for trt, t in theta.items():
            w, a, b = t[:p], t[p : 2 * p], t[2 * p :]
            for j, name in enumerate(DAY29_MARKERS):
                rows.append((trt, comp, name, float(w[j]), float(a[j]), float(b[j]), float(mse[trt])))
    return spark.createDataFrame(rows, "trt int, component int, marker string, weight double, offset double, scale double, mse double")
