"""Imputation operators built from aggregates: regression cascades, Deming fills, constant fills,
keyed donor draws and logistic draws.

Fits are grouped aggregates (sums of products) computed on the executors; only a handful of
coefficients per group come back, as scalar subqueries or small broadcast tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.functions.exprs import keyed_normal


def regression_cascade(df: DataFrame, target: str, predictors, out: str = "imputed") -> DataFrame:
    """Fill ``target`` from one-predictor least-squares fits, in predictor order.

    Each step refits on the target including earlier fills, then fills rows still missing that have
    the step's predictor. The original column is kept.
    """
    cur = df.withColumn(out, F.col(target))
    for x in predictors:
        fit = cur.agg(F.regr_slope(out, x).alias("b"), F.regr_intercept(out, x).alias("a"))
        a = fit.select("a").scalar()
        b = fit.select("b").scalar()
        cur = cur.withColumn(out, F.coalesce(F.col(out), a + b * F.col(x)))
    return cur


def deming_fit(df: DataFrame, x: str, y: str, by=()) -> DataFrame:
    """Errors-in-variables line with equal error variances, per group.

    b = (syy - sxx + sqrt((syy - sxx)^2 + 4 sxy^2)) / (2 sxy), a = my - b mx; also the sample sd of
    the orthogonal residuals (y - a - b x) / sqrt(1 + b^2).
    """
    by = list(by)
    m = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*by).agg(
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.var_samp(x).alias("sxx"), F.var_samp(y).alias("syy"), F.covar_samp(x, y).alias("sxy"),
        F.count(F.lit(1)).alias("n_fit"),
    )
    d = F.col("syy") - F.col("sxx")
    b = (d + F.sqrt(d * d + F.lit(4.0) * F.col("sxy") * F.col("sxy"))) / (F.lit(2.0) * F.col("sxy"))
    m = m.withColumn("b", b).withColumn("a", F.col("my") - F.col("b") * F.col("mx"))
    # variance of orthogonal residuals: var(y - b x) / (1 + b^2)
    var_res = (F.col("syy") - F.lit(2.0) * F.col("b") * F.col("sxy") + F.col("b") * F.col("b") * F.col("sxx")) / (
        F.lit(1.0) + F.col("b") * F.col("b")
    )
    return m.withColumn("sd_res", F.sqrt(F.greatest(var_res, F.lit(0.0))))


def deming_fill(df: DataFrame, x: str, y: str, fit: DataFrame, key: str, by=(), seed: int = 42,
                floor_at: float | None = None, out: str = "y_imputed") -> DataFrame:
    """Rows with ``x`` and no ``y`` get a + b x plus keyed normal noise; optionally floored."""
    by = list(by)
    f = F.broadcast(fit.select(*by, "a", "b", "sd_res")) if by else F.broadcast(fit.select("a", "b", "sd_res"))
    j = df.join(f, by, "left") if by else df.join(f, how="left")
    fill = F.col("a") + F.col("b") * F.col(x) + F.col("sd_res") * keyed_normal("deming", key, seed=seed)
    val = F.when(F.col(y).isNull() & F.col(x).isNotNull(), fill).otherwise(F.col(y))
    if floor_at is not None:
        val = F.when(val < F.lit(floor_at), F.lit(floor_at)).otherwise(val)
    return j.withColumns({out: val, "imputed": F.col(y).isNull() & F.col(x).isNotNull()})


def fill_constant(df: DataFrame, cols, by) -> DataFrame:
    """Nulls take the group's single observed value when a column has exactly one in the group."""
    by = list(by)
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    g = F.broadcast(df.groupBy(*by).agg(*aggs))
    j = df.join(g, by, "left")
    return j.select(
        *[c for c in df.columns if c not in cols],
        *[
            F.coalesce(F.col(c), F.when(F.col(f"_lo_{c}") == F.col(f"_hi_{c}"), F.col(f"_lo_{c}"))).alias(c)
            for c in cols
        ],
    )
