"""Aggregations: cross tabs, summaries, missingness, correlations, weighted moments and ROC/AUC.

Moments are single grouped aggregates (partial aggregation on the executors, only p x p numbers per
group at the end). Rank-based statistics go through :mod:`trialspark.operators.ranking`, which never
puts a whole group into one task.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.functions.exprs import correlation
from trialspark.operators.ranking import average_rank, exact_percentiles, value_prefix_sums


def level_grid(spark: SparkSession, levels: dict[str, list]) -> DataFrame:
    """All combinations of declared levels (a small fixed table)."""
    names = list(levels)
    rows = list(product(*[levels[n] for n in names]))
    return spark.createDataFrame(rows, schema=", ".join(f"{n} int" for n in names))


def crosstab_counts(df: DataFrame, levels: dict[str, list], out: str = "n") -> DataFrame:
    """N-way counts over declared levels with zero cells kept; rows null in a dimension are left out."""
    dims = list(levels)
    cond = None
    for d in dims:
        c = F.col(d).isNotNull()
        cond = c if cond is None else cond & c
    counts = df.where(cond).groupBy(*dims).agg(F.count(F.lit(1)).alias(out))
    grid = level_grid(df.sparkSession, levels)
    return grid.join(F.broadcast(counts), dims, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0).cast("long")))


def sampling_fractions(df: DataFrame, flag: str, by: str) -> DataFrame:
    return (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(flag) == 1).alias("n_sampled"))
        .withColumn("fraction", F.try_divide(F.col("n_sampled").cast("double"), F.col("n")))
    )


def summarize_long(long: DataFrame, group_cols, value_col: str = "value") -> DataFrame:
    """n, n_null, min, quartiles (exact, interpolated), mean and max per group.

    Group columns must be non-null (encode null levels before calling).
    """
    g = list(group_cols)
    base = long.groupBy(*g).agg(
        F.count(value_col).alias("n"),
        F.count_if(F.col(value_col).isNull()).alias("n_null"),
        F.min(value_col).alias("min"),
        F.avg(value_col).alias("mean"),
        F.max(value_col).alias("max"),
    )
    q = exact_percentiles(long, g, value_col, [0.25, 0.5, 0.75])
    qw = q.groupBy(*g).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    return base.join(qw, g, "left")


def missingness_profile(df: DataFrame, cols, arm_col: str = "trt") -> DataFrame:
    """Null count and percentage per column, overall ('all') and per arm, in one rollup pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"m_{i}") for i, c in enumerate(cols)]
    r = df.rollup(arm_col).agg(*aggs, F.grouping(arm_col).alias("_g"))
    r = r.withColumn("arm", F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col(arm_col).cast("string")))
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("n_missing")) for i, c in enumerate(cols)]
    long = r.select("arm", "_rows", F.inline(F.array(*items)))
    return long.select(
        "column_name", "arm", "n_missing",
        (F.lit(100.0) * F.col("n_missing") / F.col("_rows")).alias("pct"),
    )


def pearson_matrix(df: DataFrame, cols, by) -> DataFrame:
    """Ordered-pair sample correlations per group: (by..., marker_a, marker_b, n, r).

    r is null when n < 3 or a column is constant; the diagonal is exactly 1.
    """
    by = list(by)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.stddev_samp(c).alias(f"_sd_{i}") for i, c in enumerate(cols)]
    aggs += [correlation(a, b).alias(f"_r_{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j]
    m = df.groupBy(*by).agg(*aggs)
    items = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            ok = (F.col("_n") >= 3) & (F.col(f"_sd_{i}") > 0) & (F.col(f"_sd_{j}") > 0)
            if i == j:
                r = F.when(ok, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                r = F.when(ok, F.col(f"_r_{lo}_{hi}"))
            items.append(F.struct(F.lit(a).alias("marker_a"), F.lit(b).alias("marker_b"), r.alias("r")))
    return m.select(*by, F.col("_n").alias("n"), F.inline(F.array(*items)))


def spearman_matrix(df: DataFrame, cols, by, key: str = "ptid") -> DataFrame:
    """Pearson correlation of average ranks per group, over the given (complete) rows."""
    by = list(by)
    items = [F.struct(F.lit(c).alias("_m"), F.col(c).alias("_v")) for c in cols]
    long = df.select(key, *by, F.inline(F.array(*items)))
    ranked = average_rank(long, by + ["_m"], "_v", out="_rank")
    wide = ranked.groupBy(key, *by).pivot("_m", list(cols)).agg(F.first("_rank"))
    return pearson_matrix(wide, cols, by)


def weighted_covariance(df: DataFrame, cols, weight: str, by) -> DataFrame:
    """Weights scaled to sum to 1: cov = sum(w (x - mx)(y - my)) / (1 - sum(w^2)), and its correlation.

    Two passes: weighted means per group (a small table, broadcast), then centred products.
    """
    by = list(by)
    means = df.groupBy(*by).agg(
        F.sum(weight).alias("_W"),
        F.sum(F.col(weight) * F.col(weight)).alias("_W2"),
        *[(F.sum(F.col(weight) * F.col(c)) / F.sum(weight)).alias(f"_mu_{i}") for i, c in enumerate(cols)],
    )
    j = df.join(F.broadcast(means), by, "inner")
    aggs = [F.first("_W").alias("_W"), F.first("_W2").alias("_W2")]
    for i, a in enumerate(cols):
        for k, b in enumerate(cols):
            if i <= k:
                aggs.append(
                    F.sum(F.col(weight) * (F.col(a) - F.col(f"_mu_{i}")) * (F.col(b) - F.col(f"_mu_{k}"))).alias(f"_s_{i}_{k}")
                )
    s = j.groupBy(*by).agg(*aggs)
    denom = F.col("_W") * (F.lit(1.0) - F.col("_W2") / (F.col("_W") * F.col("_W")))

    def cov(i, k):
        lo, hi = min(i, k), max(i, k)
        return F.try_divide(F.col(f"_s_{lo}_{hi}"), denom)

    items = []
    for i, a in enumerate(cols):
        for k, b in enumerate(cols):
            c = cov(i, k)
            corr = F.try_divide(c, F.sqrt(cov(i, i) * cov(k, k)))
            items.append(F.struct(F.lit(a).alias("marker_a"), F.lit(b).alias("marker_b"), c.alias("cov"), corr.alias("corr")))
    return s.select(*by, F.inline(F.array(*items)))


def _auc_sums(df: DataFrame, group_cols, score: str, label: str, weight: str | None) -> DataFrame:
    y = F.col(label)
    measures = {
        "c": F.when(y, F.lit(1)).otherwise(F.lit(0)),
        "k": F.when(~y, F.lit(1)).otherwise(F.lit(0)),
    }
    if weight:
        measures["wc"] = F.when(y, F.col(weight)).otherwise(F.lit(0.0))
        measures["wk"] = F.when(~y, F.col(weight)).otherwise(F.lit(0.0))
    return value_prefix_sums(df.where(y.isNotNull()), group_cols, score, measures)


def auc_table(df: DataFrame, group_cols, score: str, label: str, weight: str | None = None) -> DataFrame:
    """AUC per group (ties one half): share of (case, control) pairs with the case scoring higher.

    With a weight, each pair counts as the product of the two weights. Also DeLong's standard error
    from case and control placement values. Null when a group has no case or no control.
    """
    g = list(group_cols)
    ps = _auc_sums(df, g, score, label, weight)
    case_pl = F.try_divide(F.col("k_below") + F.lit(0.5) * F.col("k"), F.col("k_total"))
    ctrl_pl = F.try_divide(F.col("c_total") - F.col("c_below") - F.col("c") + F.lit(0.5) * F.col("c"), F.col("c_total"))
    aggs = [
        F.max("c_total").alias("n_cases"),
        F.max("k_total").alias("n_controls"),
        F.sum(F.col("c") * (F.col("k_below") + F.lit(0.5) * F.col("k"))).alias("_num"),
        F.sum(F.col("c") * case_pl).alias("_sc"),
        F.sum(F.col("c") * case_pl * case_pl).alias("_sc2"),
        F.sum(F.col("k") * ctrl_pl).alias("_sk"),
        F.sum(F.col("k") * ctrl_pl * ctrl_pl).alias("_sk2"),
    ]
    if weight:
        aggs += [
            F.sum(F.col("wc") * (F.col("wk_below") + F.lit(0.5) * F.col("wk"))).alias("_wnum"),
            F.max("wc_total").alias("_wc"),
            F.max("wk_total").alias("_wk"),
        ]
    a = ps.groupBy(*g).agg(*aggs)
    valid = (F.col("n_cases") > 0) & (F.col("n_controls") > 0)
    auc = F.when(valid, F.try_divide(F.col("_num"), F.col("n_cases") * F.col("n_controls")))
    nc, nk = F.col("n_cases"), F.col("n_controls")
    var_c = F.try_divide(F.col("_sc2") - F.try_divide(F.col("_sc") * F.col("_sc"), nc), nc - F.lit(1))
    var_k = F.try_divide(F.col("_sk2") - F.try_divide(F.col("_sk") * F.col("_sk"), nk), nk - F.lit(1))
    se = F.when(valid, F.sqrt(F.greatest(F.try_divide(var_c, nc) + F.try_divide(var_k, nk), F.lit(0.0))))
    cols = [*g, "n_cases", "n_controls", auc.alias("auc"), se.alias("se")]
    if weight:
        cols.append(F.when(valid, F.try_divide(F.col("_wnum"), F.col("_wc") * F.col("_wk"))).alias("auc_weighted"))
    return a.select(*cols)


def roc_points(df: DataFrame, group_cols, score: str, label: str) -> DataFrame:
    """Per distinct score t: share of controls and of cases scoring at least t."""
    g = list(group_cols)
    ps = _auc_sums(df, g, score, label, None)
    return ps.select(
        *g,
        F.col(score).alias("threshold"),
        F.try_divide((F.col("k_total") - F.col("k_below")).cast("double"), F.col("k_total")).alias("fpr"),
        F.try_divide((F.col("c_total") - F.col("c_below")).cast("double"), F.col("c_total")).alias("tpr"),
    )
