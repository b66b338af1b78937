"""Marker jobs: limits, reshaping, censoring and fold rises, summaries, correlations, weighted
quantiles and categories, standardised and composite scores, AUC and principal components."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialspark.functions.exprs import correlation
from trialspark.operators import markers as mk
from trialspark.operators import stats as st
from trialspark.operators.ranking import value_prefix_sums, weighted_quantiles
from trialspark.plans.common import CURRENT_SQL, DESIGN_SQL, current, design_day29
from trialspark.sources.schemas import MAIN_ASSAYS, VISIT_PREFIX, main_marker_columns
from trialspark.sources.tables import read_table

DAY29_MARKERS = [f"day29_{a}" for a in MAIN_ASSAYS]
BASELINE_MARKERS = [f"b_{a}" for a in MAIN_ASSAYS]


def _long_sql(cols, extra="") -> str:
    """SQL that stacks wide marker columns into (ptid, marker, value) rows of the CTE named by caller."""
    return "\nUNION ALL\n".join(f"SELECT ptid{extra}, '{c}' AS marker, {c} AS value FROM {{src}}" for c in cols)


# --------------------------------------------------------------------------------------------
# Limits, reshaping, censoring, fold rises
# --------------------------------------------------------------------------------------------


def load_assay_limits(spark: SparkSession, root: str) -> DataFrame:
    """The assay dimension with the upper limit parsed (text that is not a number means no cap)."""
    lim = mk.assay_limits(read_table(spark, root, "assay_limits"))
    return lim.select("assay", "panel", "lod", "lloq", "uloq_value", "log_lod", "log_lloq", "log_uloq")


LOAD_ASSAY_LIMITS_SQL = """
WITH a AS (SELECT *, TRY_CAST(trim(uloq) AS DOUBLE) AS u FROM assay_limits),
b AS (SELECT *, CASE WHEN isnan(u) THEN NULL ELSE u END AS uloq_value FROM a)
SELECT assay, panel, lod, lloq, uloq_value,
  CASE WHEN lod > 0 THEN log10(lod) END AS log_lod, CASE WHEN lloq > 0 THEN log10(lloq) END AS log_lloq,
  CASE WHEN uloq_value > 0 THEN log10(uloq_value) END AS log_uloq
FROM b"""


def marker_fold_changes(spark: SparkSession, root: str) -> DataFrame:
    """Main markers floored at the detection limit, with fold rises on ULOQ-capped copies."""
    return mk.marker_fold_changes(current(spark, root), read_table(spark, root, "assay_limits"))


def _fold_sql() -> str:
    rows = "\nUNION ALL\n".join(
        f"SELECT ptid, '{a}' AS assay, b_{a} AS b, day29_{a} AS day29, day57_{a} AS day57 FROM cur" for a in MAIN_ASSAYS
    )
    fl = "CASE WHEN {v} < log10(lod) THEN log10(lod / 2) ELSE {v} END"
    cap = "CASE WHEN {v} > log10(u) THEN log10(u) ELSE {v} END"
    return (
        "WITH "
        + CURRENT_SQL
        + f""",
l AS ({rows}),
lim AS (SELECT assay, lod, CASE WHEN isnan(TRY_CAST(trim(uloq) AS DOUBLE)) THEN NULL
                                ELSE TRY_CAST(trim(uloq) AS DOUBLE) END AS u FROM assay_limits),
f AS (SELECT ptid, assay, {fl.format(v='b')} AS b, {fl.format(v='day29')} AS day29, {fl.format(v='day57')} AS day57, u
      FROM l LEFT JOIN lim USING (assay))
SELECT ptid, assay, b, day29, day57,
  {cap.format(v='day29')} - {cap.format(v='b')} AS delta29overb,
  {cap.format(v='day57')} - {cap.format(v='b')} AS delta57overb,
  {cap.format(v='day57')} - {cap.format(v='day29')} AS delta57over29
FROM f"""
    )


MARKER_FOLD_CHANGES_SQL = _fold_sql()


def check_marker_floor(spark: SparkSession, root: str) -> DataFrame:
    """Floored main markers lying below half the detection limit (with 0.1% slack)."""
    fc = marker_fold_changes(spark, root)
    lim = mk.limits_for(read_table(spark, root, "assay_limits"), MAIN_ASSAYS).select("assay", "lod")
    long = fc.select(
        "ptid", "assay",
        F.inline(F.array(*[F.struct(F.lit(v).alias("visit"), F.col(p).alias("value")) for v, p in VISIT_PREFIX.items()])),
    )
    half = F.log10(F.col("lod") / F.lit(2.0))
    bad = long.join(lim, "assay").where(F.col("value") < half - F.lit(0.001) * F.abs(half))
    return bad.select("ptid", "assay", "visit", "value")


CHECK_MARKER_FLOOR_SQL = (
    "WITH "
    + _fold_sql().removeprefix("WITH ").replace("\nSELECT ptid, assay, b, day29, day57,\n", ",\nfc AS (SELECT ptid, assay, b, day29, day57,\n", 1)
    + """),
v AS (SELECT ptid, assay, 'B' AS visit, b AS value FROM fc UNION ALL SELECT ptid, assay, 'Day29', day29 FROM fc
      UNION ALL SELECT ptid, assay, 'Day57', day57 FROM fc)
SELECT ptid, assay, visit, value FROM v JOIN assay_limits USING (assay)
WHERE value < log10(lod / 2) - 0.001 * abs(log10(lod / 2))"""
)


def markers_to_long(spark: SparkSession, root: str) -> DataFrame:
    """Wide main-marker columns to one row per (participant, visit, assay), nulls kept."""
    return mk.markers_to_long(current(spark, root))


MARKERS_TO_LONG_SQL = (
    "WITH "
    + CURRENT_SQL
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT ptid, '{v}' AS visit, '{a}' AS assay, {p}_{a} AS value FROM cur"
        for v, p in VISIT_PREFIX.items()
        for a in MAIN_ASSAYS
    )
)


def convert_units(spark: SparkSession, root: str) -> DataFrame:
    """Main markers converted to reporting units by adding log10 of the assay's factor."""
    long = mk.markers_to_long(current(spark, root)).where(F.col("value").isNotNull())
    return mk.convert_units(long, read_table(spark, root, "assay_limits")).select(
        "ptid", "visit", "assay", "value", "converted"
    )


CONVERT_UNITS_SQL = (
    "WITH "
    + CURRENT_SQL
    + ",\nlng AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT ptid, '{v}' AS visit, '{a}' AS assay, {p}_{a} AS value FROM cur"
        for v, p in VISIT_PREFIX.items()
        for a in MAIN_ASSAYS
    )
    + """)
SELECT ptid, visit, assay, value,
  CASE WHEN conversion_factor IS NULL OR isnan(conversion_factor) THEN value
       ELSE value + log10(conversion_factor) END AS converted
FROM lng LEFT JOIN assay_limits USING (assay) WHERE value IS NOT NULL"""
)


# --------------------------------------------------------------------------------------------
# Summaries and correlations
# --------------------------------------------------------------------------------------------

_NULL_LEVEL = -1


def marker_summary(spark: SparkSession, root: str) -> DataFrame:
    """n, nulls, min, exact quartiles, mean and max per (visit, assay, arm, day-1 case status)."""
    cur = current(spark, root).withColumn(
        "_case", F.coalesce(F.col("event_ind_primary_d1"), F.lit(_NULL_LEVEL))
    )
    long = mk.markers_to_long(cur, keep=("ptid", "trt", "_case"))
    s = st.summarize_long(long, ["visit", "assay", "trt", "_case"])
    case = F.when(F.col("_case") != _NULL_LEVEL, F.col("_case")).cast("int").alias("case_d1")
    return s.select("visit", "assay", "trt", case, "n", "n_null", "min", "q1", "median", "q3", "mean", "max")


MARKER_SUMMARY_SQL = (
    "WITH "
    + CURRENT_SQL
    + ",\nlng AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT ptid, trt, event_ind_primary_d1 AS case_d1, '{v}' AS visit, '{a}' AS assay, {p}_{a} AS value FROM cur"
        for v, p in VISIT_PREFIX.items()
        for a in MAIN_ASSAYS
    )
    + """)
SELECT visit, assay, trt, case_d1, count(value) AS n, count(*) FILTER (WHERE value IS NULL) AS n_null,
  min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
  quantile_cont(value, 0.75) AS q3, avg(value) AS mean, max(value) AS max
FROM lng GROUP BY visit, assay, trt, case_d1"""
)


def _complete_day29(df: DataFrame) -> DataFrame:
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in DAY29_MARKERS]))


def marker_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman correlations among the day-29 main markers per arm, on complete rows."""
    rows = _complete_day29(current(spark, root)).select("ptid", "trt", *DAY29_MARKERS)
    p = st.pearson_matrix(rows, DAY29_MARKERS, ["trt"]).withColumn("method", F.lit("pearson"))
    s = st.spearman_matrix(rows, DAY29_MARKERS, ["trt"]).withColumn("method", F.lit("spearman"))
    cols = ["trt", "method", "marker_a", "marker_b", "n", "r"]
    return p.select(*cols).unionByName(s.select(*cols))


def _corr_sql() -> str:
    req = " AND ".join(f"{c} IS NOT NULL" for c in DAY29_MARKERS)
    ranks = ", ".join(f"rank() OVER (PARTITION BY trt ORDER BY {c}) + (count(*) OVER (PARTITION BY trt, {c}) - 1) / 2.0 AS r_{c}" for c in DAY29_MARKERS)
    parts = []
    for a in DAY29_MARKERS:
        for b in DAY29_MARKERS:
            for method, pa, pb in (("pearson", a, b), ("spearman", f"r_{a}", f"r_{b}")):
                r = "1.0" if a == b else f"corr({pa}, {pb})"
                parts.append(
                    f"SELECT trt, '{method}' AS method, '{a}' AS marker_a, '{b}' AS marker_b, count(*) AS n, "
                    f"CASE WHEN count(*) >= 3 AND stddev_samp({pa}) > 0 AND stddev_samp({pb}) > 0 THEN {r} END AS r "
                    f"FROM rk GROUP BY trt"
                )
    return (
        "WITH "
        + CURRENT_SQL
        + f",\ncomp AS (SELECT * FROM cur WHERE {req}),\nrk AS (SELECT *, {ranks} FROM comp)\n"
        + "\nUNION ALL\n".join(parts)
    )


MARKER_CORRELATIONS_SQL = _corr_sql()


def _ph2_complete(spark: SparkSession, root: str) -> DataFrame:
    return _complete_day29(design_day29(spark, root).where(F.col("ph2")))


def weighted_marker_covariance(spark: SparkSession, root: str) -> DataFrame:
    """Sampling-weighted covariance and correlation of day-29 main markers among phase-2 rows, per arm."""
    rows = _ph2_complete(spark, root).select("trt", "wt", *DAY29_MARKERS)
    return st.weighted_covariance(rows, DAY29_MARKERS, "wt", ["trt"]).select("trt", "marker_a", "marker_b", "cov", "corr")


def _wcov_sql() -> str:
    req = " AND ".join(f"{c} IS NOT NULL" for c in DAY29_MARKERS)
    means = ", ".join(f"sum(wt * {c}) / sum(wt) AS m_{c}" for c in DAY29_MARKERS)

    def cov(a, b):
        return f"(sum(wt * ({a} - m_{a}) * ({b} - m_{b})) / sum(wt)) / (1 - sum(wt * wt) / (sum(wt) * sum(wt)))"

    parts = []
    for a in DAY29_MARKERS:
        for b in DAY29_MARKERS:
            parts.append(
                f"SELECT trt, '{a}' AS marker_a, '{b}' AS marker_b, {cov(a, b)} AS cov, "
                f"{cov(a, b)} / sqrt({cov(a, a)} * {cov(b, b)}) AS corr FROM j GROUP BY trt"
            )
    return (
        "WITH "
        + DESIGN_SQL
        + f",\nr AS (SELECT * FROM design WHERE ph2 AND {req}),\nmu AS (SELECT trt, {means} FROM r GROUP BY trt),\n"
        + "j AS (SELECT * FROM r JOIN mu USING (trt))\n"
        + "\nUNION ALL\n".join(parts)
    )


WEIGHTED_MARKER_COVARIANCE_SQL = _wcov_sql()


# --------------------------------------------------------------------------------------------
# Weighted quantiles and categories
# --------------------------------------------------------------------------------------------

QUANTILE_PROBS = [0.1, 0.25, 0.5, 0.75, 0.9]


def _ph2_long(spark: SparkSession, root: str, cols, keep=("ptid", "trt", "wt")) -> DataFrame:
    d = design_day29(spark, root).where(F.col("ph2"))
    items = [F.struct(F.lit(c).alias("marker"), F.col(c).alias("value")) for c in cols]
    return d.select(*keep, F.inline(F.array(*items))).where(F.col("value").isNotNull())


def weighted_marker_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact sampling-weighted quantiles of each day-29 main marker among phase-2 rows, per arm."""
    long = _ph2_long(spark, root, DAY29_MARKERS)
    q = weighted_quantiles(long, ["trt", "marker"], "value", "wt", QUANTILE_PROBS)
    return q.select("trt", "marker", "p", "value")


WEIGHTED_MARKER_QUANTILES_SQL = (
    "WITH "
    + DESIGN_SQL
    + ",\nr AS (SELECT * FROM design WHERE ph2),\nlng AS ("
    + _long_sql(DAY29_MARKERS, ", trt, wt").format(src="r")
    + """),
agg AS (SELECT trt, marker, value, sum(wt) AS w FROM lng WHERE value IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(w) OVER (PARTITION BY trt, marker ORDER BY value) AS cum,
        sum(w) OVER (PARTITION BY trt, marker) AS tot FROM agg),
p(p) AS (VALUES (0.1), (0.25), (0.5), (0.75), (0.9))
SELECT trt, marker, CAST(p AS DOUBLE) AS p, min(value) AS value FROM c, p
WHERE cum >= p * tot * (1 - 1e-9) GROUP BY ALL"""
)


def weighted_tertile_cuts(ref: DataFrame, group_cols, value_col: str = "value", weight_col: str = "wt",
                          slack: float = 1e-9) -> DataFrame:
    """Weighted cutpoints at 1/3 and 2/3 per group, with the point-mass rule at both ends.

    If more than a third of the weight sits at the minimum, that mass is the low level and the rest
    splits at its weighted median; mirrored at the maximum. Duplicate cuts drop. Returns
    (group, cut_low, cut_high).
    """
    g = list(group_cols)
    ps = value_prefix_sums(ref, g, value_col, {"w": F.col(weight_col)})
    ends = ps.groupBy(*g).agg(
        F.min(value_col).alias("_min"),
        F.max(value_col).alias("_max"),
        F.max("w_total").alias("_tot"),
        F.max(F.when(F.col("n_below") == 0, F.col("w"))).alias("_mmin"),
        F.max(F.when(F.col("n_below") + F.col("n") == F.col("n_total"), F.col("w"))).alias("_mmax"),
    )
    j2 = ps.join(F.broadcast(ends), g)
    cum = F.col("w_below") + F.col("w")
    tot = F.col("_tot")
    tol = F.lit(1.0 - slack)
    a = j2.groupBy(*g).agg(
        F.first("_min").alias("_min"),
        F.first("_tot").alias("_tot"),
        F.first("_mmin").alias("_mmin"),
        F.first("_mmax").alias("_mmax"),
        F.min(F.when(cum >= tot * F.lit(1.0 / 3.0) * tol, F.col(value_col))).alias("_q1"),
        F.min(F.when(cum >= tot * F.lit(2.0 / 3.0) * tol, F.col(value_col))).alias("_q2"),
        F.max(F.when(F.col(value_col) < F.col("_max"), F.col(value_col))).alias("_below_max"),
        F.min(
            F.when(
                (F.col(value_col) > F.col("_min"))
                & (cum - F.col("_mmin") >= (tot - F.col("_mmin")) * F.lit(0.5) * tol),
                F.col(value_col),
            )
        ).alias("_med_hi"),
        F.min(
            F.when(
                (F.col(value_col) < F.col("_max")) & (cum >= (tot - F.col("_mmax")) * F.lit(0.5) * tol),
                F.col(value_col),
            )
        ).alias("_med_lo"),
    )
    heavy_lo = F.col("_mmin") > F.col("_tot") / F.lit(3.0)
    heavy_hi = F.col("_mmax") > F.col("_tot") / F.lit(3.0)
    lo = (
        F.when(heavy_lo, F.col("_min"))
        .when(heavy_hi, F.col("_med_lo"))
        .otherwise(F.col("_q1"))
    )
    hi = (
        F.when(heavy_lo & heavy_hi, F.col("_below_max"))
        .when(heavy_lo, F.col("_med_hi"))
        .when(heavy_hi, F.col("_below_max"))
        .otherwise(F.col("_q2"))
    )
    out = a.select(*g, lo.alias("cut_low"), hi.alias("cut_high"))
    return out.withColumn(
        "cut_high", F.when(F.col("cut_high").isNull() | (F.col("cut_high") == F.col("cut_low")), F.lit(None).cast("double")).otherwise(F.col("cut_high"))
    )


def trichotomize_markers(spark: SparkSession, root: str) -> DataFrame:
    """Low, medium and high thirds of each baseline and day-29 main marker, cut with sampling weights
    among vaccinee phase-2 rows; every current row with a value gets a level."""
    cols = BASELINE_MARKERS + DAY29_MARKERS
    ref = _ph2_long(spark, root, cols).where(F.col("trt") == 1)
    cuts = weighted_tertile_cuts(ref, ["marker"])
    items = [F.struct(F.lit(c).alias("marker"), F.col(c).alias("value")) for c in cols]
    long = current(spark, root).select("ptid", F.inline(F.array(*items)))
    j = long.join(F.broadcast(cuts), "marker", "left")
    level = mk.apply_cutpoints("value", F.filter(F.array("cut_low", "cut_high"), lambda c: c.isNotNull()))
    return j.select("ptid", "marker", level.alias("level"), "cut_low", "cut_high")


def dichotomize_markers(spark: SparkSession, root: str) -> DataFrame:
    """Low/high baseline markers at the weighted median per trial stage and serostatus."""
    d = design_day29(spark, root)
    items = [F.struct(F.lit(c).alias("marker"), F.col(c).alias("value")) for c in BASELINE_MARKERS]
    long = d.select("ptid", "trial_stage", "bserostatus", "ph2", "wt", F.inline(F.array(*items)))
    ref = long.where(F.col("ph2") & F.col("value").isNotNull())
    g = ["marker", "trial_stage", "bserostatus"]
    cuts = weighted_quantiles(ref, g, "value", "wt", [0.5]).select(*g, F.col("value").alias("cut"))
    j = long.join(F.broadcast(cuts), g, "left")
    high = F.when(F.col("value").isNotNull() & F.col("cut").isNotNull(), (F.col("value") > F.col("cut")).cast("int"))
    return j.select("ptid", "marker", "cut", high.alias("high"))


DICHOTOMIZE_MARKERS_SQL = (
    "WITH "
    + DESIGN_SQL
    + ",\nlng AS ("
    + _long_sql(BASELINE_MARKERS, ", trial_stage, bserostatus, ph2, wt").format(src="design")
    + """),
agg AS (SELECT marker, trial_stage, bserostatus, value, sum(wt) AS w FROM lng WHERE ph2 AND value IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(w) OVER (PARTITION BY marker, trial_stage, bserostatus ORDER BY value) AS cum,
        sum(w) OVER (PARTITION BY marker, trial_stage, bserostatus) AS tot FROM agg),
cuts AS (SELECT marker, trial_stage, bserostatus, min(value) AS cut FROM c WHERE cum >= 0.5 * tot * (1 - 1e-9) GROUP BY ALL)
SELECT ptid, marker, cut, CASE WHEN value IS NOT NULL AND cut IS NOT NULL THEN CAST(value > cut AS INTEGER) END AS high
FROM lng LEFT JOIN cuts USING (marker, trial_stage, bserostatus)"""
)


# --------------------------------------------------------------------------------------------
# Standardised and composite scores
# --------------------------------------------------------------------------------------------


def standardized_long(cur: DataFrame, cols, by=("trt",)) -> DataFrame:
    """(ptid, marker, z) for non-null values, z-scored within ``by`` with the sample sd (0 if sd is 0)."""
    by = list(by)
    items = [F.struct(F.lit(c).alias("marker"), F.col(c).alias("x")) for c in cols]
    long = cur.select("ptid", *by, F.inline(F.array(*items))).where(F.col("x").isNotNull())
    stats = long.groupBy(*by, "marker").agg(F.avg("x").alias("_mu"), F.stddev_samp("x").alias("_sd"))
    j = long.join(F.broadcast(stats), by + ["marker"])
    z = F.when(F.col("_sd") == 0, F.lit(0.0)).otherwise((F.col("x") - F.col("_mu")) / F.col("_sd"))
    return j.select("ptid", *by, "marker", z.alias("z"))


def standardize_markers(spark: SparkSession, root: str) -> DataFrame:
    """Day-29 main markers standardised within arm (mean 0, sample sd 1)."""
    return standardized_long(current(spark, root), DAY29_MARKERS).select("ptid", "marker", "z")


STANDARDIZE_MARKERS_SQL = (
    "WITH "
    + CURRENT_SQL
    + ",\nlng AS ("
    + _long_sql(DAY29_MARKERS, ", trt").format(src="cur")
    + """),
s AS (SELECT trt, marker, avg(value) AS mu, stddev_samp(value) AS sd FROM lng WHERE value IS NOT NULL GROUP BY ALL)
SELECT ptid, marker, CASE WHEN sd = 0 THEN 0.0 ELSE (value - mu) / sd END AS z
FROM lng JOIN s USING (trt, marker) WHERE value IS NOT NULL"""
)


def panel_score(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight mean of the five standardised day-29 markers; null if any is missing."""
    cur = current(spark, root)
    z = standardized_long(cur, DAY29_MARKERS)
    s = z.groupBy("ptid").agg(F.count("z").alias("_n"), F.avg("z").alias("_mean"))
    out = cur.select("ptid").join(s, "ptid", "left")
    return out.select("ptid", F.when(F.col("_n") == len(DAY29_MARKERS), F.col("_mean")).alias("score"))


PANEL_SCORE_SQL = (
    STANDARDIZE_MARKERS_SQL.replace(
        "SELECT ptid, marker, CASE WHEN sd = 0", ", z AS (SELECT ptid, marker, CASE WHEN sd = 0", 1
    )
    + """),
agg AS (SELECT ptid, count(z) AS n, avg(z) AS m FROM z GROUP BY ptid)
SELECT cur.ptid, CASE WHEN n = 5 THEN m END AS score FROM cur LEFT JOIN agg USING (ptid)"""
)


def fill_constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Nulls of a main-marker column take the group's single observed value, per (arm, serostatus)."""
    cur = current(spark, root)
    cols = main_marker_columns()
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]
    long = cur.select("ptid", "trt", "bserostatus", F.inline(F.array(*items)))
    g = long.groupBy("trt", "bserostatus", "column_name").agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi")
    ).where(F.col("_lo").isNotNull() & (F.col("_lo") == F.col("_hi")))
    g = F.broadcast(g.withColumnsRenamed({"trt": "_t", "bserostatus": "_s", "column_name": "_c"}))
    cond = (
        long["trt"].eqNullSafe(g["_t"]) & long["bserostatus"].eqNullSafe(g["_s"]) & (long["column_name"] == g["_c"])
    )
    j = long.where(F.col("value").isNull()).join(g, cond, "inner")
    return j.select("ptid", "column_name", F.col("_lo").alias("value"))


FILL_CONSTANT_COLUMNS_SQL = (
    "WITH "
    + CURRENT_SQL
    + ",\nlng AS ("
    + "\nUNION ALL\n".join(
        f"SELECT ptid, trt, bserostatus, '{c}' AS column_name, {c} AS value FROM cur" for c in main_marker_columns()
    )
    + """),
g AS (SELECT trt, bserostatus, column_name, min(value) AS lo FROM lng GROUP BY ALL HAVING min(value) = max(value))
SELECT ptid, lng.column_name, lo AS value FROM lng JOIN g
  ON lng.trt IS NOT DISTINCT FROM g.trt AND lng.bserostatus IS NOT DISTINCT FROM g.bserostatus
 AND lng.column_name = g.column_name
WHERE value IS NULL"""
)


def impute_regression_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Day-57 spike binding filled from a fit on day 29, then a refit (fills included) on baseline."""
    from trialspark.operators.impute import regression_cascade

    cur = current(spark, root)
    out = regression_cascade(cur, "day57_bind_spike", ["day29_bind_spike", "b_bind_spike"], out="imputed")
    return out.select("ptid", F.col("day57_bind_spike").alias("original"), "imputed")


IMPUTE_REGRESSION_CASCADE_SQL = (
    "WITH "
    + CURRENT_SQL
    + """,
f1 AS (SELECT regr_slope(day57_bind_spike, day29_bind_spike) AS b, regr_intercept(day57_bind_spike, day29_bind_spike) AS a FROM cur),
s1 AS (SELECT cur.*, coalesce(day57_bind_spike, a + b * day29_bind_spike) AS y1 FROM cur, f1),
f2 AS (SELECT regr_slope(y1, b_bind_spike) AS b, regr_intercept(y1, b_bind_spike) AS a FROM s1)
SELECT ptid, day57_bind_spike AS original, coalesce(y1, a + b * b_bind_spike) AS imputed FROM s1, f2"""
)


# --------------------------------------------------------------------------------------------
# ROC and AUC
# --------------------------------------------------------------------------------------------


def _auc_rows(spark: SparkSession, root: str) -> DataFrame:
    d = design_day29(spark, root).where(F.col("ph2") & (F.col("trt") == 1))
    items = [F.struct(F.lit(c).alias("marker"), F.col(c).alias("value")) for c in DAY29_MARKERS]
    return d.select("ptid", "wt", "case_d29", F.inline(F.array(*items))).where(F.col("value").isNotNull())


def marker_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of each day-29 marker for day-29 cases among vaccinee phase-2 rows, plain and weighted."""
    a = st.auc_table(_auc_rows(spark, root), ["marker"], "value", "case_d29", "wt")
    return a.select("marker", "n_cases", "n_controls", "auc", "auc_weighted")


_AUC_BASE = (
    "WITH "
    + DESIGN_SQL
    + ",\nr AS (SELECT * FROM design WHERE ph2 AND trt = 1),\nlng AS ("
    + _long_sql(DAY29_MARKERS, ", wt, case_d29").format(src="r")
    + "),\nx AS (SELECT * FROM lng WHERE value IS NOT NULL),"
)
MARKER_AUC_SQL = (
    _AUC_BASE
    + """
pairs AS (
  SELECT c.marker, sum(CASE WHEN c.value > k.value THEN 1.0 WHEN c.value = k.value THEN 0.5 ELSE 0 END) AS num,
    sum(c.wt * k.wt * CASE WHEN c.value > k.value THEN 1.0 WHEN c.value = k.value THEN 0.5 ELSE 0 END) AS wnum,
    sum(c.wt * k.wt) AS wden
  FROM x c JOIN x k ON c.marker = k.marker AND c.case_d29 AND NOT k.case_d29 GROUP BY c.marker
),
n AS (SELECT marker, count(*) FILTER (WHERE case_d29) AS n_cases, count(*) FILTER (WHERE NOT case_d29) AS n_controls
      FROM x GROUP BY marker)
SELECT marker, n_cases, n_controls,
  CASE WHEN n_cases > 0 AND n_controls > 0 THEN num / (n_cases * n_controls) END AS auc,
  CASE WHEN n_cases > 0 AND n_controls > 0 THEN wnum / wden END AS auc_weighted
FROM n LEFT JOIN pairs USING (marker)"""
)


def marker_auc_interval(spark: SparkSession, root: str) -> DataFrame:
    """95% DeLong interval of the unweighted day-29 marker AUC."""
    a = st.auc_table(_auc_rows(spark, root), ["marker"], "value", "case_d29")
    return a.select(
        "marker", "auc", "se",
        (F.col("auc") - F.lit(1.96) * F.col("se")).alias("ci_low"),
        (F.col("auc") + F.lit(1.96) * F.col("se")).alias("ci_high"),
    )


MARKER_AUC_INTERVAL_SQL = (
    _AUC_BASE
    + """
pl AS (
  SELECT a.marker, a.ptid, a.case_d29,
    avg(CASE WHEN a.value > b.value THEN 1.0 WHEN a.value = b.value THEN 0.5 ELSE 0 END) AS v
  FROM x a JOIN x b ON a.marker = b.marker AND a.case_d29 <> b.case_d29 GROUP BY a.marker, a.ptid, a.case_d29
),
s AS (SELECT marker, avg(v) FILTER (WHERE case_d29) AS auc,
        var_samp(v) FILTER (WHERE case_d29) / count(*) FILTER (WHERE case_d29)
        + var_samp(v) FILTER (WHERE NOT case_d29) / count(*) FILTER (WHERE NOT case_d29) AS var
      FROM pl GROUP BY marker)
SELECT marker, auc, sqrt(var) AS se, auc - 1.96 * sqrt(var) AS ci_low, auc + 1.96 * sqrt(var) AS ci_high
FROM (SELECT DISTINCT marker FROM x) m LEFT JOIN s USING (marker)"""
)


def marker_roc_points(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of day-29 spike binding for day-29 cases among vaccinee phase-2 rows."""
    rows = _auc_rows(spark, root).where(F.col("marker") == "day29_bind_spike")
    return st.roc_points(rows, [], "value", "case_d29").select("threshold", "fpr", "tpr")


MARKER_ROC_POINTS_SQL = (
    _AUC_BASE
    + """
y AS (SELECT * FROM x WHERE marker = 'day29_bind_spike'),
t AS (SELECT DISTINCT value AS threshold FROM y)
SELECT threshold,
  CAST(count(*) FILTER (WHERE NOT case_d29 AND value >= threshold) AS DOUBLE) / (SELECT count(*) FILTER (WHERE NOT case_d29) FROM y) AS fpr,
  CAST(count(*) FILTER (WHERE case_d29 AND value >= threshold) AS DOUBLE) / (SELECT count(*) FILTER (WHERE case_d29) FROM y) AS tpr
FROM t, y GROUP BY threshold"""
)


# --------------------------------------------------------------------------------------------
# Principal components (p x p matrices are aggregated on the executors; only they reach the driver)
# --------------------------------------------------------------------------------------------


def _matrices(df: DataFrame, value_col: str, group_col: str = "trt") -> dict:
    """Collect small (group, marker_a, marker_b, value) tables as p x p NumPy matrices."""
    rows = df.select(group_col, "marker_a", "marker_b", value_col).collect()
    idx = {m: i for i, m in enumerate(DAY29_MARKERS)}
    out: dict = {}
    for g, a, b, v in rows:
        m = out.setdefault(g, np.full((len(idx), len(idx)), np.nan))
        m[idx[a], idx[b]] = np.nan if v is None else v
    return out


def _eig_desc(m: np.ndarray):
    vals, vecs = np.linalg.eigh(m)
    order = np.argsort(vals)[::-1]
    vecs = vecs[:, order]
    signs = np.where(vecs.sum(axis=0) < 0, -1.0, 1.0)
    return vals[order], vecs * signs


def _standardized_complete(spark: SparkSession, root: str) -> DataFrame:
    rows = _complete_day29(current(spark, root)).select("ptid", "trt", *DAY29_MARKERS)
    z = standardized_long(rows, DAY29_MARKERS)
    return z.groupBy("ptid", "trt").pivot("marker", DAY29_MARKERS).agg(F.first("z"))


def pca_variance(spark: SparkSession, root: str) -> DataFrame:
    """Share and cumulative share of variance per principal component of standardised day-29 markers."""
    rows = _complete_day29(current(spark, root)).select("ptid", "trt", *DAY29_MARKERS)
    corr = _matrices(st.pearson_matrix(rows, DAY29_MARKERS, ["trt"]), "r")
    out = []
    for g, m in sorted(corr.items()):
        if np.isnan(m).any():
            continue
        vals, _ = _eig_desc(m)
        share = vals / len(DAY29_MARKERS)
        cum = np.cumsum(share)
        out += [(int(g), i + 1, float(share[i]), float(cum[i])) for i in range(len(vals))]
    schema = "trt int, component int, share double, cumulative double"
    return spark.createDataFrame(out, schema)


def weighted_pc1(spark: SparkSession, root: str) -> DataFrame:
    """Leading direction of the weighted covariance per arm, applied to uncentred day-29 markers."""
    rows = _ph2_complete(spark, root).select("ptid", "trt", "wt", *DAY29_MARKERS)
    cov = _matrices(st.weighted_covariance(rows, DAY29_MARKERS, "wt", ["trt"]), "cov")
    load = []
    for g, m in cov.items():
        if np.isnan(m).any():
            continue
        _, vecs = _eig_desc(m)
        load.append((int(g), *[float(x) for x in vecs[:, 0]]))
    schema = T.StructType(
        [T.StructField("trt", T.IntegerType())] + [T.StructField(f"_l_{c}", T.DoubleType()) for c in DAY29_MARKERS]
    )
    ld = F.broadcast(spark.createDataFrame(load, schema))
    j = rows.join(ld, "trt")
    pc1 = reduce(lambda a, b: a + b, [F.col(c) * F.col(f"_l_{c}") for c in DAY29_MARKERS])
    return j.select("ptid", "trt", pc1.alias("pc1"))


def component_top_marker(spark: SparkSession, root: str) -> DataFrame:
    """For each principal component, the day-29 marker most correlated with its scores (absolute)."""
    z = _standardized_complete(spark, root)
    rows = _complete_day29(current(spark, root)).select("ptid", "trt", *DAY29_MARKERS)
    corr = _matrices(st.pearson_matrix(rows, DAY29_MARKERS, ["trt"]), "r")
    p = len(DAY29_MARKERS)
    load = []
    for g, m in corr.items():
        if np.isnan(m).any():
            continue
        _, vecs = _eig_desc(m)
        load.append((int(g), [float(x) for x in vecs.reshape(-1)]))
    ld = F.broadcast(spark.createDataFrame(load, "trt int, _v array<double>"))
    j = z.join(ld, "trt")
    comps = [
        reduce(lambda a, b: a + b, [F.col(c) * F.element_at("_v", i * p + k + 1) for i, c in enumerate(DAY29_MARKERS)])
        for k in range(p)
    ]
    scored = j.select("trt", *DAY29_MARKERS, *[comps[k].alias(f"_pc{k + 1}") for k in range(p)])
    aggs = [correlation(c, f"_pc{k + 1}").alias(f"_r_{k}_{i}") for k in range(p) for i, c in enumerate(DAY29_MARKERS)]
    r = scored.groupBy("trt").agg(*aggs)
    items = []
    for k in range(p):
        best = None
        for i, c in enumerate(DAY29_MARKERS):
            cand = F.struct(F.abs(F.col(f"_r_{k}_{i}")).alias("abs_corr"), F.lit(-i).alias("_order"), F.lit(c).alias("marker"))
            best = cand if best is None else F.greatest(best, cand)
        items.append(F.struct(F.lit(k + 1).alias("component"), best.alias("_b")))
    out = r.select("trt", F.inline(F.array(*items)))
    return out.select("trt", "component", F.col("_b.marker").alias("marker"), F.col("_b.abs_corr").alias("abs_corr"))
