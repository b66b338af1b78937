"""Design jobs: the day-29 case-cohort design, its stratum summaries, alternative weights, stratum
repairs and after-the-fact sampling."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.functions.exprs import eq_int, keyed_uniform
from trialspark.operators import design as ds
from trialspark.operators.markers import cap_at_uloq, floor_at_lod, limits_for
from trialspark.operators.ranking import row_numbers
from trialspark.plans.common import DESIGN_SQL, design_day29
from trialspark.plans.lab import LAB_CLASSIFIED_SQL, lab_current
from trialspark.session import run_folder
from trialspark.sources.tables import read_table

DESIGN_COLUMNS = ["ptid", "senior", "bstratum", "demo_stratum", "tps_stratum", "wstratum", "case_d29", "ph1", "ph2", "wt"]


def cohort_design_day29(spark: SparkSession, root: str) -> DataFrame:
    """Strata, phase flags and inverse-probability weights of the day-29 case-cohort design."""
    return design_day29(spark, root).select(*DESIGN_COLUMNS)


COHORT_DESIGN_DAY29_SQL = "WITH " + DESIGN_SQL + "\nSELECT " + ", ".join(DESIGN_COLUMNS) + " FROM design"


def two_phase_stratum_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per weight stratum: eligible and measured counts, the weight and the mean spike fold rise."""
    d = design_day29(spark, root).join(limits_for(read_table(spark, root, "assay_limits"), ["bind_spike"]).drop("assay"))
    b = cap_at_uloq(floor_at_lod("b_bind_spike"))
    d29 = cap_at_uloq(floor_at_lod("day29_bind_spike"))
    d = d.withColumn("_rise", F.when(F.col("ph2"), d29 - b))
    return (
        d.where(F.col("wstratum").isNotNull())
        .groupBy("wstratum")
        .agg(
            F.count_if(F.col("ph1")).alias("n_ph1"),
            F.count_if(F.col("ph2")).alias("n_ph2"),
            F.avg("_rise").alias("mean_fold_rise"),
        )
        .where(F.col("n_ph1") > 0)
        .withColumn("wt", F.try_divide(F.col("n_ph1").cast("double"), F.nullif(F.col("n_ph2"), F.lit(0))))
        .select("wstratum", "n_ph1", "n_ph2", "wt", "mean_fold_rise")
    )


_FLOOR = "CASE WHEN {v} < log10(l.lod) THEN log10(l.lod / 2) ELSE {v} END"
_CAP = "CASE WHEN ({x}) > log10(l.uloq_v) THEN log10(l.uloq_v) ELSE ({x}) END"
TWO_PHASE_STRATUM_SUMMARY_SQL = (
    "WITH "
    + DESIGN_SQL
    + f""",
l AS (SELECT lod, TRY_CAST(trim(uloq) AS DOUBLE) AS uloq_v FROM assay_limits WHERE assay = 'bind_spike'),
r AS (SELECT design.*, CASE WHEN ph2 THEN {_CAP.format(x=_FLOOR.format(v='day29_bind_spike'))}
                                      - {_CAP.format(x=_FLOOR.format(v='b_bind_spike'))} END AS rise
      FROM design, l)
SELECT wstratum, count(*) FILTER (WHERE ph1) AS n_ph1, count(*) FILTER (WHERE ph2) AS n_ph2,
  CAST(count(*) FILTER (WHERE ph1) AS DOUBLE) / nullif(count(*) FILTER (WHERE ph2), 0) AS wt,
  avg(rise) AS mean_fold_rise
FROM r WHERE wstratum IS NOT NULL GROUP BY wstratum HAVING count(*) FILTER (WHERE ph1) > 0"""
)


def sampling_fractions(spark: SparkSession, root: str) -> DataFrame:
    """Share of each sampling stratum drawn into the subcohort."""
    d = design_day29(spark, root)
    from trialspark.operators.stats import sampling_fractions as frac

    return frac(d, "subcohort_ind", "tps_stratum").select("tps_stratum", "n", "n_sampled", "fraction")


SAMPLING_FRACTIONS_SQL = (
    "WITH "
    + DESIGN_SQL
    + """
SELECT tps_stratum, count(*) AS n, count(*) FILTER (WHERE subcohort_ind = 1) AS n_sampled,
  CAST(count(*) FILTER (WHERE subcohort_ind = 1) AS DOUBLE) / count(*) AS fraction
FROM design WHERE tps_stratum IS NOT NULL GROUP BY tps_stratum"""
)


def subcohort_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights of the random subcohort alone over sampling strata."""
    return ds.subcohort_weights(design_day29(spark, root)).select("ptid", "ph1_sub", "ph2_sub", "wt_sub")


_REQ10 = (
    "b_bind_spike IS NOT NULL AND b_bind_rbd IS NOT NULL AND b_bind_n IS NOT NULL AND b_pseudoneutid50 IS NOT NULL "
    "AND b_pseudoneutid80 IS NOT NULL AND day29_bind_spike IS NOT NULL AND day29_bind_rbd IS NOT NULL "
    "AND day29_bind_n IS NOT NULL AND day29_pseudoneutid50 IS NOT NULL AND day29_pseudoneutid80 IS NOT NULL"
)
SUBCOHORT_WEIGHTS_SQL = (
    "WITH "
    + DESIGN_SQL
    + f""",
s AS (SELECT *, coalesce(perprotocol = 1 AND earlyinfection_d29 = 0 AND tps_stratum IS NOT NULL, false) AS ph1_sub FROM design),
s2 AS (SELECT *, ph1_sub AND subcohort_ind = 1 AND {_REQ10} AS ph2_sub FROM s),
c AS (SELECT tps_stratum, count(*) FILTER (WHERE ph1_sub) AS n1, count(*) FILTER (WHERE ph2_sub) AS n2 FROM s2
      WHERE tps_stratum IS NOT NULL GROUP BY 1)
SELECT ptid, ph1_sub, coalesce(ph2_sub, false) AS ph2_sub,
  CASE WHEN ph1_sub THEN CAST(n1 AS DOUBLE) / nullif(n2, 0) END AS wt_sub
FROM s2 LEFT JOIN c USING (tps_stratum)"""
)


def intercurrent_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights for cases occurring between the day-29 and day-57 visits."""
    return ds.intercurrent_weights(design_day29(spark, root)).select("ptid", "ph1_ic", "ph2_ic", "wt_ic")


INTERCURRENT_WEIGHTS_SQL = (
    "WITH "
    + DESIGN_SQL
    + f""",
s AS (SELECT *, coalesce(eligible AND event_ind_primary_d29 = 1 AND event_time_primary_d29 >= 7
        AND event_time_primary_d29 <= 6 + (numberdays_d1_to_d57 - numberdays_d1_to_d29), false) AS ph1_ic FROM design),
s2 AS (SELECT *, ph1_ic AND {_REQ10} AS ph2_ic FROM s),
c AS (SELECT wstratum, count(*) FILTER (WHERE ph1_ic) AS n1, count(*) FILTER (WHERE ph2_ic) AS n2 FROM s2
      WHERE wstratum IS NOT NULL GROUP BY 1)
SELECT ptid, ph1_ic, coalesce(ph2_ic, false) AS ph2_ic,
  CASE WHEN ph1_ic THEN CAST(n1 AS DOUBLE) / nullif(n2, 0) END AS wt_ic
FROM s2 LEFT JOIN c USING (wstratum)"""
)


def sparse_strata(spark: SparkSession, root: str) -> DataFrame:
    """Weight strata with eligible rows but none measured ('empty'), or weight above 200 ('heavy')."""
    return ds.sparse_strata(design_day29(spark, root))


SPARSE_STRATA_SQL = (
    "WITH "
    + DESIGN_SQL
    + """
SELECT wstratum, n_ph1, n_ph2, CASE WHEN n_ph2 = 0 THEN 'empty' ELSE 'heavy' END AS reason
FROM strata WHERE n_ph1 > 0 AND (n_ph2 = 0 OR CAST(n_ph1 AS DOUBLE) / n_ph2 > 200)"""
)


def collapse_paired_strata(spark: SparkSession, root: str) -> DataFrame:
    """Merge each empty non-case stratum into its other-age partner and recompute the weights."""
    return ds.collapse_paired_strata(design_day29(spark, root)).select("ptid", "wstratum", "wt")


def sample_cases_into_subcohort(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Subcohort built afterwards: all measured non-cases plus a rounded share of measured cases.

    Per sampling stratum the quota is round-half-even(measured cases x non-case sampling rate); the
    cases kept are the first by a keyed random order, counted without a per-stratum task.
    """
    d = design_day29(spark, root)
    noncase = F.col("ph1") & ~F.col("case_d29")
    rates = (
        d.where(F.col("tps_stratum").isNotNull())
        .groupBy("tps_stratum")
        .agg(
            F.count_if(noncase & F.col("ph2")).alias("_m0"),
            F.count_if(noncase).alias("_e0"),
            F.count_if(F.col("case_d29") & F.col("ph2")).alias("_m1"),
        )
        .withColumn("_quota", F.bround(F.col("_m1") * F.try_divide(F.col("_m0").cast("double"), F.col("_e0"))))
    )
    d = d.join(F.broadcast(rates.select("tps_stratum", "_quota")), "tps_stratum", "left")
    cases = d.where(F.col("case_d29") & F.col("ph2") & F.col("tps_stratum").isNotNull()).select(
        "ptid", "tps_stratum", "_quota", keyed_uniform("subcohort", "ptid", seed=seed).alias("_u")
    )
    picked = row_numbers(cases, ["tps_stratum"], "_u", ["ptid"], out="_rn").where(
        F.col("_rn") <= F.coalesce(F.col("_quota"), F.lit(0))
    ).select("ptid", F.lit(True).alias("_picked"))
    out = d.join(picked, "ptid", "left")
    in_sub = (noncase & F.col("ph2")) | F.coalesce(F.col("_picked"), F.lit(False))
    return out.select("ptid", "tps_stratum", in_sub.alias("in_subcohort"))


def rebalance_subgroup(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Flag subcohort seniors for removal so their share of the subcohort matches phase 1."""
    d = design_day29(spark, root)
    sub = F.col("ph1") & eq_int("subcohort_ind", 1)
    grp = eq_int("senior", 1)
    counts = d.agg(
        F.count_if(F.col("ph1")).alias("n_all"),
        F.count_if(F.col("ph1") & grp).alias("n_grp"),
        F.count_if(sub).alias("m_all"),
        F.count_if(sub & grp).alias("m_grp"),
    )
    numer = F.col("m_all") * F.col("n_grp") - F.col("m_grp") * F.col("n_all")
    denom = (F.col("n_grp") - F.col("n_all")).cast("double")
    k = counts.select(F.greatest(F.lit(0.0), F.bround(F.try_divide(numer, denom)))).scalar()
    members = d.where(sub & grp).select("ptid", keyed_uniform("rebalance", "ptid", seed=seed).alias("_u"))
    picked = row_numbers(members, [], "_u", ["ptid"], out="_rn").where(F.col("_rn") <= F.coalesce(k, F.lit(0.0)))
    out = d.join(picked.select("ptid", F.lit(True).alias("_rm")), "ptid", "left")
    return out.select("ptid", F.coalesce(F.col("_rm"), F.lit(False)).alias("remove"))


def pool_strata(spark: SparkSession, root: str) -> DataFrame:
    """Pools strata that are too thin for a weight of their own.

    Seropositive placebo non-cases form one stratum, and seronegative vaccinated seniors of region 2 join the
    minority seniors of region 0.
    """
    d = design_day29(spark, root)
    control = ~F.col("case_d29")
    seniors = eq_int("trt", 1) & eq_int("bserostatus", 0) & eq_int("demo_stratum", 10) & control
    pooled = ds.pool_strata(d, [(seniors, 2 * F.col("_k") + 1)], [eq_int("trt", 0) & eq_int("bserostatus", 1) & control], ("trt", "bserostatus", "case_d29"))
    return pooled.select("ptid", "old_wstratum", "wstratum", "wt")


def thin_oversampled_cases(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Phase-1 rows with the measured cases that are kept when cases count as rarely as controls.

    Cases within 91 days of the first vaccination are proximal, those within 181 days distal; later ones
    count as controls.
    """
    days = F.col("event_time_primary_d1")
    period = F.when(F.col("case_d29") & (days <= 91), "proximal").when(F.col("case_d29") & (days <= 181), "distal").otherwise("control")
    thinned = ds.thin_cases(design_day29(spark, root), ("trt", "bserostatus"), period, seed=seed)
    return thinned.select("ptid", "trt", "bserostatus", "period", "ph2", "kept")


def measured_samples(spark: SparkSession, root: str) -> DataFrame:
    """Participants with a current laboratory value at baseline or day 29, and of which kinds: ``ptid, multiplex, cellular, saliva``."""
    panels = F.broadcast(read_table(spark, root, "assay_limits").select("assay", "panel"))
    saliva = read_table(spark, root, "lab_readouts").where("specimen = 'saliva'").select("result_id", F.lit(True).alias("saliva")).distinct()
    values = lab_current(spark, root).where(F.col("visit").isin("B", "Day29")).join(panels, "assay").join(saliva, "result_id", "left")
    return values.groupBy("ptid").agg(*[F.bool_or(F.col("panel") == p).alias(p) for p in ("multiplex", "cellular")], F.bool_or(F.col("saliva").isNotNull()).alias("saliva"))


def multi_design_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights per visit (day 29, day 57) and kind of sample; where all count as measured every weight is 1."""
    rows = design_day29(spark, root).join(measured_samples(spark, root), "ptid", "left")
    phase_1 = {"day29": F.col("ph1"), "day57": ds.eligible(ds.DesignSpec(visit_day=57)) & F.col("wstratum").isNotNull()}
    measured = {
        "all": F.lit(True), "multiplex": F.col("multiplex"), "cellular": F.col("cellular"),
        "both": F.col("multiplex") & F.col("cellular"), "saliva": F.col("saliva"),
    }
    designs = {(v, s): (ph1, m) for v, ph1 in phase_1.items() for s, m in measured.items()}
    return ds.designs_weights(rows, designs).select("ptid", "visit", "sample", "wstratum", "ph1", "ph2", "wt")


MULTI_DESIGN_WEIGHTS_SQL = (
    "WITH "
    + DESIGN_SQL
    + ",\n"
    + LAB_CLASSIFIED_SQL
    + """,
m AS (SELECT c.ptid, bool_or(panel = 'multiplex') AS multiplex, bool_or(panel = 'cellular') AS cellular,
        bool_or(c.result_id IN (SELECT result_id FROM lab_readouts WHERE specimen = 'saliva')) AS saliva
      FROM labcur c JOIN assay_limits USING (assay) WHERE visit IN ('B', 'Day29') GROUP BY c.ptid),
r AS (SELECT design.ptid, wstratum, ph1 AS p29, coalesce(multiplex, false) AS multiplex, coalesce(cellular, false) AS cellular,
        coalesce(saliva, false) AS saliva,
        coalesce(perprotocol = 1 AND earlyinfection_d57 = 0 AND wstratum IS NOT NULL AND event_time_primary_d57 >= 7
          AND NOT (event_ind_primary_d1 = 1 AND event_time_primary_d1 < numberdays_d1_to_d57 + 7), false) AS p57
      FROM design LEFT JOIN m ON m.ptid = design.ptid),
s AS (SELECT r.*, v.visit, k.sample, CASE v.visit WHEN 'day29' THEN p29 ELSE p57 END AS ph1,
        CASE k.sample WHEN 'all' THEN true WHEN 'multiplex' THEN multiplex WHEN 'cellular' THEN cellular
          WHEN 'both' THEN multiplex AND cellular ELSE saliva END AS measured
      FROM r, (VALUES ('day29'), ('day57')) v(visit), (VALUES ('all'), ('multiplex'), ('cellular'), ('both'), ('saliva')) k(sample))
SELECT ptid, visit, sample, wstratum, ph1, ph1 AND measured AS ph2,
  CASE WHEN ph1 THEN CAST(count(*) FILTER (WHERE ph1) OVER w AS DOUBLE) / nullif(count(*) FILTER (WHERE ph1 AND measured) OVER w, 0) END AS wt
FROM s WINDOW w AS (PARTITION BY visit, sample, wstratum)"""
)


def design_changes_between_cuts(spark: SparkSession, root: str) -> DataFrame:
    """What the second data cut did to the day-29 design: each participant's status and weight in both cuts."""
    rows = read_table(spark, root, "participants")

    def cut(number: int) -> DataFrame:
        own = rows.where(F.col("data_cut") == number).dropDuplicates(["ptid"])
        design = ds.case_cohort_design(own).select("ptid", "ph1", "ph2", "case_d29", "wt")
        status = (
            F.when(F.col("ph2") & F.col("case_d29"), "measured_case").when(F.col("ph2"), "measured_control")
            .when(F.col("ph1"), "phase1").otherwise("outside")
        )
        return own.select("ptid").join(design, "ptid", "left").select("ptid", status.alias(f"status_{number}"), F.col("wt").alias(f"wt_{number}"))

    both = cut(1).join(cut(2), "ptid", "full").fillna("absent", ["status_1", "status_2"])
    apart = F.abs(F.col("wt_1") - F.col("wt_2")) > 1e-9 * F.greatest(F.abs("wt_1"), F.abs("wt_2"))
    changed = (F.col("status_1") != F.col("status_2")) | (F.col("wt_1").isNull() != F.col("wt_2").isNull()) | F.coalesce(apart, F.lit(False))
    return both.select("ptid", "status_1", "status_2", "wt_1", "wt_2", changed.alias("changed"))


class DesignCheckError(RuntimeError):
    """The finished design breaks one of its rules."""


def design_failures(design: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """One row per failing (rule, stratum) with the number of rows involved."""
    per = design.groupBy("wstratum").agg(
        F.count_if(F.col("ph1") & F.col("wt").isNull()).alias("ph1_without_weight"),
        F.count_if(F.col("wt") < 1).alias("weight_below_one"),
        F.count_if(F.col("ph2") & ~F.col("ph1")).alias("ph2_outside_ph1"),
        F.count_distinct(F.struct("trt", "bserostatus")).alias("_pairs"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("ph1")).alias("_n1"),
        F.count_if(F.col("ph2")).alias("_n2"),
        F.sum(F.when(F.col("ph2"), F.col("wt"))).alias("_wsum"),
    )
    items = [
        F.struct(F.lit("ph1_without_weight").alias("rule"), F.col("ph1_without_weight").alias("n_rows")),
        F.struct(F.lit("weight_below_one").alias("rule"), F.col("weight_below_one").alias("n_rows")),
        F.struct(F.lit("ph2_outside_ph1").alias("rule"), F.col("ph2_outside_ph1").alias("n_rows")),
        F.struct(
            F.lit("mixed_stratum").alias("rule"),
            F.when(F.col("wstratum").isNotNull() & (F.col("_pairs") > 1), F.col("_rows")).otherwise(F.lit(0)).alias("n_rows"),
        ),
        F.struct(
            F.lit("weight_sum").alias("rule"),
            F.when(
                (F.col("_n2") > 0) & (F.abs(F.coalesce(F.col("_wsum"), F.lit(0.0)) - F.col("_n1")) > tolerance), F.col("_n2")
            ).otherwise(F.lit(0)).alias("n_rows"),
        ),
    ]
    long = per.select(F.col("wstratum").alias("stratum"), F.inline(F.array(*items)))
    return long.where(F.col("n_rows") > 0).select("rule", "stratum", "n_rows")


def enforce_report(spark: SparkSession, report: DataFrame, name: str, error=RuntimeError) -> DataFrame:
    """Write a check report to a new run folder, then fail if it has any row."""
    path = run_folder(spark, name)
    report.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    bad = written.limit(20).collect()
    if bad:
        raise error(f"{name} failed; report at {path}: {[tuple(r) for r in bad]}")
    return written


def design_check(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """Check the finished day-29 design: one row per failing (rule, stratum).

    With ``fail=True`` the report is written first and the run then fails if it has any row; the
    default returns the report so a pipeline can decide (empty strata are repaired downstream).
    """
    report = design_failures(design_day29(spark, root))
    if fail:
        return enforce_report(spark, report, "design_check", DesignCheckError)
    return report


DESIGN_CHECK_SQL = (
    "WITH "
    + DESIGN_SQL
    + """,
per AS (
  SELECT wstratum, count(*) FILTER (WHERE ph1 AND wt IS NULL) AS a, count(*) FILTER (WHERE wt < 1) AS b,
    count(*) FILTER (WHERE ph2 AND NOT ph1) AS c, count(DISTINCT (trt, bserostatus)) AS pairs, count(*) AS rows_,
    count(*) FILTER (WHERE ph1) AS n1, count(*) FILTER (WHERE ph2) AS n2, sum(CASE WHEN ph2 THEN wt END) AS wsum
  FROM design GROUP BY wstratum
),
l AS (
  SELECT 'ph1_without_weight' AS rule, wstratum AS stratum, a AS n_rows FROM per
  UNION ALL SELECT 'weight_below_one', wstratum, b FROM per
  UNION ALL SELECT 'ph2_outside_ph1', wstratum, c FROM per
  UNION ALL SELECT 'mixed_stratum', wstratum, CASE WHEN wstratum IS NOT NULL AND pairs > 1 THEN rows_ ELSE 0 END FROM per
  UNION ALL SELECT 'weight_sum', wstratum, CASE WHEN n2 > 0 AND abs(coalesce(wsum, 0) - n1) > 1e-6 THEN n2 ELSE 0 END FROM per
)
SELECT rule, stratum, n_rows FROM l WHERE n_rows > 0"""
)


def write_design(design: DataFrame, path: str) -> str:
    """Persist a design (for reuse by later jobs) as Parquet."""
    design.write.mode("errorifexists").parquet(os.path.join(path, "design"))
    return os.path.join(path, "design")


def stratum_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per weight stratum of the day-29 design: phase-1 and phase-2 counts and the weight."""
    return ds.stratum_counts(design_day29(spark, root)).select("wstratum", "n_ph1", "n_ph2", "wt")


STRATUM_WEIGHTS_SQL = (
    "WITH "
    + DESIGN_SQL
    + """
SELECT wstratum, n_ph1, n_ph2, CAST(n_ph1 AS DOUBLE) / nullif(n_ph2, 0) AS wt FROM strata"""
)


def collapse_nested_strata(spark: SparkSession, root: str) -> DataFrame:
    """Day-29 design strata collapsed within 28-day enrolment-period buckets, with their weights.

    Periods count from the trial's first enrolment; enrolments past the last full period join it.
    """
    from trialspark.operators.endpoints import calendar_bins, days_since_first

    d = days_since_first(design_day29(spark, root))
    d = d.withColumn("period", F.coalesce(calendar_bins("enrol_day", 28), F.lit(7)))
    out = ds.collapse_nested_strata(d, "period")
    return out.select("ptid", "trt", "bserostatus", "period", "demo_stratum", "cstratum", "collapse", "ph1", "ph2", F.col("wt_c").alias("wt"))
