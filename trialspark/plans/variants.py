"""Variant-specific endpoints: hot-deck imputation of missing case lineages, then lineage endpoints
per imputation, origin and horizon, and the agreement between imputations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.operators.checks import attach_aligned as join_aligned
from trialspark.operators.endpoints import HORIZON_OFFSET_D29, HORIZONS_D1, first_case_mark
from trialspark.operators.hotdeck import hot_deck
from trialspark.plans.common import CURRENT_SQL, current
from trialspark.session import run_folder, setting
from trialspark.sources.tables import read_table

# Lineages that make up the Omicron target group.
OMICRON_LINEAGES = ["Omicron", "Omicron-BA2", "Omicron-XBB"]
TARGETS = ["omicron", "non_omicron"]
N_IMPUTATIONS = 10
N_NEIGHBOURS = 5
MATCH_CELL = ["region", "trt"]


def hot_deck_cases(spark: SparkSession, root: str) -> DataFrame:
    """Per-protocol cases with their match cell, event day and sequenced lineage (null if unknown).

    The lineage is that of the case's earliest sample. The distance feature is the event date in
    days; z-scoring it over all cases would rescale every distance by the same positive factor, which
    leaves the neighbour order unchanged, so days are used directly.
    """
    cur = current(spark, root).where((F.col("perprotocol") == 1) & (F.col("event_ind_primary_d1") == 1))
    marks = first_case_mark(read_table(spark, root, "case_marks")).select("ptid", F.col("seq1_who_label").alias("lineage"))
    return cur.select(
        "ptid", *MATCH_CELL, F.datediff(F.col("first_infection_date"), F.lit("1970-01-01").cast("date")).alias("event_day")
    ).join(marks, "ptid", "left")


def lineage_hot_deck(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Ten imputations of each case's lineage from its five nearest sequenced cases in its region and arm."""
    cases = hot_deck_cases(spark, root)
    out = hot_deck(cases, MATCH_CELL, "event_day", "lineage", k=N_NEIGHBOURS, m=N_IMPUTATIONS, seed=seed, tag="lineage")
    return out.select("ptid", "imp_id", F.col("mark").alias("lineage"), "observed")


def attach_aligned(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The cases with their ten imputed lineages as columns, if both tables hold exactly the same participants."""
    cases = current(spark, root).where((F.col("perprotocol") == 1) & (F.col("event_ind_primary_d1") == 1))
    each = [F.max(F.when(F.col("imp_id") == i, F.col("lineage"))).alias(f"hotdeck_{i}") for i in range(1, N_IMPUTATIONS + 1)]
    path = run_folder(spark, "hot_deck_by_case")
    lineage_hot_deck(spark, root, seed).groupBy("ptid").agg(*each).write.parquet(path)
    return join_aligned(cases.select("ptid", "trt", "first_infection_date"), spark.read.parquet(path), "ptid")


def _horizons(origin: str) -> list[int]:
    off = HORIZON_OFFSET_D29 if origin == "d29" else 0
    return [h - off for h in HORIZONS_D1]


def lineage_endpoints(cur: DataFrame, imputed: DataFrame, m: int = N_IMPUTATIONS) -> DataFrame:
    """Omicron and non-Omicron endpoints per (ptid, imp_id, origin, target, horizon).

    Imputed cases: the event is 1 when the imputed lineage is in the target group and the primary
    indicator of the origin is known, 0 when it is known otherwise, null when it is unknown. All
    other current participants (non-cases) get event 0 in every imputation. Then a time past the
    horizon becomes the horizon with event 0.
    """
    items = []
    for o in ("d1", "d29"):
        for t in TARGETS:
            for h in _horizons(o):
                items.append(
                    F.struct(
                        F.lit(o).alias("origin"),
                        F.lit(t).alias("target"),
                        F.lit(h).alias("horizon"),
                        F.col(f"event_ind_primary_{o}").alias("_ind"),
                        F.col(f"event_time_primary_{o}").alias("time"),
                    )
                )
    grid = F.inline(F.array(*items))
    base = cur.select(
        "ptid", "event_ind_primary_d1", "event_time_primary_d1", "event_ind_primary_d29", "event_time_primary_d29"
    )
    cases = imputed.join(base, "ptid", "inner").select("ptid", "imp_id", "lineage", grid)
    in_target = F.when(F.col("target") == "omicron", F.col("lineage").isin(*OMICRON_LINEAGES)).otherwise(
        F.col("lineage").isNotNull() & ~F.col("lineage").isin(*OMICRON_LINEAGES)
    )
    case_event = F.when(F.col("_ind").isNotNull(), F.coalesce(in_target, F.lit(False)).cast("int"))
    cases = cases.select("ptid", "imp_id", "origin", "target", "horizon", case_event.alias("event"), "time")
    others = base.join(imputed.select("ptid").distinct(), "ptid", "left_anti").where(F.col("event_ind_primary_d1") != 1)
    others = others.select("ptid", F.explode(F.sequence(F.lit(1), F.lit(m))).alias("imp_id"), grid).select(
        "ptid", "imp_id", "origin", "target", "horizon", F.lit(0).alias("event"), "time"
    )
    allrows = cases.unionByName(others)
    past = F.col("time") > F.col("horizon")
    return allrows.select(
        "ptid",
        F.col("imp_id").cast("int").alias("imp_id"),
        "origin",
        "target",
        F.col("horizon").cast("int").alias("horizon"),
        F.when(past, F.lit(0)).otherwise(F.col("event")).cast("int").alias("event"),
        F.when(past, F.col("horizon")).otherwise(F.col("time")).cast("int").alias("time"),
    )


def variant_endpoints(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Lineage endpoints per imputation, origin, target and horizon from the hot-deck lineages."""
    return lineage_endpoints(current(spark, root), lineage_hot_deck(spark, root, seed))


def variant_endpoints_hotdeck(spark: SparkSession, root: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """The whole variant job: impute lineages, write them, derive and censor endpoints, write those.

    The imputed lineages are written first and read back, so the endpoint step (and any rerun after a
    lost executor) starts from the stored imputations instead of redoing the neighbour search.
    """
    out = out or run_folder(spark, "variant_endpoints")
    lineage_hot_deck(spark, root, seed).write.mode("errorifexists").parquet(os.path.join(out, "lineages"))
    imputed = spark.read.parquet(os.path.join(out, "lineages"))
    ends = lineage_endpoints(current(spark, root), imputed)
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(2 * len(TARGETS))):
        # one open file per origin and target: otherwise each task first sorts all its rows by these two
        ends.write.mode("errorifexists").partitionBy("origin", "target").parquet(os.path.join(out, "endpoints"))
    return spark.read.parquet(os.path.join(out, "endpoints")).select(
        "ptid", "imp_id", "origin", "target", "horizon", "event", "time"
    )


def imputation_agreement(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Agreement of the ten hot-deck imputations.

    Per lineage class (null as 'missing'): its case count in each imputation summarised as mean,
    minimum and maximum over imputations. ``agreement`` is the mean, over all pairs of imputations,
    of the share of imputed cases given the same lineage in both; a case whose class counts over the
    imputations are n_c agrees in sum_c n_c(n_c - 1)/2 of the m(m - 1)/2 pairs, so no pairs are
    formed. ``n_imputed`` counts cases with an imputed (not observed) lineage.
    """
    imp = lineage_hot_deck(spark, root, seed).withColumn("cls", F.coalesce(F.col("lineage"), F.lit("missing")))
    m = N_IMPUTATIONS
    per_imp = imp.groupBy("cls", "imp_id").agg(F.count(F.lit(1)).alias("n"))
    classes = imp.select("cls").distinct()
    grid = classes.select("cls", F.explode(F.sequence(F.lit(1), F.lit(m))).alias("imp_id"))
    filled = grid.join(per_imp, ["cls", "imp_id"], "left").fillna(0, ["n"])
    counts = filled.groupBy("cls").agg(
        F.avg("n").alias("mean_count"), F.min("n").alias("min_count"), F.max("n").alias("max_count")
    )
    per_case_cls = imp.where(~F.col("observed")).groupBy("ptid", "cls").agg(F.count(F.lit(1)).alias("nc"))
    per_case = per_case_cls.groupBy("ptid").agg(F.sum(F.col("nc") * (F.col("nc") - 1) / 2).alias("agree_pairs"))
    pairs = m * (m - 1) / 2
    # One aggregate row (two numbers) comes back to the driver and is attached as literals.
    agree = per_case.agg(F.count(F.lit(1)).alias("n"), (F.avg("agree_pairs") / F.lit(pairs)).alias("a")).first()
    return counts.select(
        F.col("cls").alias("lineage"),
        "mean_count",
        "min_count",
        "max_count",
        F.lit(int(agree["n"])).cast("long").alias("n_imputed"),
        F.lit(agree["a"]).cast("double").alias("agreement"),
    )


LINEAGE_CASES_SQL = (
    CURRENT_SQL
    + """,
cm AS (
  SELECT substr(usubjid, 8) AS ptid, seq1_who_label FROM case_marks WHERE starts_with(usubjid, 'VXT301-')
  QUALIFY row_number() OVER (PARTITION BY substr(usubjid, 8) ORDER BY sample_date, sequenced_at) = 1
),
cases AS (
  SELECT cur.ptid, cur.region, cur.trt, date_diff('day', DATE '1970-01-01', first_infection_date) AS d,
    cm.seq1_who_label AS lineage
  FROM cur LEFT JOIN cm USING (ptid) WHERE perprotocol = 1 AND event_ind_primary_d1 = 1
)"""
)

# The nearest-donor sets by brute force over all (recipient, donor) pairs of a cell: used by the
# tests as the exact reference for the sorted-neighbour search.
HOT_DECK_NEIGHBOURS_SQL = (
    "WITH "
    + LINEAGE_CASES_SQL
    + """,
pairs AS (
  SELECT r.ptid, dn.ptid AS donor, dn.lineage, abs(r.d - dn.d) AS dist
  FROM cases r JOIN cases dn ON r.region = dn.region AND r.trt = dn.trt
  WHERE r.lineage IS NULL AND dn.lineage IS NOT NULL AND r.d IS NOT NULL AND dn.d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.ptid ORDER BY dist, dn.ptid) <= 5
)
SELECT ptid, list(lineage ORDER BY dist, donor) AS donors FROM pairs GROUP BY ptid"""
)
