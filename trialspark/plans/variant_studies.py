"""Studies that start from imputed variant data: the follow-up of Omicron cases, and one score for the variant panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.functions.exprs import any_present, is_true
from trialspark.operators.composite import composite, leading_direction, weighted_covariance_matrix
from trialspark.operators.design import sampling_weights
from trialspark.operators.markers import apply_cutpoints
from trialspark.plans.common import design_day29
from trialspark.plans.imputation import impute_variant_markers
from trialspark.plans.markers import weighted_tertile_cuts
from trialspark.plans.variants import N_IMPUTATIONS, OMICRON_LINEAGES, lineage_hot_deck
from trialspark.session import run_folder
from trialspark.sources.tables import read_table

#: Days after the day-57 visit for which a participant must have been followed.
FOLLOW_UP_DAYS = 108


def _written(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def followup_weights(design: DataFrame, lineages: DataFrame) -> DataFrame:
    """Sampling weights of an Omicron follow-up, once per imputation of ``lineages`` (``ptid, imp_id, lineage``).

    Omicron cases form a stratum of their own, whatever their demography. Cases of another or an unknown
    lineage take no part. Strata and weights are those of one imputation at a time.
    """
    omicron = lineages.where(F.col("lineage").isin(OMICRON_LINEAGES)).select("ptid", "imp_id", F.lit(True).alias("omicron"))
    each = design.withColumn("imp_id", F.explode(F.sequence(F.lit(1), F.lit(N_IMPUTATIONS)))).join(omicron, ["ptid", "imp_id"], "left")
    case = F.col("event_ind_primary_d1") == 1
    each = each.withColumn("is_case", is_true(case & F.col("omicron")))
    each = each.withColumn("wstratum", F.when(F.col("is_case"), F.col("_k") + 1).otherwise(F.col("demo_stratum")).cast("int"))
    followed = (F.col("perprotocol") == 1) & (F.col("earlyinfection_d57") == 0) & (F.col("event_time_primary_d57") >= FOLLOW_UP_DAYS)
    each = each.withColumn("ph1", is_true(followed & F.col("wstratum").isNotNull() & (F.col("is_case") | (F.col("event_ind_primary_d1") == 0))))
    measured = F.col("day57_bind_spike").isNotNull() & any_present(["day57_pseudoneutid50", "day57_pseudoneutid80"])
    each = each.withColumn("ph2", F.col("ph1") & measured).withColumn("cell", F.when(F.col("wstratum").isNotNull(), F.struct("imp_id", "wstratum")))
    return sampling_weights(each, "cell", "ph1", "ph2", "wt").select("ptid", "imp_id", "is_case", "wstratum", "ph1", "ph2", "wt")


def variant_followup_design(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Whom to measure in a follow-up of Omicron cases among seronegative vaccinees, and with what weight."""
    members = design_day29(spark, root).where("trt = 1 and bserostatus = 0")
    return followup_weights(members, _written(lineage_hot_deck(spark, root, seed), "followup_lineages"))


def panel_composite(values: DataFrame, weights: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One score and level per participant and imputation, with the loadings and cutpoints behind them.

    ``values`` has ``ptid, assay, imp_id, value``, ``weights`` has ``ptid, wt``. Assays with gaps are left out.
    The first imputation gives loadings and cutpoints for all of them, so that scores differ by the imputed
    values alone. With fewer than two participants, or if nothing varies, score and level are null.
    """
    spark = values.sparkSession
    complete = values.groupBy("assay").agg(F.count_if(F.col("value").isNull()).alias("gaps")).where("gaps = 0")
    assays = sorted(r["assay"] for r in complete.select("assay").collect())
    entries = F.array_sort(F.collect_list(F.when(F.col("assay").isin(assays), F.struct("assay", "value"))))
    rows = values.groupBy("ptid", "imp_id").agg(F.transform(entries, lambda e: e["value"]).alias("x"))
    rows = _written(rows.join(weights.select("ptid", F.col("wt").alias("w")), "ptid"), "panel_values")
    first = rows.where("imp_id = 1")
    enough = bool(assays) and first.limit(2).count() == 2
    loadings = leading_direction(weighted_covariance_matrix(first, len(assays))) if enough else None
    table = spark.createDataFrame([] if loadings is None else [(a, float(w)) for a, w in zip(assays, loadings)], "assay string, loading double")
    scored = rows.withColumn("score", F.lit(None).cast("double") if loadings is None else composite("x", loadings))
    reference = scored.where("imp_id = 1 and score is not null").select("imp_id", "score", "w")
    cuts = _written(weighted_tertile_cuts(reference, ["imp_id"], "score", "w").select("cut_low", "cut_high"), "panel_cutpoints")
    level = apply_cutpoints("score", F.filter(F.array("cut_low", "cut_high"), lambda c: c.isNotNull()))
    return scored.join(F.broadcast(cuts), how="left").select("ptid", "imp_id", "score", level.alias("level")), table, cuts


def variant_panel_scores(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """One composite score of the variant binding panel per measured vaccinee and imputation, cut into weighted thirds."""
    panel = read_table(spark, root, "assay_limits").where("panel = 'multiplex'").select("assay").distinct()
    values = _written(impute_variant_markers(spark, root, seed).join(F.broadcast(panel), "assay"), "panel_imputations")
    scores, loadings, _ = panel_composite(values, design_day29(spark, root).select("ptid", "wt"))
    _written(loadings, "panel_loadings")
    return scores
