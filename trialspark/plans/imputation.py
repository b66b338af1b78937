"""Imputation jobs: the main panel once or visit by visit, the variant panel ten times, and the export of its copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.functions.exprs import any_present, eq_int
from trialspark.operators.chained import impute_chained, impute_copies, panel_fills
from trialspark.plans.common import design_day29
from trialspark.plans.lab import lab_current
from trialspark.session import run_folder
from trialspark.sources.schemas import MAIN_ASSAYS, VISITS, main_marker_columns, marker_column
from trialspark.sources.tables import read_table

#: Main markers that tell most about the variant panel; every measured participant has them.
ANCESTRAL = {"bind_spike": "day29_bind_spike", "pseudoneutid50": "day29_pseudoneutid50"}
COPIES = 10


def _written(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def impute_chained_markers(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The fifteen main markers of phase-2 participants, completed per arm and baseline serostatus.

    Returns one row per phase-2 participant and marker: the completed value and whether it was imputed.
    """
    cols = main_marker_columns()
    group = (F.col("trt") * 2 + F.col("bserostatus")).cast("int")
    done = impute_chained(design_day29(spark, root).where("ph2").select("ptid", group.alias("g"), *cols), cols, seed=seed)
    items = [F.struct(F.lit(c).alias("marker"), F.col(c).alias("value"), F.col(f"{c}_imputed").alias("imputed")) for c in cols]
    return done.select("ptid", F.inline(F.array(*items)))


def variant_panel(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Day-29 values of the variant panel and its ancestral markers for measured seronegative vaccinees: ``ptid, region``, one column per assay."""
    members = design_day29(spark, root).where("ph2 and trt = 1 and bserostatus = 0")
    panel = [r.assay for r in read_table(spark, root, "assay_limits").where("panel = 'multiplex'").select("assay").distinct().collect()]
    panel = sorted(set(panel) - set(ANCESTRAL))
    day29 = lab_current(spark, root).where("visit = 'Day29'").where(F.col("assay").isin(panel))
    wide = day29.groupBy("ptid").pivot("assay", panel).agg(F.first("value"))
    columns = [F.col(c).alias(a) for a, c in ANCESTRAL.items()]
    return members.select("ptid", "region", *columns).join(wide, "ptid", "left"), [*ANCESTRAL, *panel]


def unobserved(values: DataFrame, group_cols: list[str], cols: list[str]) -> DataFrame:
    """Groups and columns without a single value: the group columns and ``column``."""
    counts = values.groupBy(*group_cols).agg(*[F.count(c).alias(c) for c in cols])
    items = [F.struct(F.lit(c).alias("column"), F.col(c).alias("n")) for c in cols]
    return counts.select(*group_cols, F.inline(F.array(*items))).where("n = 0").drop("n")


def impute_variant_markers(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Completes the day-29 variant binding panel ten times, each region by itself: ``ptid, assay, imp_id, value, observed``.

    Regions and assays without any value, which stay null, are written beside the result.
    """
    values, assays = variant_panel(spark, root)
    values = _written(values, "variant_panel")
    _written(unobserved(values, ["region"], assays), "variant_panel_unobserved")
    done = impute_copies(values, assays, "region", "ptid", COPIES, seed)
    return done.select("ptid", F.col("marker").alias("assay"), F.col("copy").alias("imp_id"), "value", "observed")


def copies_to_columns(imputed: DataFrame, copies: int = COPIES) -> DataFrame:
    """One row per participant and assay, with a column ``imp_<i>`` for each copy; a null value keeps its row."""
    each = [F.max(F.when(F.col("imp_id") == i, F.col("value"))).alias(f"imp_{i}") for i in range(1, copies + 1)]
    return imputed.groupBy("ptid", "assay").agg(*each)


def participant_columns(wide: DataFrame, assays: list[str], copies: int = COPIES) -> DataFrame:
    """One row per participant, with a column ``day29_<assay>_<i>`` for each assay and copy."""
    each = [F.max(F.when(F.col("assay") == a, F.col(f"imp_{i}"))).alias(f"day29_{a}_{i}") for a in assays for i in range(1, copies + 1)]
    return wide.groupBy("ptid").agg(*each)


def imputations_to_wide(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Exports the completed variant panel with one column per copy, and writes it with one row per participant too."""
    wide = _written(copies_to_columns(_written(impute_variant_markers(spark, root, seed), "variant_imputations")), "variant_imputations_wide")
    assays = [r.assay for r in wide.select("assay").distinct().orderBy("assay").collect()]
    _written(participant_columns(wide, assays), "variant_imputations_by_participant")
    return wide


def fill_visits_in_sequence(members: DataFrame, seed: int = 42) -> DataFrame:
    """Fills main markers in two passes; ``members`` has ``ptid``, a group ``g`` and the fifteen marker columns.

    The first pass fills all visits of those who came on day 57. The second one takes these values for
    observed and fills baseline and day 29 of those who came on day 29. Equations and donors come from
    the whole group. Returns ``ptid, visit, assay, original, value, pass_no`` for the cells that a pass
    covers; ``pass_no`` is 0 for observed values and null where the group has none.
    """
    cols, early = main_marker_columns(), main_marker_columns(("B", "Day29"))
    attended = {1: any_present(main_marker_columns(("Day57",))), 2: any_present(main_marker_columns(("Day29",)))}
    members = members.withColumns({"pass_1": attended[1], "pass_2": attended[2], **{f"value_{c}": F.col(c).cast("double") for c in cols}})
    for number, covered in ((1, cols), (2, early)):
        names = [f"value_{c}" for c in covered]
        fills = panel_fills(members, names, "g", "ptid", 1, seed + number)
        wide = fills.groupBy(F.col("id").alias("_id")).pivot("marker", list(range(len(names)))).agg(F.first("value"))
        joined = members.join(wide, F.col("ptid") == F.col("_id"), "left")
        taken = {c: F.coalesce(F.col(f"value_{c}"), F.when(F.col(f"pass_{number}"), F.col(str(i)))) for i, c in enumerate(covered)}
        by = {f"by_{c}": F.coalesce(F.col(f"by_{c}") if number == 2 else F.lit(None).cast("int"), F.when(F.col(f"value_{c}").isNull() & taken[c].isNotNull(), number)) for c in covered}
        members = joined.withColumns({**by, **{f"value_{c}": v for c, v in taken.items()}}).drop("_id", *map(str, range(len(names))))
        members = _written(members, f"visits_filled_{number}")
    cells = [
        F.struct(
            F.lit(v).alias("visit"), F.lit(a).alias("assay"), F.col(c).cast("double").alias("original"), F.col(f"value_{c}").alias("value"),
            F.when(F.col(c).isNotNull(), 0).otherwise(F.col(f"by_{c}")).alias("pass_no"), (F.col("pass_1") | F.lit(v != "Day57") & F.col("pass_2")).alias("covered"),
        )
        for v in VISITS for a in MAIN_ASSAYS for c in [marker_column(v, a)]
    ]
    return members.select("ptid", F.inline(F.array(*cells))).where("covered").drop("covered")


def impute_visits_in_sequence(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Missing main markers of subcohort members and cases, day-57 attenders first.

    Groups, visits and assays without any value are written beside the result.
    """
    cols = main_marker_columns()
    members = design_day29(spark, root).where(F.col("ph1") & (eq_int("subcohort_ind", 1) | F.col("case_d29")))
    members = _written(members.select("ptid", (F.col("trt") * 2 + F.col("bserostatus")).cast("int").alias("g"), *cols), "visit_markers")
    _written(unobserved(members, ["g"], cols), "visit_markers_unobserved")
    return fill_visits_in_sequence(members, seed)
