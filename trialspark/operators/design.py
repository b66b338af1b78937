"""Two-phase sampling design: strata, phase-1 and phase-2 flags and inverse-probability weights.

Every stratum-level table here has one row per stratum, and strata come from a handful of bounded
codes (age group, risk, minority cell, arm, serostatus), so those tables are small by construction
and are broadcast back to the participant rows. Participant-level work never leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.functions.exprs import all_present, eq_int, is_true, keyed_uniform
from trialspark.operators.ranking import row_numbers
from trialspark.sources.schemas import main_marker_columns


@dataclass(frozen=True)
class DesignSpec:
    """Parameters of a case-cohort design at one visit."""

    visit_day: int = 29
    senior_cutoff: int = 65
    lag: int = 7
    required_markers: tuple = field(default_factory=lambda: tuple(main_marker_columns(("B", "Day29"))))


DAY29 = DesignSpec()


def baseline_stratum(df: DataFrame, spec: DesignSpec = DAY29) -> DataFrame:
    """1 senior; 2 younger at risk; 3 younger not at risk; null without age."""
    age = F.col("age")
    b = (
        F.when(age.isNull(), F.lit(None).cast("int"))
        .when(age >= spec.senior_cutoff, F.lit(1))
        .when(eq_int("high_risk_ind", 1), F.lit(2))
        .otherwise(F.lit(3))
    )
    return df.withColumns({"senior": (age >= spec.senior_cutoff).cast("int"), "bstratum": b})


def minority_cell() -> F.Column:
    """Demographic cell: minority status counts only in the domestic region 0."""
    return (
        F.when(F.col("region") == 0, F.when(F.col("urm_for_subcohort_sampling") == 1, F.lit(0)).when(
            F.col("urm_for_subcohort_sampling") == 0, F.lit(1)
        ))
        .when(F.col("region") == 1, F.lit(2))
        .when(F.col("region") == 2, F.lit(3))
    )


def sampling_strata(df: DataFrame) -> DataFrame:
    """demo_stratum = bstratum + 3*cell; tps_stratum = demo + (2*trt + serostatus) * K.

    K is the observed maximum of demo_stratum, computed as a scalar subquery so the plan stays lazy.
    """
    out = df.withColumns({"cell": minority_cell()}).withColumn(
        "demo_stratum", F.col("bstratum") + F.lit(3) * F.col("cell")
    )
    k = out.agg(F.max("demo_stratum")).scalar()
    return out.withColumns(
        {
            "_k": k,
            "tps_stratum": F.col("demo_stratum") + (F.lit(2) * F.col("trt") + F.col("bserostatus")) * k,
        }
    )


def eligible(spec: DesignSpec = DAY29) -> F.Column:
    """Per protocol, no early infection, no early event, follow-up at least ``lag`` days after the visit."""
    v = spec.visit_day
    early_event = (F.col("event_ind_primary_d1") == 1) & (
        F.col("event_time_primary_d1") < F.col(f"numberdays_d1_to_d{v}") + F.lit(spec.lag)
    )
    cond = (
        (F.col("perprotocol") == 1)
        & (F.col(f"earlyinfection_d{v}") == 0)
        & ~early_event
        & (F.col(f"event_time_primary_d{v}") >= spec.lag)
    )
    return is_true(cond)


def sampling_weights(
    df: DataFrame, stratum: str, ph1: str, ph2: str, out: str, counts_prefix: str | None = None
) -> DataFrame:
    """Weight = phase-1 count over phase-2 count in the stratum, on phase-1 rows; null elsewhere.

    A stratum with no phase-2 row gives a null weight (reported by the sparse-strata check).
    """
    counts = df.groupBy(stratum).agg(
        F.count_if(F.col(ph1)).alias("_n1"), F.count_if(F.col(ph2)).alias("_n2")
    ).where(F.col(stratum).isNotNull())
    joined = df.join(F.broadcast(counts), stratum, "left")
    joined = joined.withColumn(
        out, F.when(F.col(ph1), F.try_divide(F.col("_n1").cast("double"), F.nullif(F.col("_n2"), F.lit(0))))
    )
    if counts_prefix:
        return joined.withColumnsRenamed({"_n1": f"{counts_prefix}_n_ph1", "_n2": f"{counts_prefix}_n_ph2"})
    return joined.drop("_n1", "_n2")


def design_rows(current: DataFrame) -> DataFrame:
    """Current rows entering the design: baseline serostatus must be known."""
    return current.where(F.col("bserostatus").isNotNull())


def case_cohort_design(current: DataFrame, spec: DesignSpec = DAY29) -> DataFrame:
    """Strata, eligibility, phase flags and weights of the case-cohort design at ``spec.visit_day``.

    Adds senior, bstratum, cell, demo_stratum, tps_stratum, eligible, case_dV, wstratum, ph1, ph2, wt.
    """
    v = spec.visit_day
    df = sampling_strata(baseline_stratum(design_rows(current), spec))
    df = df.withColumn("eligible", eligible(spec))
    case = F.col("eligible") & eq_int(f"event_ind_primary_d{v}", 1)
    df = df.withColumn(f"case_d{v}", case)
    w = F.when(
        F.col(f"case_d{v}"),
        F.lit(4) * F.col("_k") + F.lit(1) + F.lit(2) * F.col("trt") + F.col("bserostatus"),
    ).otherwise(F.col("tps_stratum"))
    df = df.withColumn("wstratum", w.cast("int"))
    df = df.withColumn("ph1", F.col("eligible") & F.col("wstratum").isNotNull())
    ph2 = F.col("ph1") & (eq_int("subcohort_ind", 1) | F.col(f"case_d{v}")) & all_present(spec.required_markers)
    df = df.withColumn("ph2", is_true(ph2))
    return sampling_weights(df, "wstratum", "ph1", "ph2", "wt")


def stratum_counts(design: DataFrame) -> DataFrame:
    """Per non-null weight stratum: phase-1 and phase-2 counts and the weight."""
    return (
        design.where(F.col("wstratum").isNotNull())
        .groupBy("wstratum")
        .agg(F.count_if(F.col("ph1")).alias("n_ph1"), F.count_if(F.col("ph2")).alias("n_ph2"))
        .withColumn("wt", F.try_divide(F.col("n_ph1").cast("double"), F.nullif(F.col("n_ph2"), F.lit(0))))
    )


def sparse_strata(design: DataFrame, max_weight: float = 200.0) -> DataFrame:
    """Strata with phase-1 rows and no phase-2 row ('empty'), or weight above ``max_weight`` ('heavy')."""
    c = stratum_counts(design).where(F.col("n_ph1") > 0)
    reason = F.when(F.col("n_ph2") == 0, F.lit("empty")).when(
        F.col("n_ph1") / F.col("n_ph2") > max_weight, F.lit("heavy")
    )
    return c.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "wstratum", "n_ph1", "n_ph2", "reason"
    )


def subcohort_weights(design: DataFrame, spec: DesignSpec = DAY29) -> DataFrame:
    """Weights of the random subcohort alone, over sampling strata, with no follow-up condition."""
    v = spec.visit_day
    ph1 = is_true(
        (F.col("perprotocol") == 1) & (F.col(f"earlyinfection_d{v}") == 0) & F.col("tps_stratum").isNotNull()
    )
    df = design.withColumn("ph1_sub", ph1)
    df = df.withColumn("ph2_sub", F.col("ph1_sub") & eq_int("subcohort_ind", 1) & all_present(spec.required_markers))
    return sampling_weights(df, "tps_stratum", "ph1_sub", "ph2_sub", "wt_sub")


def intercurrent_weights(design: DataFrame, spec: DesignSpec = DAY29, later_visit: int = 57) -> DataFrame:
    """Weights for cases between two visits: events 7 to 6 + (days between visits) after the first."""
    v = spec.visit_day
    gap = F.col(f"numberdays_d1_to_d{later_visit}") - F.col(f"numberdays_d1_to_d{v}")
    t = F.col(f"event_time_primary_d{v}")
    ph1 = is_true(F.col("eligible") & (F.col(f"event_ind_primary_d{v}") == 1) & (t >= 7) & (t <= F.lit(6) + gap))
    df = design.withColumn("ph1_ic", ph1)
    df = df.withColumn("ph2_ic", F.col("ph1_ic") & all_present(spec.required_markers))
    return sampling_weights(df, "wstratum", "ph1_ic", "ph2_ic", "wt_ic")


def partner_bstratum() -> F.Column:
    """The other age group of the same risk: younger strata pair with seniors, seniors with 2."""
    return F.when(F.col("bstratum").isin(2, 3), F.lit(1)).when(F.col("bstratum") == 1, F.lit(2))


class SparsePairError(RuntimeError):
    """A sparse stratum whose partner is also sparse, or a sparse case stratum."""


def collapse_paired_strata(design: DataFrame, spec: DesignSpec = DAY29) -> DataFrame:
    """Merge each empty non-case weight stratum into its other-age partner, then recompute weights.

    Case strata are never merged. The run fails, naming the strata, when a partner is empty too or when a
    case stratum is empty.

    Only the stratum table (one row per stratum) is inspected on the driver to decide whether the
    merge is possible; the participant rows are remapped by a broadcast join.
    """
    v = spec.visit_day
    df = design.withColumn(
        "_partner",
        F.when(
            ~F.col(f"case_d{v}"),
            partner_bstratum() + F.lit(3) * F.col("cell") + (F.lit(2) * F.col("trt") + F.col("bserostatus")) * F.col("_k"),
        ).cast("int"),
    )
    per = (
        df.where(F.col("wstratum").isNotNull())
        .groupBy("wstratum")
        .agg(
            F.count_if(F.col("ph1")).alias("n_ph1"),
            F.count_if(F.col("ph2")).alias("n_ph2"),
            F.max(F.col(f"case_d{v}").cast("int")).alias("is_case"),
            F.max("_partner").alias("partner"),
        )
    )
    empty = per.where((F.col("n_ph1") > 0) & (F.col("n_ph2") == 0))
    sparse = empty.where("is_case = 0")
    p = per.select(F.col("wstratum").alias("partner"), F.col("n_ph2").alias("partner_n_ph2"))
    checked = sparse.join(p, "partner", "left")
    bad = checked.where(F.col("partner").isNull() | (F.coalesce(F.col("partner_n_ph2"), F.lit(0)) == 0))
    failures = bad.select("wstratum").union(empty.where("is_case = 1").select("wstratum")).limit(10).collect()
    if failures:
        raise SparsePairError(f"cannot merge sparse strata {[r[0] for r in failures]}")
    remap = F.broadcast(checked.select("wstratum", F.col("partner").alias("_to")))
    out = df.join(remap, "wstratum", "left").withColumn("wstratum", F.coalesce(F.col("_to"), F.col("wstratum")))
    out = out.drop("_to", "_partner", "wt")
    return sampling_weights(out, "wstratum", "ph1", "ph2", "wt")


class EmptyBucketError(RuntimeError):
    """A calendar bucket with eligible rows has no measured row and no sampled period to join."""


def collapse_nested_strata(
    design: DataFrame, period_col: str = "period", spec: DesignSpec = DAY29, fail: bool = False
) -> DataFrame:
    """Stepwise merging of empty cells inside calendar-period buckets.

    A bucket is (arm, baseline serostatus, case status, enrolment period); its cells are demographic
    strata. A cell is empty when it has phase-1 rows and no phase-2 row. Step 1: a bucket with an
    empty cell merges all its cells. Step 2: a bucket still empty merges into the nearest period of
    the same arm, serostatus and case status that has phase-2 rows, the earlier one on a tie. When
    there is none, the bucket stays as it is, marked 'unmatched', and its rows get no weight (with
    ``fail=True`` the run stops instead). Merges never cross arm, serostatus or case status. Weights
    are then phase-1 over phase-2 counts per final stratum.

    The decision works on the cell count table, whose size is fixed by the design (arms x serostatus x
    case x periods x demographic cells), so it is collected and the remap is broadcast back.
    Adds ``cstratum`` (int), ``collapse`` ('cell', 'bucket', 'period' or 'unmatched') and ``wt_c``.
    """
    v = spec.visit_day
    case = F.coalesce(F.col(f"case_d{v}"), F.lit(False)).cast("int")
    d = design.withColumns({"_case": case, "_cell": F.coalesce(F.col("demo_stratum"), F.lit(0))})
    keys = ["trt", "bserostatus", "_case", period_col, "_cell"]
    rows = (
        d.where(F.col("ph1"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n1"), F.count_if(F.col("ph2")).alias("n2"))
        .collect()
    )
    cells = {tuple(r[k] for k in keys): (r["n1"], r["n2"]) for r in rows}
    buckets: dict[tuple, list[tuple]] = {}
    for key in cells:
        buckets.setdefault(key[:4], []).append(key)

    def code(t, s, c, p, cell):
        return ((int(t) * 2 + int(s)) * 2 + int(c)) * 10000 + int(p) * 100 + int(cell)

    remap: dict[tuple, tuple[int, str]] = {}
    bucket_n2: dict[tuple, int] = {}
    for b, members in buckets.items():
        empty = any(cells[m][0] > 0 and cells[m][1] == 0 for m in members)
        bucket_n2[b] = sum(cells[m][1] for m in members)
        for m in members:
            remap[m] = (code(*b, 0), "bucket") if empty else (code(*m), "cell")
    for b, members in buckets.items():
        if bucket_n2[b] > 0 or not any(remap[m][1] == "bucket" for m in members):
            continue
        same = [o for o in buckets if o[:3] == b[:3] and bucket_n2[o] > 0]
        if not same:
            if fail:
                raise EmptyBucketError(f"bucket {b} has no measured row and no sampled period to join")
            for m in members:
                remap[m] = (code(*b, 0), "unmatched")
            continue
        target = min(same, key=lambda o: (abs(o[3] - b[3]), o[3]))
        target_members = buckets[target]
        target_code = remap[target_members[0]][0] if all(remap[m][1] != "cell" for m in target_members) else code(*target, 0)
        if any(remap[m][1] == "cell" for m in target_members):
            for m in target_members:
                remap[m] = (target_code, "period")
        for m in members:
            remap[m] = (target_code, "period")
    spark = design.sparkSession
    table = spark.createDataFrame(
        [(*k, c, how) for k, (c, how) in remap.items()],
        "trt int, bserostatus int, _case int, " + f"{period_col} int, _cell int, cstratum int, collapse string",
    )
    out = d.join(F.broadcast(table), keys, "left").drop("_case", "_cell")
    return sampling_weights(out, "cstratum", "ph1", "ph2", "wt_c")


class MixedStratumError(RuntimeError):
    """A pooled stratum holds participants who must not share a weight."""


def pool_strata(design: DataFrame, moves: list[tuple[Column, Column]], merges: list[Column], pure: tuple[str, ...] = ("trt", "bserostatus")) -> DataFrame:
    """Pools weight strata and recomputes the weights: adds ``old_wstratum`` and replaces ``wstratum`` and ``wt``.

    ``moves`` are (condition, stratum) pairs: rows that meet the condition go to that stratum, by the first
    one that fits. Then, for each condition of ``merges``, the phase-1 rows that meet it all take the smallest
    stratum found among them. Other rows, and rows without a stratum, keep theirs. The run fails if
    phase-1 rows that differ in a column of ``pure`` end in one stratum.
    """
    old, target = F.col("wstratum"), F.col("wstratum")
    for condition, stratum in reversed(moves):
        target = F.when(F.coalesce(condition, F.lit(False)) & old.isNotNull(), stratum.cast("int")).otherwise(target)
    df = design.drop("wt").withColumn("old_wstratum", old).withColumn("wstratum", target)
    for condition in merges:
        chosen = F.col("ph1") & F.coalesce(condition, F.lit(False))
        smallest = df.where(chosen).agg(F.min("wstratum")).scalar()
        df = df.withColumn("wstratum", F.when(chosen, smallest).otherwise(F.col("wstratum")))
    mixed = df.where("ph1").groupBy("wstratum").agg(F.count_distinct(F.struct(*pure)).alias("kinds")).where("kinds > 1")
    bad = sorted(r.wstratum for r in mixed.limit(10).collect())
    if bad:
        raise MixedStratumError(f"pooled strata {bad} mix {', '.join(pure)}")
    return sampling_weights(df, "wstratum", "ph1", "ph2", "wt")


def designs_weights(rows: DataFrame, designs: dict[tuple[str, str], tuple[Column, Column]], stratum: str = "wstratum", id_col: str = "ptid") -> DataFrame:
    """Weights of many designs at once: ``id_col, visit, sample, wstratum, ph1, ph2, wt``.

    ``designs`` maps (visit, sample) to the conditions of phase 1 and of being measured. All counts come
    from one aggregate over (visit, sample, stratum), a table as small as the design itself. A stratum
    without a measured row has no weight.
    """
    items = [
        F.struct(F.lit(v).alias("visit"), F.lit(s).alias("sample"), is_true(ph1).alias("ph1"), (is_true(ph1) & is_true(measured)).alias("ph2"))
        for (v, s), (ph1, measured) in designs.items()
    ]
    long = rows.select(id_col, F.col(stratum).alias("wstratum"), F.inline(F.array(*items)))
    keys = ["visit", "sample", "wstratum"]
    counts = long.where("ph1").groupBy(*keys).agg((F.count("*") / F.nullif(F.count_if("ph2"), F.lit(0))).alias("wt"))
    return long.join(F.broadcast(counts), keys, "left").select(id_col, *keys, "ph1", "ph2", F.when(F.col("ph1"), F.col("wt")).alias("wt"))


def thin_cases(design: DataFrame, group_cols: tuple[str, ...], period: Column, control: str = "control", id_col: str = "ptid", seed: int = 42) -> DataFrame:
    """Keeps measured cases only at the rate at which the group's controls were measured: adds ``period`` and ``kept``.

    Per group and case period the quota is the phase-1 count times that rate, rounded half to even; that
    many measured cases are drawn, or all if there are fewer. Measured controls are kept, and so is
    everyone measured in a group without phase-1 controls.
    """
    g = list(group_cols)
    rows = design.where("ph1").withColumn("period", period)
    counts = rows.groupBy(*g, "period").agg(F.count("*").alias("n1"), F.count_if("ph2").alias("n2"))
    controls = counts.where(F.col("period") == control).select(*g, F.col("n1").alias("c1"), F.col("n2").alias("c2"))
    # whole numbers first, so that exact halves are seen as such
    quotas = counts.where(F.col("period") != control).join(F.broadcast(controls), g, "left").select(*g, "period", F.bround(F.col("n1") * F.col("c2") / F.col("c1")).alias("quota"))
    measured = rows.where(F.col("ph2") & (F.col("period") != control)).select(id_col, *g, "period", keyed_uniform("thin", id_col, seed=seed).alias("draw"))
    ranked = row_numbers(measured, [*g, "period"], "draw", [id_col], out="place").join(F.broadcast(quotas), [*g, "period"])
    left_out = ranked.where("place > quota").select(id_col, F.lit(True).alias("left_out"))
    return rows.join(left_out, id_col, "left").withColumn("kept", F.col("ph2") & F.col("left_out").isNull()).drop("left_out")
