"""Curated corrections and row-level validation of the raw participant extract.

Both operators work row by row on the participant table plus, for corrections, one equi-join with the
winning fix of each (ptid, column). Neither collects rows; reports are DataFrames a job writes out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialspark.sources.schemas import PARTICIPANTS

# Fix types in the curated list, and which of them overrule a set_value on the same cell.
FIX_NULL, FIX_CLEAR, FIX_SET, FIX_EXCLUDE = "null_marker", "clear_cohort", "set_value", "exclude"
# Among fixes on one cell: null_marker, then clear_cohort, then the latest set_value.
FIX_PRIORITY = {FIX_NULL: 1, FIX_CLEAR: 2, FIX_SET: 3}


def winning_fixes(fixes: DataFrame, current: DataFrame) -> DataFrame:
    """One winning fix per (ptid, target_column) for ids among ``current``; excludes per ptid.

    Identical repeated entries collapse. A null_marker or clear_cohort beats any set_value on the
    same cell; among set_value entries the latest ``listed_at`` wins, ties to the larger value.
    Output: ptid, column_name (null for exclude), action, new_value (text; null for null_marker and
    exclude, '0' for clear_cohort).
    """
    ids = current.select("ptid").distinct()
    f = fixes.select("ptid", "fix_type", "target_column", "new_value", "listed_at").dropDuplicates()
    f = f.join(ids, "ptid", "left_semi")
    prio = F.create_map(*[x for k, v in FIX_PRIORITY.items() for x in (F.lit(k), F.lit(v))])
    cell = f.where(F.col("fix_type") != FIX_EXCLUDE).withColumn("_prio", F.element_at(prio, F.col("fix_type")))
    w = Window.partitionBy("ptid", "target_column").orderBy(
        F.col("_prio").asc(),
        F.col("listed_at").desc(),
        F.col("new_value").cast("int").desc_nulls_last(),
        F.col("new_value").desc_nulls_last(),
    )
    best = cell.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    value = (
        F.when(F.col("fix_type") == FIX_CLEAR, F.lit("0"))
        .when(F.col("fix_type") == FIX_SET, F.col("new_value").cast("int").cast("string"))
    )
    cells = best.select(
        "ptid", F.col("target_column").alias("column_name"), F.col("fix_type").alias("action"), value.alias("new_value")
    )
    excl = f.where(F.col("fix_type") == FIX_EXCLUDE).select(
        "ptid",
        F.lit(None).cast("string").alias("column_name"),
        F.lit(FIX_EXCLUDE).alias("action"),
        F.lit(None).cast("string").alias("new_value"),
    ).distinct()
    return cells.unionByName(excl)


def apply_fixes(current: DataFrame, fixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the winning fixes; returns ``(corrected table, log of changed or removed cells)``.

    The fixes of a participant are folded into one map ``column -> new text`` and joined once by ptid,
    so the corrected table costs a single equi-join whatever the number of fixed columns. The log
    lists, per remaining ptid, every cell whose value changes (old and new as text), and one row per
    excluded ptid.
    """
    win = winning_fixes(fixes, current)
    excluded = win.where(F.col("action") == FIX_EXCLUDE).select("ptid")
    cells = win.where(F.col("action") != FIX_EXCLUDE).join(excluded, "ptid", "left_anti")
    per_ptid = cells.groupBy("ptid").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "new_value"))).alias("_fix")
    )
    kept = current.join(excluded, "ptid", "left_anti")
    j = kept.join(per_ptid, "ptid", "left")
    fixable = {f.name: f.dataType for f in PARTICIPANTS.fields if f.name not in ("ptid", "data_cut", "extracted_at")}
    exprs = []
    for c in current.columns:
        if c in fixable:
            has = F.coalesce(F.map_contains_key(F.col("_fix"), F.lit(c)), F.lit(False))
            exprs.append(F.when(has, F.element_at(F.col("_fix"), F.lit(c)).cast(fixable[c])).otherwise(F.col(c)).alias(c))
        else:
            exprs.append(F.col(c))
    corrected = j.select(*exprs)

    as_text = F.create_map(*[x for c in fixable if c in current.columns for x in (F.lit(c), F.col(c).cast("string"))])
    old = kept.select("ptid", as_text.alias("_old"))
    changed = cells.join(old, "ptid", "inner").select(
        "ptid",
        "column_name",
        "action",
        F.element_at(F.col("_old"), F.col("column_name")).alias("old_value"),
        "new_value",
    )
    changed = changed.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    log = changed.unionByName(
        excluded.distinct().select(
            "ptid",
            F.lit(None).cast("string").alias("column_name"),
            F.lit(FIX_EXCLUDE).alias("action"),
            F.lit(None).cast("string").alias("old_value"),
            F.lit(None).cast("string").alias("new_value"),
        )
    )
    return corrected, log


# Columns of the raw extract that must never be null.
REQUIRED_COLUMNS = ["ptid", "trt", "subcohort_ind", "event_ind_primary_d1", "event_time_primary_d1"]
AGE_RANGE = (18, 85)
ENDPOINT_VISITS = (29, 57)


def binary_columns(columns) -> list[str]:
    """Columns that must hold 0, 1 or null: arm, cohort flags, demographic flags and event indicators."""
    fixed = ["trt", "bserostatus", "perprotocol", "subcohort_ind", "high_risk_ind", "urm_for_subcohort_sampling"]
    flags = [c for c in columns if c.startswith(("ethnicity_", "race_"))]
    early = [c for c in columns if c.startswith("earlyinfection_")]
    events = [c for c in columns if c.startswith("event_ind_")]
    return [c for c in fixed if c in columns] + flags + early + events


def raw_violations(participants: DataFrame) -> DataFrame:
    """Every rule a raw participant row breaks: (ptid, data_cut, rule, column_name, value).

    Exact repeats collapse first. Column rules emit an array of failures per row, exploded in the same
    stage; the duplicate-id rule is one aggregate over (ptid, data_cut).
    """
    rows = participants.dropDuplicates()
    cols = rows.columns
    checks = []

    def fail(rule: str, column: str | None, cond):
        value = F.col(column).cast("string") if column else F.lit(None).cast("string")
        checks.append(
            F.when(
                F.coalesce(cond, F.lit(False)),
                F.struct(F.lit(rule).alias("rule"), F.lit(column).cast("string").alias("column_name"), value.alias("value")),
            )
        )

    for c in REQUIRED_COLUMNS:
        fail("not_null", c, F.col(c).isNull())
    for c in binary_columns(cols):
        fail("binary", c, ~F.col(c).isin(0, 1))
    fail("age_range", "age", ~F.col("age").between(*AGE_RANGE))
    for v in ENDPOINT_VISITS:
        fail(f"endpoint_order_d{v}", None, (F.col(f"event_ind_primary_d{v}") == 1) & (F.col("event_ind_primary_d1") != 1))
        gap = F.col("event_time_primary_d1") - F.col(f"event_time_primary_d{v}")
        fail(f"endpoint_gap_d{v}", None, gap != F.col(f"numberdays_d1_to_d{v}"))
    per_row = rows.select("ptid", "data_cut", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_f"))
    col_fails = per_row.select("ptid", "data_cut", "_f.rule", "_f.column_name", "_f.value")
    dup = (
        rows.groupBy("ptid", "data_cut")
        .count()
        .where(F.col("count") > 1)
        .select(
            "ptid",
            "data_cut",
            F.lit("duplicate_ptid").alias("rule"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("value"),
        )
    )
    all_fails = col_fails.unionByName(dup)
    return all_fails.groupBy("ptid", "data_cut", "rule", "column_name").agg(F.min("value").alias("value"))



def endpoint_violations(current: DataFrame) -> DataFrame:
    """Endpoints of a later origin that contradict the one from day 1: ``ptid, origin, rule``.

    An event counted from a visit must also count from day 1, its time must be shorter, and the
    difference must be the days from day 1 to the visit. Nulls pass.
    """
    checks = []
    for v in ENDPOINT_VISITS:
        gap = F.col("event_time_primary_d1") - F.col(f"event_time_primary_d{v}")
        rules = {
            "later_without_earlier": (F.col(f"event_ind_primary_d{v}") == 1) & (F.col("event_ind_primary_d1") == 0),
            "time_not_shorter": gap <= 0,
            "gap_mismatch": gap != F.col(f"numberdays_d1_to_d{v}"),
        }
        checks += [F.when(broken, F.struct(F.lit(f"d{v}").alias("origin"), F.lit(rule).alias("rule"))) for rule, broken in rules.items()]
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return current.select("ptid", F.inline(failed))


def canonical_cell(name: str, dtype: T.DataType) -> F.Column:
    """``name=value`` text of one cell; doubles to 9 significant digits, null as a fixed token."""
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        x = c.cast("double") + F.lit(0.0)  # folds -0.0 into 0.0
        text = F.when(F.isnan(x), F.lit("NaN")).otherwise(F.format_string("%.8e", x))
    else:
        text = c.cast("string")
    return F.concat(F.lit(name + "="), F.coalesce(text, F.lit("\\N")))


def table_fingerprint(df: DataFrame, pinned: str | None = None) -> DataFrame:
    """Order-free content fingerprint: equal exactly for equal multisets of rows over equal columns.

    Each row becomes one canonical string (cells sorted by column name), hashed with MD5; the two
    64-bit halves of the hashes are summed as exact decimals over all rows. Summation is commutative,
    so neither row order nor partitioning matters, and it is a plain partial/final aggregate. The
    fingerprint is the MD5 of (row count, both sums). Output: n_rows, fingerprint, matches.
    """
    fields = sorted(df.schema.fields, key=lambda f: f.name)
    row_text = F.concat_ws("\u0001", *[canonical_cell(f.name, f.dataType) for f in fields])
    h = F.md5(row_text)

    def part(start: int) -> F.Column:
        return F.conv(F.substring(h, start, 16), 16, 10).cast("decimal(38,0)")

    sums = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(part(1)), F.lit(0).cast("decimal(38,0)")).alias("_a"),
        F.coalesce(F.sum(part(17)), F.lit(0).cast("decimal(38,0)")).alias("_b"),
    )
    fp = F.md5(F.concat_ws(":", F.col("n_rows").cast("string"), F.col("_a").cast("string"), F.col("_b").cast("string")))
    matches = F.lit(None).cast("boolean") if pinned is None else (fp == F.lit(pinned))
    return sums.select("n_rows", fp.alias("fingerprint"), matches.alias("matches"))


class AlignmentError(RuntimeError):
    """Two tables do not hold the same keys, each once."""


def attach_aligned(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Joins two tables after proving that both hold the same keys, each exactly once and none null.

    The proof counts each key on both sides in one aggregate over the keys alone. Keys are compared as
    they are. The run fails, naming the fault and an example, when a key is null, repeated, missing
    from ``right`` or unknown to ``left``.
    """
    sides = [df.select(F.col(key).alias("k"), F.lit(a).alias("l"), F.lit(b).alias("r")) for df, a, b in ((left, 1, 0), (right, 0, 1))]
    counts = sides[0].unionByName(sides[1]).groupBy("k").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    fault = (
        F.when(F.col("k").isNull(), "null").when((F.col("l") > 1) | (F.col("r") > 1), "repeated")
        .when(F.col("r") == 0, "missing").when(F.col("l") == 0, "extra")
    )
    bad = counts.select("k", fault.alias("fault")).where("fault is not null").groupBy("fault").agg(F.count("*").alias("n"), F.min("k").alias("example")).collect()
    if bad:
        raise AlignmentError("; ".join(f"{r.n} {r.fault} {key}, such as {r.example!r}" for r in sorted(bad, key=lambda r: r.fault)))
    return left.join(right, key)
