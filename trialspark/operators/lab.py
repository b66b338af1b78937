"""Laboratory readouts: id, visit and assay normalisation, text readout parsing, acceptance rules
and the current value per (participant, visit, assay).

Everything is row-wise or keyed by (ptid, visit, assay), a high-cardinality key, so the work spreads
evenly; the assay dimension is a fixed table and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.functions.exprs import safe_log10

# Visit spellings accepted for each canonical visit (matched after trimming, without case).
VISIT_ALIASES = {
    "B": ["b", "baseline", "v1"],
    "Day29": ["day29", "d29", "v3"],
    "Day57": ["day57", "d57", "v5"],
}
REJECT_REASONS = ["unknown_assay", "unknown_ptid", "unknown_visit", "unparseable", "qc_fail"]


def clean_ptid(c) -> F.Column:
    """Trim, upper-case, and put the dash back after a leading 'VX' that runs into digits."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.upper(F.trim(c)), r"^VX([0-9])", "VX-$1")


def clean_visit(c) -> F.Column:
    c = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    expr = None
    for visit, spellings in VISIT_ALIASES.items():
        cond = c.isin(spellings)
        expr = F.when(cond, F.lit(visit)) if expr is None else expr.when(cond, F.lit(visit))
    return expr


def clean_assay(c) -> F.Column:
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def plain_readout(readout) -> F.Column:
    """The text of a readout without spaces around it and without thousands commas."""
    return F.regexp_replace(F.trim(F.col(readout)), ",", "")


def below_limit(readout) -> F.Column:
    """Whether a readout says that the value lies below a limit: '<LOD', or '<' with a number."""
    txt = plain_readout(readout)
    return (F.upper(txt) == F.lit("<LOD")) | txt.rlike(r"^<\s*[0-9]*\.?[0-9]+$")


def parse_readout(readout, lod) -> tuple[F.Column, F.Column]:
    """(parseable, log10 value) of a text readout.

    A positive number gives its log10; '<LOD' or '<' with a number gives log10(LOD / 2) of the
    assay; anything else is unparseable. Thousands commas are removed first.
    """
    num = plain_readout(readout).try_cast("double")
    positive = num.isNotNull() & ~F.isnan(num) & (num > 0) & (num < F.lit(float("inf")))
    censored = below_limit(readout)
    parseable = positive | censored
    value = F.when(positive, F.log10(num)).when(censored, safe_log10(F.col(lod) / F.lit(2.0)))
    return parseable, value


def classify_readouts(lab: DataFrame, participants: DataFrame, limits: DataFrame, dedupe: bool = True) -> DataFrame:
    """Normalise and check every delivered result; ``reason`` is null for accepted rows.

    Columns: result_id, ptid, visit, assay, batch, value, resp_call, run_at, received_at, reason.
    Redelivered copies (same result id) are dropped in batch; a stream keeps them and relies on its
    idempotent fold instead, which needs no ever-growing set of seen ids.
    """
    if dedupe:
        lab = lab.dropDuplicates(["result_id"])
    lim = F.broadcast(limits.select(F.col("assay").alias("_assay"), "lod"))
    ids = participants.select(F.col("ptid").alias("_pid")).distinct()
    df = lab.select(
        "result_id",
        clean_ptid("ptid").alias("ptid"),
        clean_visit("visit").alias("visit"),
        clean_assay("assay").alias("assay"),
        "batch", "readout", "resp_call", "qc_status", "run_at", "received_at",
    )
    df = df.join(lim, df["assay"] == lim["_assay"], "left")
    df = df.join(ids, df["ptid"] == ids["_pid"], "left")
    parseable, value = parse_readout("readout", "lod")
    reason = (
        F.when(F.col("_assay").isNull(), F.lit("unknown_assay"))
        .when(F.col("_pid").isNull(), F.lit("unknown_ptid"))
        .when(F.col("visit").isNull(), F.lit("unknown_visit"))
        .when(~parseable, F.lit("unparseable"))
        .when(F.coalesce(F.col("qc_status") == "FAIL", F.lit(False)), F.lit("qc_fail"))
    )
    return df.select(
        "result_id", "ptid", "visit", "assay", "batch", value.alias("value"), "resp_call", "run_at",
        "received_at", reason.alias("reason"), "readout",
    )


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).drop("reason", "readout")


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def current_values(acc: DataFrame) -> DataFrame:
    """The current result per (ptid, visit, assay): latest run_at, ties to the larger result_id.

    The fold is a max over a struct and a set of result ids, so it does not depend on arrival order,
    batch boundaries or redelivered copies.
    """
    latest = F.max(F.struct("run_at", "result_id", "value", "batch", "resp_call")).alias("_cur")
    g = acc.groupBy("ptid", "visit", "assay").agg(latest, F.count_distinct("result_id").alias("n_results"))
    return g.select(
        "ptid", "visit", "assay",
        F.col("_cur.value").alias("value"),
        F.col("_cur.batch").alias("batch"),
        F.col("_cur.result_id").alias("result_id"),
        F.col("_cur.run_at").alias("run_at"),
        F.col("_cur.resp_call").alias("resp_call"),
        "n_results",
    )


def changed_values(acc: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Values that differ between two extracts of the accepted results, each as known at its cutoff.

    ``cutoffs`` is one row with the timestamps ``cutoff_1`` and ``cutoff_2``; nothing is known at a null
    cutoff. Per key the current result at either cutoff comes from the same aggregate, so the results are
    shuffled once.
    """
    result = F.struct("run_at", "result_id", "value")
    known = [F.max(F.when(F.col("received_at") <= F.col(f"cutoff_{i}"), result)).alias(f"r{i}") for i in (1, 2)]
    both = acc.join(F.broadcast(cutoffs)).groupBy("ptid", "visit", "assay").agg(*known)
    first, second = F.col("r1.result_id"), F.col("r2.result_id")
    change = F.when(first.isNull(), "added").when(second.isNull(), "removed").otherwise("replaced")
    return both.where(~first.eqNullSafe(second)).select(
        "ptid", "visit", "assay", change.alias("change"),
        first.alias("result_id_1"), F.col("r1.value").alias("value_1"), second.alias("result_id_2"), F.col("r2.value").alias("value_2"),
    )
