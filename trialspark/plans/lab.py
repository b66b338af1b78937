"""Laboratory jobs: ingest with quarantine, the streaming current-value table, panel pivots, the late
assay, quartile bins, cellular pools and response rates, Deming fills and batch-shift estimation."""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.functions.exprs import correlation, keyed_uniform, strict_greatest
from trialspark.operators import lab as lb
from trialspark.operators.impute import deming_fill, deming_fit
from trialspark.operators.markers import assay_limits as parse_limits
from trialspark.operators.markers import sum_on_linear_scale
from trialspark.operators.ranking import average_rank, exact_percentiles, row_numbers
from trialspark.plans.common import CURRENT_SQL, DESIGN_SQL, current, design_day29
from trialspark.session import run_folder
from trialspark.sources.tables import read_table, table_path
from trialspark.streaming import lab_stream

LATE_ASSAY = "liveneutmn50"
ANCHOR_ASSAY = "bind_spike_v01"
VISIT_COLUMN_PREFIX = {"B": "b", "Day29": "day29", "Day57": "day57"}


def classified(spark: SparkSession, root: str) -> DataFrame:
    return lb.classify_readouts(
        read_table(spark, root, "lab_readouts"),
        read_table(spark, root, "participants"),
        read_table(spark, root, "assay_limits"),
    )


def lab_current(spark: SparkSession, root: str) -> DataFrame:
    """Current accepted value per (ptid, visit, assay), computed in batch."""
    return lb.current_values(lb.accepted(classified(spark, root)))


# --------------------------------------------------------------------------------------------
# SQL fragments: accepted results (CTE ``acc``) and current values (CTE ``labcur``)
# --------------------------------------------------------------------------------------------

LAB_CLASSIFIED_SQL = r"""
lab_l AS (SELECT * FROM lab_readouts QUALIFY row_number() OVER (PARTITION BY result_id) = 1),
lab_c AS (
  SELECT result_id, regexp_replace(upper(trim(ptid)), '^VX([0-9])', 'VX-\1') AS ptid,
    CASE WHEN lower(trim(visit)) IN ('b', 'baseline', 'v1') THEN 'B'
         WHEN lower(trim(visit)) IN ('day29', 'd29', 'v3') THEN 'Day29'
         WHEN lower(trim(visit)) IN ('day57', 'd57', 'v5') THEN 'Day57' END AS visit,
    lower(trim(assay)) AS assay, batch, resp_call, qc_status, run_at, received_at,
    regexp_replace(trim(readout), ',', '', 'g') AS txt
  FROM lab_l
),
lab_j AS (
  SELECT lab_c.*, a.lod, a.assay IS NOT NULL AS known_assay, p.ptid IS NOT NULL AS known_ptid,
    TRY_CAST(lab_c.txt AS DOUBLE) AS num
  FROM lab_c LEFT JOIN assay_limits a ON a.assay = lab_c.assay
  LEFT JOIN (SELECT DISTINCT ptid FROM participants) p ON p.ptid = lab_c.ptid
),
lab_k AS (
  SELECT lab_j.*, coalesce(num > 0 AND NOT isnan(num) AND NOT isinf(num), false) AS positive,
    upper(txt) = '<LOD' OR regexp_matches(txt, '^<\s*[0-9]*\.?[0-9]+$') AS censored
  FROM lab_j
),
cls AS (
  SELECT result_id, ptid, visit, assay, batch, resp_call, run_at, received_at,
    CASE WHEN positive THEN log10(num) WHEN censored AND lod > 0 THEN log10(lod / 2) END AS value,
    CASE WHEN NOT known_assay THEN 'unknown_assay' WHEN NOT known_ptid THEN 'unknown_ptid'
         WHEN visit IS NULL THEN 'unknown_visit' WHEN NOT (positive OR coalesce(censored, false)) THEN 'unparseable'
         WHEN coalesce(qc_status = 'FAIL', false) THEN 'qc_fail' END AS reason
  FROM lab_k
),
acc AS (SELECT * FROM cls WHERE reason IS NULL),
labcur AS (
  SELECT ptid, visit, assay, value, batch, result_id, run_at, resp_call,
    count(*) OVER (PARTITION BY ptid, visit, assay) AS n_results
  FROM acc
  QUALIFY row_number() OVER (PARTITION BY ptid, visit, assay ORDER BY run_at DESC, result_id DESC) = 1
)"""


# --------------------------------------------------------------------------------------------
# Ingest and current values
# --------------------------------------------------------------------------------------------


def lab_readout_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest raw results: write the accepted long table and the quarantine, return the accepted rows."""
    cls = classified(spark, root)
    out = run_folder(spark, "lab_readout_ingest")
    cls.write.mode("errorifexists").partitionBy("reason").parquet(os.path.join(out, "classified"))
    written = spark.read.parquet(os.path.join(out, "classified"))
    acc = written.where(F.col("reason").isNull())
    return acc.select("result_id", "ptid", "visit", "assay", "batch", "value", "run_at", "received_at")


LAB_READOUT_INGEST_SQL = (
    "WITH "
    + LAB_CLASSIFIED_SQL
    + "\nSELECT result_id, ptid, visit, assay, batch, value, run_at, received_at FROM acc"
)


def lab_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected results with the first rule they break."""
    return lb.quarantined(classified(spark, root)).select("result_id", "ptid", "visit", "assay", "readout", "reason")


def lab_readout_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current value per (ptid, visit, assay) kept by a stream over the results in receipt order."""
    out = run_folder(spark, "lab_readout_stream")
    q1, q2 = lab_stream.run_lab_stream(
        spark,
        table_path(root, "lab_readouts"),
        read_table(spark, root, "participants"),
        read_table(spark, root, "assay_limits"),
        out,
    )
    q1.awaitTermination()
    q2.awaitTermination()
    cur = lab_stream.read_current(spark, out)
    return cur.select("ptid", "visit", "assay", "value", "batch", "result_id", "run_at", "n_results")


LAB_READOUT_STREAM_SQL = (
    "WITH " + LAB_CLASSIFIED_SQL + "\nSELECT ptid, visit, assay, value, batch, result_id, run_at, n_results FROM labcur"
)


NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Per assay: how many readouts are plain numbers, censored ('<...') or other text."""
    lab = read_table(spark, root, "lab_readouts").select(lb.clean_assay("assay").alias("assay"), F.trim("readout").alias("r"))
    numeric = F.col("r").rlike(NUMBER_PATTERN)
    censored = F.col("r").startswith("<")
    g = lab.groupBy("assay").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(numeric).alias("n_numeric"),
        F.count_if(~numeric & censored).alias("n_censored"),
        F.count_if(~numeric & ~censored).alias("n_other"),
    )
    return g.withColumn("numeric", F.col("n_other") == 0)


INFER_COLUMN_TYPES_SQL = r"""
WITH l AS (SELECT lower(trim(assay)) AS assay, trim(readout) AS r FROM lab_readouts),
f AS (SELECT assay, regexp_matches(r, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS num, starts_with(r, '<') AS cen FROM l)
SELECT assay, count(*) AS n, count(*) FILTER (WHERE num) AS n_numeric,
  count(*) FILTER (WHERE NOT num AND cen) AS n_censored, count(*) FILTER (WHERE NOT num AND NOT cen) AS n_other,
  count(*) FILTER (WHERE NOT num AND NOT cen) = 0 AS numeric
FROM f GROUP BY assay"""


def markers_to_wide(spark: SparkSession, root: str, panels=("multiplex", "live")) -> DataFrame:
    """Current multiplex and live-panel values pivoted to one row per participant.

    The pivot columns are the (visit, assay) pairs present; they are bounded by visits x assays of
    the fixed assay dimension, so that small list is collected to name the columns.
    """
    cur = lab_current(spark, root)
    lim = F.broadcast(read_table(spark, root, "assay_limits").where(F.col("panel").isin(list(panels))).select("assay"))
    vals = cur.join(lim, "assay").select(
        "ptid", F.concat_ws("_", F.lower("visit"), "assay").alias("_col"), "value"
    )
    names = sorted(r[0] for r in vals.select("_col").distinct().collect())
    return vals.groupBy("ptid").pivot("_col", names).agg(F.first("value"))


def late_assay_by_visit(cur: DataFrame, assay: str = LATE_ASSAY) -> DataFrame:
    """One row per participant with the assay's current value at each visit."""
    v = cur.where(F.col("assay") == assay)
    return v.groupBy("ptid").agg(
        *[F.max(F.when(F.col("visit") == visit, F.col("value"))).alias(f"{p}_{assay}") for visit, p in VISIT_COLUMN_PREFIX.items()]
    )


def add_late_assay(spark: SparkSession, root: str) -> DataFrame:
    """Attach the late live-virus assay to the merged cohort: floored values and fold rises."""
    cohort = current(spark, root).select("ptid")
    wide = late_assay_by_visit(lab_current(spark, root))
    lim = parse_limits(read_table(spark, root, "assay_limits")).where(F.col("assay") == LATE_ASSAY)
    lim = F.broadcast(lim.select("lod", "log_lod", "log_uloq"))
    j = cohort.join(wide, "ptid", "left").join(lim, how="left")
    cols = {}
    for p in VISIT_COLUMN_PREFIX.values():
        c = F.col(f"{p}_{LATE_ASSAY}")
        cols[f"{p}_{LATE_ASSAY}"] = F.when(c < F.col("log_lod"), F.log10(F.col("lod") / 2)).otherwise(c)
    j = j.withColumns(cols)

    def capped(p):
        c = F.col(f"{p}_{LATE_ASSAY}")
        return F.when(c > F.col("log_uloq"), F.col("log_uloq")).otherwise(c)

    return j.select(
        "ptid",
        f"b_{LATE_ASSAY}", f"day29_{LATE_ASSAY}", f"day57_{LATE_ASSAY}",
        (capped("day29") - capped("b")).alias(f"delta29overb_{LATE_ASSAY}"),
        (capped("day57") - capped("b")).alias(f"delta57overb_{LATE_ASSAY}"),
    )


ADD_LATE_ASSAY_SQL = (
    "WITH "
    + CURRENT_SQL
    + ",\n"
    + LAB_CLASSIFIED_SQL
    + """,
lim AS (SELECT lod, CASE WHEN isnan(TRY_CAST(trim(uloq) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(uloq) AS DOUBLE) END AS u
        FROM assay_limits WHERE assay = 'liveneutmn50'),
w AS (SELECT ptid, max(CASE WHEN visit = 'B' THEN value END) AS b, max(CASE WHEN visit = 'Day29' THEN value END) AS d29,
        max(CASE WHEN visit = 'Day57' THEN value END) AS d57 FROM labcur WHERE assay = 'liveneutmn50' GROUP BY ptid),
f AS (SELECT cur.ptid,
        CASE WHEN w.b < log10(lod) THEN log10(lod / 2) ELSE w.b END AS b,
        CASE WHEN w.d29 < log10(lod) THEN log10(lod / 2) ELSE w.d29 END AS d29,
        CASE WHEN w.d57 < log10(lod) THEN log10(lod / 2) ELSE w.d57 END AS d57, u
      FROM cur LEFT JOIN w ON w.ptid = cur.ptid, lim)
SELECT ptid, b AS b_liveneutmn50, d29 AS day29_liveneutmn50, d57 AS day57_liveneutmn50,
  (CASE WHEN d29 > log10(u) THEN log10(u) ELSE d29 END) - (CASE WHEN b > log10(u) THEN log10(u) ELSE b END) AS delta29overb_liveneutmn50,
  (CASE WHEN d57 > log10(u) THEN log10(u) ELSE d57 END) - (CASE WHEN b > log10(u) THEN log10(u) ELSE b END) AS delta57overb_liveneutmn50
FROM f"""
)


def quartile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Day-29 live-virus titres binned at their exact quartiles (equal values share a bin)."""
    v = lab_current(spark, root).where((F.col("assay") == LATE_ASSAY) & (F.col("visit") == "Day29"))
    v = v.select("ptid", "value")
    q = exact_percentiles(v, [], "value", [0.25, 0.5, 0.75])
    cuts = q.agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("_q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("_q2"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("_q3"),
    )
    j = v.join(F.broadcast(cuts), how="left")
    b = (
        F.when(F.col("value") <= F.col("_q1"), F.lit(1))
        .when(F.col("value") <= F.col("_q2"), F.lit(2))
        .when(F.col("value") <= F.col("_q3"), F.lit(3))
        .when(F.col("value").isNotNull(), F.lit(4))
    )
    return j.select("ptid", "value", b.alias("bin"))


QUARTILE_BINS_SQL = (
    "WITH "
    + LAB_CLASSIFIED_SQL
    + """,
v AS (SELECT ptid, value FROM labcur WHERE assay = 'liveneutmn50' AND visit = 'Day29'),
q AS (SELECT quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3 FROM v)
SELECT ptid, value, CASE WHEN value <= q1 THEN 1 WHEN value <= q2 THEN 2 WHEN value <= q3 THEN 3
                         WHEN value IS NOT NULL THEN 4 END AS bin
FROM v, q"""
)


def combine_cell_pools(spark: SparkSession, root: str) -> DataFrame:
    """Sum the two peptide pools of each cellular readout on the linear scale; combine their calls."""
    cur = lab_current(spark, root).where(F.col("assay").rlike("_s[12]$"))
    lim = F.broadcast(read_table(spark, root, "assay_limits").where(F.col("panel") == "cellular").select("assay"))
    cur = cur.join(lim, "assay").withColumns(
        {"_stem": F.regexp_replace("assay", "_s[12]$", ""), "_pool": F.substring(F.col("assay"), -1, 1)}
    )
    g = cur.groupBy("ptid", "visit", "_stem").agg(
        F.count_if(F.col("_pool") == "1").alias("_n1"),
        F.count_if(F.col("_pool") == "2").alias("_n2"),
        F.max(F.when(F.col("_pool") == "1", F.col("value"))).alias("_a"),
        F.max(F.when(F.col("_pool") == "2", F.col("value"))).alias("_b"),
        F.max(F.when(F.col("_pool") == "1", F.col("resp_call"))).alias("_ra"),
        F.max(F.when(F.col("_pool") == "2", F.col("resp_call"))).alias("_rb"),
    ).where((F.col("_n1") > 0) & (F.col("_n2") > 0))
    return g.select(
        "ptid", "visit", F.col("_stem").alias("assay"),
        sum_on_linear_scale("_a", "_b").alias("combined"),
        strict_greatest("_ra", "_rb").alias("resp"),
    )


COMBINE_CELL_POOLS_SQL = (
    "WITH "
    + LAB_CLASSIFIED_SQL
    + """,
c AS (SELECT labcur.*, regexp_replace(labcur.assay, '_s[12]$', '') AS stem, right(labcur.assay, 1) AS pool
      FROM labcur JOIN assay_limits a ON a.assay = labcur.assay
      WHERE a.panel = 'cellular' AND regexp_matches(labcur.assay, '_s[12]$')),
g AS (SELECT ptid, visit, stem, count(*) FILTER (WHERE pool = '1') AS n1, count(*) FILTER (WHERE pool = '2') AS n2,
        max(CASE WHEN pool = '1' THEN value END) AS a, max(CASE WHEN pool = '2' THEN value END) AS b,
        max(CASE WHEN pool = '1' THEN resp_call END) AS ra, max(CASE WHEN pool = '2' THEN resp_call END) AS rb
      FROM c GROUP BY ALL)
SELECT ptid, visit, stem AS assay, log10(pow(10, a) + pow(10, b)) AS combined,
  CASE WHEN ra IS NULL OR rb IS NULL THEN NULL ELSE greatest(ra, rb) END AS resp
FROM g WHERE n1 > 0 AND n2 > 0"""
)


def weighted_response_rate(spark: SparkSession, root: str, min_rate: float = 0.1) -> DataFrame:
    """Weighted cellular response rate per assay and visit over the day-29 design; rates >= 0.1 kept."""
    d = design_day29(spark, root)
    n_ph1 = d.agg(F.count_if(F.col("ph1"))).scalar()
    lim = F.broadcast(read_table(spark, root, "assay_limits").where(F.col("panel") == "cellular").select("assay"))
    calls = lab_current(spark, root).join(lim, "assay").where(F.col("resp_call").isNotNull())
    j = calls.join(d.select("ptid", "ph2", "wt"), "ptid")
    r = j.groupBy("assay", "visit").agg(F.sum(F.when(F.col("ph2"), F.col("resp_call") * F.col("wt"))).alias("_s"))
    r = r.select("assay", "visit", (F.coalesce(F.col("_s"), F.lit(0.0)) / n_ph1).alias("rate"))
    return r.where(F.col("rate") >= min_rate)


WEIGHTED_RESPONSE_RATE_SQL = (
    "WITH "
    + DESIGN_SQL
    + ",\n"
    + LAB_CLASSIFIED_SQL
    + """,
n AS (SELECT count(*) FILTER (WHERE ph1) AS n1 FROM design),
c AS (SELECT labcur.* FROM labcur JOIN assay_limits a ON a.assay = labcur.assay
      WHERE a.panel = 'cellular' AND resp_call IS NOT NULL),
r AS (SELECT c.assay, c.visit, coalesce(sum(CASE WHEN ph2 THEN resp_call * wt END), 0) / max(n.n1) AS rate
      FROM c JOIN design ON design.ptid = c.ptid, n GROUP BY c.assay, c.visit)
SELECT assay, visit, rate FROM r WHERE rate >= 0.1"""
)


# --------------------------------------------------------------------------------------------
# Deming fill and batch shift
# --------------------------------------------------------------------------------------------

LIVE_LIMIT = 40.0


def _day29_pairs(spark: SparkSession, root: str) -> DataFrame:
    cur = lab_current(spark, root).where(
        (F.col("visit") == "Day29") & F.col("assay").isin(ANCHOR_ASSAY, LATE_ASSAY)
    )
    return cur.groupBy("ptid").agg(
        F.max(F.when(F.col("assay") == ANCHOR_ASSAY, F.col("value"))).alias("x"),
        F.max(F.when(F.col("assay") == LATE_ASSAY, F.col("value"))).alias("y"),
    )


def impute_deming(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Fill missing day-29 live-virus titres from a Deming line on spike binding plus noise.

    All titres, measured or filled, are raised to the detection limit.
    """
    import math

    pairs = _day29_pairs(spark, root)
    fit = deming_fit(pairs.where((F.col("x") > 3) & (F.col("x") - F.col("y") < 2)), "x", "y")
    out = deming_fill(pairs, "x", "y", fit, "ptid", seed=seed, out="_y")
    lim = math.log10(LIVE_LIMIT)
    y = F.when(F.col("_y") < lim, F.lit(lim)).otherwise(F.col("_y"))
    return out.select("ptid", "a", "b", y.alias("y"), "imputed")


SHIFT_GRID = [round(0.05 * i, 2) for i in range(11)]
CONTROL_GRID = [round(-0.2 + 0.05 * i, 2) for i in range(9)]
MIN_PAIRS = 50
MIN_SCORE = 0.4


def batch_pairs(spark: SparkSession, root: str) -> DataFrame:
    """(ptid, visit) with a current live-virus value from batch 1 or 2 and a current anchor value."""
    cur = lab_current(spark, root).where(F.col("assay").isin(ANCHOR_ASSAY, LATE_ASSAY))
    g = cur.groupBy("ptid", "visit").agg(
        F.max(F.when(F.col("assay") == LATE_ASSAY, F.col("value"))).alias("value"),
        F.max(F.when(F.col("assay") == LATE_ASSAY, F.col("batch"))).alias("batch"),
        F.max(F.when(F.col("assay") == ANCHOR_ASSAY, F.col("value"))).alias("anchor"),
    )
    return g.where(F.col("value").isNotNull() & F.col("anchor").isNotNull() & F.col("batch").isin(1, 2))


def shift_scores(pairs: DataFrame, grid, group_cols=(), batch_col: str = "batch", clamp_min: bool = False) -> DataFrame:
    """Spearman score of each candidate shift: batch-1 values shifted down by c, floored, ranked.

    Returns (group..., c, score, n_pairs, n_batches). The anchor ranks do not depend on c, so they are
    computed once per group; target ranks are computed per (group, c).
    """
    g = list(group_cols)
    floor_at, floor_to = F.log10(F.lit(LIVE_LIMIT)), F.log10(F.lit(LIVE_LIMIT / 2))
    base = pairs
    if clamp_min:
        if g:
            base = base.join(F.broadcast(base.groupBy(*g).agg(F.min("value").alias("_vmin"))), g)
        else:
            base = base.withColumn("_vmin", base.agg(F.min("value")).scalar())
    anchors = average_rank(base, g, "anchor", out="_ra")
    grid_arr = F.array(*[F.lit(float(c)) for c in grid])
    ex = anchors.withColumn("c", F.explode(grid_arr))
    shifted = F.when(F.col(batch_col) == 1, F.col("value") - F.col("c")).otherwise(F.col("value"))
    if clamp_min:
        shifted = F.greatest(shifted, F.col("_vmin"))
    ex = ex.withColumn("_t", F.when(shifted < floor_at, floor_to).otherwise(shifted))
    ranked = average_rank(ex, g + ["c"], "_t", out="_rt")
    stats = ranked.groupBy(*g, "c").agg(
        correlation("_rt", "_ra").alias("score"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct(batch_col).alias("n_batches"),
    )
    return stats


def choose_shift(scores: DataFrame, group_cols=()) -> DataFrame:
    """Best shift per group (smallest c on ties); null with too few pairs, one batch or a weak score."""
    g = list(group_cols)
    best = scores.groupBy(*g).agg(
        F.max_by(F.struct(F.col("score"), (-F.col("c")).alias("_negc")), F.struct(F.coalesce("score", F.lit(-2.0)), -F.col("c"))).alias("_b"),
        F.max("n_pairs").alias("n_pairs"),
        F.max("n_batches").alias("n_batches"),
    )
    ok = (F.col("n_pairs") >= MIN_PAIRS) & (F.col("n_batches") > 1) & (F.col("_b.score") >= MIN_SCORE)
    return best.select(
        *g,
        F.when(ok, -F.col("_b._negc")).alias("shift"),
        F.col("_b.score").alias("score"),
    )


def batch_shift_correction(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the live-virus batch shift against the anchor assay and correct batch-1 values."""
    # the pairs feed both the shift search and the corrected output: materialise them once
    pairs = batch_pairs(spark, root).checkpoint()
    scores = shift_scores(pairs, SHIFT_GRID)
    best = choose_shift(scores)
    j = pairs.join(F.broadcast(best), how="left")
    floor_at, floor_to = F.log10(F.lit(LIVE_LIMIT)), F.log10(F.lit(LIVE_LIMIT / 2))
    moved = F.col("value") - F.col("shift")
    corrected = F.when((F.col("batch") == 1) & F.col("shift").isNotNull(), F.when(moved < floor_at, floor_to).otherwise(moved)).otherwise(
        F.col("value")
    )
    return j.select("ptid", "visit", "batch", "value", corrected.alias("corrected"), "shift", "score")


SUBSETS = {"q1": [1], "q2": [2], "q3": [3], "q4": [4], "q3_q4": [3, 4], "all": [1, 2, 3, 4]}


def shift_by_quartile(pairs: DataFrame) -> DataFrame:
    """Batch shift per quartile of the anchor, its upper half and all pairs: ``subset, ties, n, shift, score``.

    ``pairs`` has ``batch, value, anchor``. With ``ties`` 'drop', pairs whose value lies at the limit take no
    part, before and after shifting. A subset with too few pairs, one batch or a single value scores 0.
    """
    limit, floored = F.log10(F.lit(LIVE_LIMIT)), F.log10(F.lit(LIVE_LIMIT / 2))
    cuts = exact_percentiles(pairs, [], "anchor", [0.25, 0.5, 0.75]).agg(F.array_sort(F.collect_list("value")).alias("cuts"))
    quartile = F.size(F.filter("cuts", lambda c: c < F.col("anchor"))) + 1
    spark = pairs.sparkSession
    subsets = F.broadcast(spark.createDataFrame([(s, q) for s, qs in SUBSETS.items() for q in qs], "subset string, quartile int"))
    rows = pairs.join(F.broadcast(cuts)).withColumn("quartile", quartile).join(subsets, "quartile")
    rows = rows.withColumn("ties", F.explode(F.array(F.lit("keep"), F.lit("drop")))).where((F.col("ties") == "keep") | (F.col("value") > limit))
    keys = ["subset", "ties"]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    moved = rows.withColumn("c", F.explode(F.array(*map(F.lit, SHIFT_GRID))))
    shifted = F.when(F.col("batch") == 1, F.col("value") - F.col("c")).otherwise(F.col("value"))
    moved = moved.select(*keys, "c", "batch", "anchor", F.when(shifted < limit, floored).otherwise(shifted).alias("target"))
    moved = moved.where((F.col("ties") == "keep") | (F.col("target") > limit))
    ranked = average_rank(average_rank(moved, [*keys, "c"], "target", out="rank_t"), [*keys, "c"], "anchor", out="rank_a")
    enough = (F.count("*") >= MIN_PAIRS) & (F.count_distinct("batch") > 1)
    scores = ranked.groupBy(*keys, "c").agg(F.coalesce(F.when(enough, correlation("rank_t", "rank_a")), F.lit(0.0)).alias("score"))
    grid = spark.createDataFrame([(s, t, c) for s in SUBSETS for t in ("keep", "drop") for c in SHIFT_GRID], "subset string, ties string, c double")
    scores = grid.join(scores, [*keys, "c"], "left").fillna(0.0, ["score"])
    best = scores.groupBy(*keys).agg(F.max("score").alias("score"), F.collect_list(F.struct("c", F.col("score").alias("s"))).alias("all"))
    near = F.array_min(F.transform(F.filter("all", lambda x: x["s"] >= F.col("score") - 1e-9), lambda x: x["c"]))
    return best.join(counts, keys, "left").select(*keys, F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.when(F.col("score") >= MIN_SCORE, near).alias("shift"), "score")


def pooled_batch_shift(spark: SparkSession, root: str) -> DataFrame:
    """Whether the live-virus batch shift is the same for low and high antibody levels."""
    return shift_by_quartile(batch_pairs(spark, root).checkpoint())


def batch_negative_control(spark: SparkSession, root: str, replicates: int = 20, seed: int = 42) -> DataFrame:
    """Repeat the shift search with batch labels permuted among the pairs (counts per batch kept)."""
    pairs = batch_pairs(spark, root).checkpoint()
    n1 = pairs.agg(F.count_if(F.col("batch") == 1)).scalar()
    reps = pairs.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    reps = reps.withColumn("_u", keyed_uniform("permute", "replicate", "ptid", "visit", seed=seed))
    ranked = row_numbers(reps, ["replicate"], "_u", ["ptid", "visit"], out="_pos")
    permuted = ranked.withColumn("_perm_batch", F.when(F.col("_pos") <= n1, F.lit(1)).otherwise(F.lit(2)))
    scores = shift_scores(permuted, CONTROL_GRID, ["replicate"], batch_col="_perm_batch", clamp_min=True)
    best = choose_shift(scores, ["replicate"])
    return best.select(F.col("replicate").cast("int").alias("replicate"), "shift", "score")


def impute_binary_calls(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Fill missing cellular response calls by keyed Bernoulli draws from a per-assay logistic fit.

    Per cellular assay, the call is regressed on the readout (log10), arm and baseline serostatus over
    current results with a call; all assays are fitted together in batched Newton passes. A result
    without a call gets 1 when its keyed uniform draw falls below the fitted probability. Observed
    calls are kept; a result whose readout or covariates are missing stays without a call.
    """
    import numpy as np

    from trialspark.operators import glm

    cells = read_table(spark, root, "assay_limits").where(F.col("panel") == "cellular").select("assay")
    assays = sorted(r["assay"] for r in cells.collect())
    idx = F.create_map(*[x for i, a in enumerate(assays) for x in (F.lit(a), F.lit(i + 1))])
    cur = lab_current(spark, root).join(F.broadcast(cells), "assay")
    who = current(spark, root).select("ptid", "trt", "bserostatus")
    rows = cur.join(who, "ptid", "left").withColumn("_a", F.element_at(idx, F.col("assay")))
    complete = F.col("value").isNotNull() & F.col("trt").isNotNull() & F.col("bserostatus").isNotNull()
    x = F.array(F.col("value"), F.col("trt").cast("double"), F.col("bserostatus").cast("double"))
    train = (
        rows.where(complete & F.col("resp_call").isNotNull())
        .select(
            F.concat_ws("|", "ptid", "visit", "assay").alias("ptid"),
            x.alias("x"),
            F.col("resp_call").cast("double").alias("y"),
            F.transform(F.sequence(F.lit(0), F.lit(len(assays))), lambda i: F.when(i == F.col("_a"), 1).otherwise(0)).alias("mem"),
            F.lit(0).alias("fold"),
        )
        .checkpoint()
    )
    fits = [glm.FitSpec(i, i + 1, 0, [0, 1, 2]) for i in range(len(assays))]
    glm.fit_logistic(train, fits, len(assays) + 1)
    coef = spark.createDataFrame(
        [(a, [float(b) for b in f.beta]) for a, f in zip(assays, fits) if f.n_rows > 0 and np.isfinite(f.beta).all()],
        "assay string, beta array<double>",
    )
    j = rows.join(F.broadcast(coef), "assay", "left")
    b = F.col("beta")
    eta = b[0] + b[1] * F.col("value") + b[2] * F.col("trt") + b[3] * F.col("bserostatus")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    draw = (keyed_uniform("resp_call", "ptid", "visit", "assay", seed=seed) < p).cast("int")
    return j.select(
        "ptid", "visit", "assay", "value", "resp_call",
        p.alias("p_response"),
        F.coalesce(F.col("resp_call"), F.when(complete, draw)).alias("imputed_call"),
        (F.col("resp_call").isNull() & complete & F.col("beta").isNotNull()).alias("imputed"),
    )
