"""Hot-deck multiple imputation of a missing case mark from the nearest observed cases.

A case with a missing mark draws, once per imputation and with replacement, from its ``k`` nearest
donors: observed cases in the same match cell, nearest by one distance feature (a date in days),
ties to the smaller donor id. Observed marks are copied to every imputation.

Finding neighbours never pairs all recipients with all donors of a cell:

1. donors are reduced to the ``k`` smallest ids per (cell, distance value); no other donor at that
   value can ever be chosen, and Spark applies this limit map-side before the shuffle, so a hot date
   or cell sends at most ``k`` rows per map task;
2. the distinct donor values of a cell get a running index; each recipient value finds, by one sorted
   pass over the union of donor and recipient values, the index of the last donor value at or below
   it; the ``k`` nearest donors then lie within ``k`` donor values on each side (every kept value holds
   at least one donor), so only those ``2k`` indices are joined, by equality;
3. candidates are ranked by (distance, donor id) per recipient value and cut at ``k``.

Steps 2-3 work on distinct values, not rows; their size is bounded by cells x distinct dates x k.
Recipients sharing a (cell, value) share a neighbour list, which is folded into one array of at most
``k`` entries and joined back by equality. Draws are keyed by (seed, ptid, imputation), so results do
not depend on partitioning or reruns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialspark.functions.exprs import keyed_uniform


def nearest_donor_lists(
    donors: DataFrame,
    recipients: DataFrame,
    cell_cols,
    value_col: str,
    id_col: str,
    mark_col: str,
    k: int = 5,
) -> DataFrame:
    """Per (cell, recipient value): the array of up to ``k`` nearest donor marks, nearest first.

    ``donors`` has cell columns, value, id and mark; ``recipients`` cell columns and value. Distance is
    ``|recipient value - donor value|``; ties go to the smaller donor id.
    """
    cells = list(cell_cols)
    per_value = Window.partitionBy(*cells, value_col).orderBy(id_col)
    kept = (
        donors.where(F.col(value_col).isNotNull())
        .withColumn("_r", F.row_number().over(per_value))
        .where(F.col("_r") <= k)
        .drop("_r")
    )
    dvals = kept.select(*cells, value_col).distinct()
    rvals = recipients.where(F.col(value_col).isNotNull()).select(*cells, value_col).distinct()
    both = dvals.withColumn("_is_donor", F.lit(1)).unionByName(rvals.withColumn("_is_donor", F.lit(0)))
    # Donor values come before recipient values at the same value, so "at or below" includes equality.
    running = Window.partitionBy(*cells).orderBy(F.col(value_col), F.col("_is_donor").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    indexed = both.withColumn("_idx", F.sum("_is_donor").over(running))
    donor_idx = indexed.where(F.col("_is_donor") == 1).select(*cells, F.col(value_col).alias("_dval"), "_idx")
    rec_idx = indexed.where(F.col("_is_donor") == 0).select(*cells, value_col, F.col("_idx").alias("_last"))
    offsets = F.sequence(F.lit(1 - k), F.lit(k))
    probes = rec_idx.withColumn("_off", F.explode(offsets)).withColumn("_idx", F.col("_last") + F.col("_off"))
    cand = probes.join(donor_idx, cells + ["_idx"], "inner").join(
        kept.withColumnRenamed(value_col, "_dval"), cells + ["_dval"], "inner"
    )
    cand = cand.withColumn("_dist", F.abs(F.col(value_col) - F.col("_dval")))
    rank = Window.partitionBy(*cells, value_col).orderBy("_dist", id_col)
    top = cand.withColumn("_pos", F.row_number().over(rank)).where(F.col("_pos") <= k)
    return top.groupBy(*cells, value_col).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_pos", F.col(mark_col).alias("mark")))), lambda s: s["mark"]
        ).alias("_donor_marks")
    )


def hot_deck(
    cases: DataFrame,
    cell_cols,
    value_col: str,
    mark_col: str,
    id_col: str = "ptid",
    k: int = 5,
    m: int = 10,
    seed: int = 42,
    tag: str = "hot_deck",
) -> DataFrame:
    """``m`` imputations of ``mark_col`` for every case: (id, imp_id, mark, observed).

    Observed marks repeat in every imputation; a missing mark is drawn uniformly, with replacement,
    from the ``k`` nearest observed cases of the same cell; null when the cell has no donor or the
    case has no distance value.
    """
    cells = list(cell_cols)
    donors = cases.where(F.col(mark_col).isNotNull()).select(*cells, value_col, id_col, mark_col)
    recips = cases.where(F.col(mark_col).isNull())
    lists = nearest_donor_lists(donors, recips.select(*cells, value_col), cells, value_col, id_col, mark_col, k)
    imps = F.explode(F.sequence(F.lit(1), F.lit(m))).alias("imp_id")
    observed = cases.where(F.col(mark_col).isNotNull()).select(
        id_col, imps, F.col(mark_col).alias("mark"), F.lit(True).alias("observed")
    )
    r = recips.select(id_col, *cells, value_col).join(lists, cells + [value_col], "left")
    r = r.select(id_col, "_donor_marks", imps)
    n = F.size(F.col("_donor_marks"))
    pick = F.floor(keyed_uniform(tag, id_col, "imp_id", seed=seed) * n).cast("int") + F.lit(1)
    drawn = r.select(
        id_col,
        "imp_id",
        F.when(F.col("_donor_marks").isNotNull() & (n > 0), F.element_at(F.col("_donor_marks"), pick)).alias("mark"),
        F.lit(False).alias("observed"),
    )
    return observed.unionByName(drawn).withColumn("imp_id", F.col("imp_id").cast("int"))
