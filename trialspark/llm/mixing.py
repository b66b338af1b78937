"""Mixing sources to target weights by a reproducible random draw.

Every source gets a budget of words. Its documents are put in a hash-random order; running sums over
ranges of that order find the place where the budget is used up. A budget beyond the source's size
repeats the whole source first and draws only the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialspark.llm.storage import stored

#: Each source's random order is cut into this many equal ranges of keys.
RANGES = 1024
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of words separated by white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to a table of ``source_size`` and ``weight``, one row per source.

    The targets add up to all sizes together and follow the weights, but none exceeds ``max_repeats``
    times its source; what a full source leaves goes to the others by weight. Sorted by size per
    weight, the sources that fill up come first, so one running sum finds the level of the rest.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "weight", "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - max_repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    ranked = sources.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= max_repeats * F.col("source_size"))
    open_level = F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(Window.partitionBy())
    return ranked.withColumn(
        "target",
        F.when(F.col("full"), F.col("source_size") * F.lit(float(max_repeats))).otherwise(open_level["level"] * F.col("weight")),
    ).drop("level", "full")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Gives the sources, in the order of their code points with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def mix_sources(
    docs: DataFrame,
    weights=cyclic_weights,
    seed: int = 0,
    max_repeats: int = MAX_REPEATS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies, taken, text_hash``.

    ``weights`` turns a table with one row per ``source`` into one that also has a ``weight``.
    Reruns give the same mix whatever the partitioning. Null and empty texts have size 0 and are
    never needed for a budget. Null is a source of its own. Rows that repeat id and text are drawn together. Without
    any words all targets are 0.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(F.col(text_col)).alias("text_hash"),
            F.xxhash64(F.lit(seed), F.col(id_col).cast("string"), F.col(text_col)).alias("key"),
        ).withColumn("range", F.pmod(F.shiftright("key", 32), F.lit(RANGES)).cast("int")),
        "document_sizes",
    )
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(weights(sources), max_repeats).select(
        "source",
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("epochs"),
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    budgets = (
        ranges.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("cut", (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
        .withColumnsRenamed({"source": "of", "range": "at"})
    )
    placed = sized.join(budgets, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "text_hash").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = placed.where(~F.col("cut")).withColumn("more", F.col("before") < F.col("rest"))
    # the middle of a document decides, so the words taken miss the budget by half a document at most
    split = (
        placed.where("cut")
        .withColumn("until", F.col("before") + F.sum("size").over(inside))
        .withColumn("more", F.col("until") - F.col("size") / 2 <= F.col("rest"))
        .drop("until")
    )
    return (
        whole.unionByName(split)
        .withColumn("copies", (F.col("epochs") + F.when(F.col("more") & (F.col("size") > 0), 1).otherwise(0)).cast("int"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "text_hash")
    )
