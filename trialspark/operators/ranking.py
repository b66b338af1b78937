"""Exact ranks, running sums and quantiles without putting a whole group in one task.

Groups here are few and huge (two arms, a few markers), so ``Window.partitionBy(group)`` would
send a third of the table to one task. Instead:

1. reduce to distinct values per group (a partial/final aggregate, so heavy repeats such as values
   floored at a detection limit collapse map-side);
2. cut each group's distinct values into value-range buckets at approximate quantiles (the bounds
   only decide where work is split; results stay exact); when the largest group is small enough for
   one task, a single bucket is used and this pass is skipped;
3. total each bucket (a small table: groups x buckets), take prefix sums over buckets there;
4. run the running sum inside each (group, bucket) and add the bucket's offset.

The small tables are broadcast; their size is bounded by ``groups x n_buckets``, and the groups are
design-level keys (arm, marker, stratum), never participant ids.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_CONF = "spark.trialspark.rankBuckets"
MAX_BUCKETS = 4096
_ALL = "_all_rows"


SMALL_GROUP_CONF = "spark.trialspark.rankSmallGroupRows"
SMALL_GROUP_ROWS = 500_000


def default_buckets(df: DataFrame, group_cols=()) -> int:
    """Value-range buckets per group: the session setting, else decided from the largest group.

    Each bucket is one window partition. When the largest group (measured first, one small
    aggregate) fits comfortably in one task, a single bucket per group skips the bucketing pass;
    otherwise groups are split as widely as twice the shuffle parallelism.
    """
    spark = df.sparkSession
    conf = spark.conf.get(BUCKETS_CONF, None)
    if conf:
        return max(1, min(MAX_BUCKETS, int(conf)))
    limit = int(spark.conf.get(SMALL_GROUP_CONF, str(SMALL_GROUP_ROWS)))
    g = list(group_cols)
    sizes = df.groupBy(*g).count() if g else df.groupBy().count()
    largest = sizes.agg(F.max("count")).first()[0] or 0
    if largest <= limit:
        return 1
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(MAX_BUCKETS, 2 * parts))


def _groups(df: DataFrame, group_cols) -> tuple[DataFrame, list[str]]:
    g = list(group_cols)
    if not g:
        return df.withColumn(_ALL, F.lit(0)), [_ALL]
    return df, g


def _lower_bound(bounds: Column, value: Column, n_bounds: int) -> Column:
    """Number of sorted ``bounds`` strictly below ``value``, by binary search in the JVM."""
    steps = max(1, math.ceil(math.log2(n_bounds + 1)) + 1)
    init = F.struct(F.lit(0).alias("lo"), F.size(bounds).alias("hi"))

    def step(acc, _i):
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / F.lit(2)).cast("int")
        right = F.struct((mid + F.lit(1)).alias("lo"), hi.alias("hi"))
        left = F.struct(lo.alias("lo"), mid.alias("hi"))
        return F.when(lo < hi, F.when(F.element_at(bounds, mid + F.lit(1)) < value, right).otherwise(left)).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["lo"]


def _with_buckets(df: DataFrame, g: list[str], value_col: str, n_buckets: int | None) -> DataFrame:
    n_buckets = n_buckets or default_buckets(df, g)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    if probs:
        bounds = df.groupBy(*g).agg(F.percentile_approx(value_col, probs, 10000).alias("_bounds"))
        out = df.join(F.broadcast(bounds), g, "left")
        return out.withColumn(
            "_bucket", _lower_bound(F.col("_bounds"), F.col(value_col).cast("double"), len(probs))
        ).drop("_bounds")
    return df.withColumn("_bucket", F.lit(0))


def value_prefix_sums(
    df: DataFrame,
    group_cols,
    value_col: str,
    measures: dict[str, Column] | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Per distinct (group, value): each measure's sum at the value, below it, and in the group.

    Output columns: group columns, ``value_col``, and for each measure ``m``: ``m``, ``m_below``,
    ``m_total``. ``n`` (row count) is always included. Null values are left out.
    """
    measures = dict(measures or {})
    measures = {"n": F.lit(1), **measures}
    src, g = _groups(df.where(F.col(value_col).isNotNull()), group_cols)
    d = src.groupBy(*g, value_col).agg(*[F.sum(m).alias(k) for k, m in measures.items()])
    d = _with_buckets(d, g, value_col, n_buckets)
    names = list(measures)
    tot = d.groupBy(*g, "_bucket").agg(*[F.sum(k).alias(k) for k in names])
    wb = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    wg = Window.partitionBy(*g)
    offsets = tot.select(
        *g,
        "_bucket",
        *[F.coalesce(F.sum(k).over(wb), F.lit(0)).alias(f"_off_{k}") for k in names],
        *[F.sum(k).over(wg).alias(f"{k}_total") for k in names],
    )
    d = d.join(F.broadcast(offsets), g + ["_bucket"], "inner")
    wr = Window.partitionBy(*g, "_bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    d = d.select(
        *g,
        value_col,
        *names,
        *[(F.col(f"_off_{k}") + F.coalesce(F.sum(k).over(wr), F.lit(0))).alias(f"{k}_below") for k in names],
        *[f"{k}_total" for k in names],
    )
    if g == [_ALL]:
        d = d.drop(_ALL)
    return d


def average_rank(df: DataFrame, group_cols, value_col: str, out: str = "rank", n_buckets: int | None = None) -> DataFrame:
    """Rank of each row's value within its group, ties averaged; null values get a null rank."""
    g = list(group_cols)
    ranks = value_prefix_sums(df, g, value_col, n_buckets=n_buckets).select(
        *g, value_col, (F.col("n_below") + (F.col("n") + F.lit(1)) / F.lit(2.0)).alias(out)
    )
    return df.join(ranks, g + [value_col], "left")


def weighted_quantiles(
    df: DataFrame, group_cols, value_col: str, weight_col: str, probs, slack: float = 1e-9,
    n_buckets: int | None = None,
) -> DataFrame:
    """Exact weighted quantiles: the smallest value whose cumulative weight reaches ``p * total``.

    A relative slack keeps summation order from moving the answer. Returns (group, p, value).
    """
    g = list(group_cols)
    ps = value_prefix_sums(df.where(F.col(weight_col).isNotNull()), g, value_col, {"w": F.col(weight_col)}, n_buckets)
    ps = ps.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
    hit = (F.col("w_below") + F.col("w")) >= F.col("p") * F.col("w_total") * F.lit(1.0 - slack)
    return ps.where(hit).groupBy(*g, "p").agg(F.min(value_col).alias("value"))


def exact_percentiles(
    df: DataFrame, group_cols, value_col: str, probs, n_buckets: int | None = None, rows: Column | None = None
) -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics. Returns (group, p, value).

    ``rows`` says how often a row of ``df`` counts; once unless given.
    """
    g = list(group_cols)
    ps = value_prefix_sums(df, g, value_col, None if rows is None else {"n": rows}, n_buckets)
    ps = ps.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
    pos = F.col("p") * (F.col("n_total") - F.lit(1))
    lo_k, hi_k = F.floor(pos), F.ceil(pos)

    def covers(k):
        return (F.col("n_below") <= k) & (k < F.col("n_below") + F.col("n"))

    agg = ps.groupBy(*g, "p").agg(
        F.max(F.when(covers(lo_k), F.col(value_col))).alias("_lo"),
        F.max(F.when(covers(hi_k), F.col(value_col))).alias("_hi"),
        F.max(pos - F.floor(pos)).alias("_frac"),
    )
    return agg.select(*g, "p", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias("value"))


def row_numbers(
    df: DataFrame, group_cols, order_col: str, tiebreak_cols=(), out: str = "row_number",
    n_buckets: int | None = None,
) -> DataFrame:
    """A unique 1-based position of each row within its group, ordered by (order_col, tiebreaks).

    The leading order column should be near-continuous (a keyed random draw, a score); rows are
    split across tasks by value-range buckets of it.
    """
    src, g = _groups(df, group_cols)
    d = _with_buckets(src, g, order_col, n_buckets)
    tot = d.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    wb = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tot.select(*g, "_bucket", F.coalesce(F.sum("_cnt").over(wb), F.lit(0)).alias("_off"))
    d = d.join(F.broadcast(offsets), g + ["_bucket"], "inner")
    wr = Window.partitionBy(*g, "_bucket").orderBy(order_col, *tiebreak_cols)
    d = d.withColumn(out, (F.col("_off") + F.row_number().over(wr)).cast("long")).drop("_bucket", "_off")
    if g == [_ALL]:
        d = d.drop(_ALL)
    return d


def running_sum(
    df: DataFrame, group_cols, order_col: str, value: Column, tiebreak_cols=(), out: str = "running_sum",
    n_buckets: int | None = None,
) -> DataFrame:
    """Sum of ``value`` over a row's group up to and including the row, ordered by (order_col, tiebreaks).

    Rows are split across tasks by value-range buckets of ``order_col``; groups must not be null.
    """
    g = list(group_cols)
    d = _with_buckets(df.withColumn("_value", value), g, order_col, n_buckets)
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = d.groupBy(*g, "_bucket").agg(F.sum("_value").alias("_sum"))
    offsets = totals.select(*g, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*g, "_bucket").orderBy(order_col, *tiebreak_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.join(F.broadcast(offsets), [*g, "_bucket"])
    return d.withColumn(out, F.col("_off") + F.sum("_value").over(inside)).drop("_bucket", "_off", "_value")
