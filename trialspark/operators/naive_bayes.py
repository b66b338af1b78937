"""Naive Bayes for every training split at once, from one aggregate of counts, sums and squares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands in for a standard deviation that is zero or undefined.
LEAST_SD = 0.001


def class_moments(train: DataFrame, n_folds: int) -> DataFrame:
    """Count, mean and sd of each feature per outcome: ``split, feature, y, n, mean, sd``.

    ``train`` has ``fold, feature, y, value``. Split k leaves out fold k; split 0 takes all rows. Rows are
    read once: splits are sums over the small table of folds.
    """
    v = F.col("value")
    folds = train.groupBy("fold", "feature", "y").agg(
        F.count(v).alias("n"), F.sum(v).alias("s"), F.sum(v * v).alias("s2"), F.min(v).alias("low"), F.max(v).alias("high")
    )
    splits = folds.withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(n_folds)))).where("split <> fold")
    sums = splits.groupBy("split", "feature", "y").agg(*[F.sum(c).alias(c) for c in ("n", "s", "s2")], F.min("low").alias("low"), F.max("high").alias("high"))
    variance = F.try_divide(F.col("s2") - F.col("s") * F.col("s") / F.col("n"), F.col("n") - 1)
    sd = F.when(F.col("high") > F.col("low"), F.sqrt(F.greatest(variance, F.lit(0.0))))
    return sums.select("split", "feature", "y", "n", (F.col("s") / F.col("n")).alias("mean"), F.when(sd > 0, sd).otherwise(LEAST_SD).alias("sd"))


def log_odds(rows: DataFrame, moments: DataFrame, id_cols: tuple[str, ...] = ("ptid",)) -> DataFrame:
    """Adds up the evidence of each row's features: ``id_cols, log_odds``; ``rows`` has ``split, feature, value`` besides the ids.

    Null where the split's training rows lack an outcome.
    """
    by = moments.groupBy("split", "feature").agg(
        *[F.max(F.when(F.col("y") == y, F.struct("n", "mean", "sd"))).alias(f"c{y}") for y in (0, 1)]
    )

    def density(c: str):
        z = (F.col("value") - F.col(f"{c}.mean")) / F.col(f"{c}.sd")
        return -z * z / 2 - F.log(F.col(f"{c}.sd"))

    prior = F.log(F.try_divide(F.col("c1.n").cast("double"), F.col("c0.n")))
    known = F.col("c0").isNotNull() & F.col("c1").isNotNull()
    scored = rows.join(F.broadcast(by), ["split", "feature"])
    total = F.first(prior) + F.sum(density("c1") - density("c0"))
    return scored.groupBy(*id_cols).agg(F.when(F.bool_and(known), total).alias("log_odds"))
