"""Takes in the participant extract of another study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialspark.session import run_folder
from trialspark.sources.extracts import read_extract

SENIOR_AGE = 65
ENDPOINT = "known_lineage_omicron"


def with_endpoint(rows: DataFrame, endpoint: str = ENDPOINT, origins: tuple[str, ...] = ("d1", "d29")) -> DataFrame:
    """Makes ``endpoint`` the primary one of each origin, nulls included."""
    return rows.withColumns({f"event_{kind}_primary_{o}": F.col(f"event_{kind}_{endpoint}_{o}") for kind in ("ind", "time") for o in origins})


def region_strata(rows: DataFrame) -> DataFrame:
    """Adds ``region_level``, the place of the region among those that occur, and ``demo_stratum``, which splits it by age."""
    regions = rows.select("region").distinct()
    levels = regions.select("region", F.row_number().over(Window.orderBy("region")).alias("region_level"))
    senior = (F.col("age") >= SENIOR_AGE).cast("int")
    return rows.join(F.broadcast(levels), "region").withColumn("demo_stratum", 2 * F.col("region_level") - senior)


def harmonize_extract(spark: SparkSession, path: str) -> DataFrame:
    """Endpoints and strata of another study's participants with known serostatus.

    The whole extract is written under canonical names first; every later step starts from that copy.
    """
    copy = run_folder(spark, "harmonized_extract")
    read_extract(spark, path).write.parquet(copy)
    rows = region_strata(with_endpoint(spark.read.parquet(copy).where("bserostatus is not null")))
    return rows.select(
        "ptid", "event_ind_primary_d1", "event_time_primary_d1", "event_ind_primary_d29", "event_time_primary_d29", "region_level", "demo_stratum"
    )
