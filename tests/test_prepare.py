"""The whole preparation job, with a simple stand-in for the risk model."""

from __future__ import annotations

from pyspark.sql import functions as F

from trialspark.plans.prepare import prepare_cohort
from trialspark.session import run_folder
from trialspark.sources.tables import read_table


def test_risk_is_scored_on_corrected_rows_and_every_participant_stays_once(spark, medium_dir):
    seen = []

    def score(rows):
        seen.append(rows)
        return rows.select("ptid", F.col("age").cast("double").alias("risk_score"), F.lit(0.0).alias("standardized_risk_score"))

    out = prepare_cohort(spark, medium_dir, run_folder(spark, "prepare_test"), score)
    excluded = read_table(spark, medium_dir, "participant_fixes").where("fix_type = 'exclude'").select("ptid")
    (corrected,) = seen
    assert corrected.join(excluded, "ptid").count() == 0
    assert out.count() == corrected.count() == out.select("ptid").distinct().count()
    joined = out.select("ptid", "risk_score").join(corrected.select("ptid", "age"), "ptid")
    assert joined.where(~F.col("risk_score").eqNullSafe(F.col("age").cast("double"))).count() == 0
    assert out.where("ph2 AND day57_bind_spike IS NULL").count() == 0
