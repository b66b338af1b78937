"""Scores of several populations side by side, and the report on the best learners."""

from __future__ import annotations

import pytest

from trialspark.plans import risk
from trialspark.plans.common import current

SCORES = "ptid string, trt int, risk_score double, standardized_risk_score double"


def test_a_participant_in_two_disjoint_populations_is_named(spark):
    one = spark.createDataFrame([("a", 0, 1.0, 0.0), ("b", 0, 2.0, 0.0)], SCORES)
    other = spark.createDataFrame([("c", 1, 3.0, 0.0)], SCORES)
    assert {r.ptid: r.population for r in risk.stack_populations({"x": one, "y": other}).collect()} == {"a": "x", "b": "x", "c": "y"}
    with pytest.raises(risk.OverlapError, match="1 participants .* b"):
        risk.stack_populations({"x": one, "y": other, "z": one.where("ptid = 'b'")})


def test_a_population_without_cases_has_null_scores(spark, small_dir):
    cur = current(spark, small_dir)
    out = risk.population_scores(spark, cur.withColumn("event_ind_primary_d29", cur.event_ind_primary_d29 * 0), "seropositive", "bserostatus = 1").toPandas()
    assert len(out) == cur.where("perprotocol = 1 and bserostatus = 1").count() > 0
    assert out.risk_score.isna().all() and out.standardized_risk_score.isna().all()
