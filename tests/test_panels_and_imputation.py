"""Newer design and panel jobs: collapse invariants, tree weights, imputation properties, components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from trialspark.operators.panels import average_linkage, branch_sharing_weights
from trialspark.plans import design, lab, panels
from trialspark.plans.common import design_day29


def test_branch_sharing_by_hand():
    d = np.array([[0, .1, .8, .8, .9], [.1, 0, .8, .8, .9], [.8, .8, 0, .1, .9], [.8, .8, .1, 0, .9], [.9, .9, .9, .9, 0]])
    merges = average_linkage(d)
    assert merges[-1][2] == 0.45
    w = branch_sharing_weights(5, merges)
    assert np.allclose(w[:4], 0.2375 / 1.4) and np.isclose(w[4], 0.45 / 1.4)


def test_collapsed_strata_stay_pure_and_weights_add_up(spark, medium_dir):
    out = design.collapse_nested_strata(spark, medium_dir)
    d = design_day29(spark, medium_dir).select("ptid", "case_d29")
    j = out.join(d, "ptid")
    mixed = j.where("cstratum IS NOT NULL").groupBy("cstratum").agg(
        F.countDistinct("trt", "bserostatus", F.coalesce(F.col("case_d29"), F.lit(False))).alias("k")
    )
    assert mixed.where("k > 1").count() == 0
    per = out.where("ph1").groupBy("cstratum").agg(
        F.count(F.lit(1)).alias("n1"), F.count_if("ph2").alias("n2"), F.sum(F.when(F.col("ph2"), F.col("wt"))).alias("ws")
    )
    assert per.where("n2 > 0 AND abs(ws - n1) > 1e-6").count() == 0


def test_binary_calls_keep_observed_and_fill_zero_or_one(spark, small_dir):
    out = lab.impute_binary_calls(spark, small_dir)
    assert out.where("resp_call IS NOT NULL AND imputed_call <> resp_call").count() == 0
    assert out.where("imputed AND imputed_call NOT IN (0, 1)").count() == 0
    assert out.where("p_response < 0 OR p_response > 1").count() == 0


def test_later_components_explain_more(spark, medium_dir):
    out = panels.nonlinear_components(spark, medium_dir).select("trt", "component", "mse").distinct().collect()
    by = {(r.trt, r.component): r.mse for r in out}
    for trt in (0, 1):
        assert by[(trt, 2)] <= by[(trt, 1)] + 1e-9
        assert by[(trt, 1)] < 1.0
