"""Pooled strata, thinned cases, aligned joins, batch shift by quartile, and reports on risk features and scores."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trialspark.operators import design as ds
from trialspark.operators import risk as rk
from trialspark.operators.checks import AlignmentError, attach_aligned
from trialspark.operators.naive_bayes import class_moments, log_odds
from trialspark.operators.stats import pearson_matrix
from trialspark.plans import design, lab, variants
from trialspark.plans.common import current

STRATA = "ptid string, trt int, bserostatus int, ph1 boolean, ph2 boolean, wstratum int"


def _stratum(name, trt, sero, stratum, n1, n2):
    return [(f"{name}{i}", trt, sero, True, i < n2, stratum) for i in range(n1)]


def test_pooled_strata_share_a_weight_and_mixed_arms_are_refused(spark):
    rows = _stratum("a", 0, 1, 7, 10, 0) + _stratum("b", 0, 1, 5, 6, 4) + _stratum("c", 1, 0, 9, 4, 1) + _stratum("d", 1, 0, 8, 4, 3) + [("x", 0, 1, False, False, 7), ("y", 1, 0, False, False, None)]
    df = spark.createDataFrame(rows, STRATA)
    out = ds.pool_strata(df, [(F.col("wstratum") == 9, F.lit(8))], [(F.col("trt") == 0) & (F.col("bserostatus") == 1)]).toPandas().set_index("ptid")
    assert set(out.loc[["a0", "b0"], "wstratum"]) == {5} and out.at["a0", "wt"] == 4 and out.at["a0", "old_wstratum"] == 7
    assert out.at["c0", "wstratum"] == 8 and out.at["c0", "wt"] == 2
    assert out.at["x", "wstratum"] == 7 and math.isnan(out.at["x", "wt"]) and math.isnan(out.at["y", "wstratum"])
    with pytest.raises(ds.MixedStratumError, match=r"\[5\]"):
        ds.pool_strata(df, [(F.col("wstratum") == 9, F.lit(5))], [])


def test_pooled_weights_add_up_on_the_cohort(spark, medium_dir):
    out = design.pool_strata(spark, medium_dir)
    d = design.cohort_design_day29(spark, medium_dir).select("ptid", "ph1", "ph2")
    per = out.join(d, "ptid").groupBy("wstratum").agg(F.count_if("ph1").alias("n1"), F.count_if("ph2").alias("n2"), F.sum(F.when(F.col("ph2"), F.col("wt"))).alias("w"))
    assert per.where("n2 > 0 and abs(w - n1) > 1e-6").count() == 0 and out.where("wstratum <> old_wstratum").count() > 0


def test_cases_are_thinned_to_the_rate_of_controls(spark):
    def group(trt, controls, measured, cases, measured_cases, period="proximal"):
        return [(f"{trt}c{i}", trt, True, i < measured, "control") for i in range(controls)] + [
            (f"{trt}{period}{i}", trt, True, i < measured_cases, period) for i in range(cases)
        ]

    rows = group(0, 100, 8, 30, 25) + group(1, 4, 2, 5, 5) + group(2, 0, 0, 3, 2) + group(3, 10, 10, 4, 1) + [("out", 0, False, False, "control")]
    df = spark.createDataFrame(rows, "ptid string, trt int, ph1 boolean, ph2 boolean, kind string")
    out = ds.thin_cases(df, ("trt",), F.col("kind")).toPandas()
    kept = out[out.period == "proximal"].groupby("trt").kept.sum().to_dict()
    # 30 x 0.08 = 2.4; 5 x 0.5 = 2.5, half to even; no controls: all measured; fewer measured than the quota: all
    assert kept == {0: 2, 1: 2, 2: 2, 3: 1}
    controls = out[out.period == "control"]
    assert (controls.kept == controls.ph2).all() and not out[~out.ph2].kept.any() and "out" not in set(out.ptid)


def test_an_empty_case_stratum_stops_the_pairing(spark, small_dir):
    d = ds.case_cohort_design(current(spark, small_dir))
    case = d.where("case_d29").select("wstratum").first()[0]
    broken = d.withColumn("ph2", F.when(F.col("wstratum") == case, False).otherwise(F.col("ph1")))
    with pytest.raises(ds.SparsePairError, match=str(case)):
        ds.collapse_paired_strata(broken)


def test_changes_between_cuts_swap_with_the_cuts(spark, small_dir, tmp_path):
    out = design.design_changes_between_cuts(spark, small_dir).toPandas().set_index("ptid").sort_index()
    parts = pd.read_parquet(f"{small_dir}/participants.parquet")
    assert set(out.index) == set(parts.ptid)
    for number in (1, 2):
        assert set(out.index[out[f"status_{number}"] != "absent"]) == set(parts.ptid[parts.data_cut == number])
    swapped = spark.read.parquet(f"{small_dir}/participants.parquet").withColumn("data_cut", 3 - F.col("data_cut"))
    swapped.write.parquet(f"{tmp_path}/participants.parquet")
    back = design.design_changes_between_cuts(spark, str(tmp_path)).toPandas().set_index("ptid").sort_index()
    assert back.status_1.equals(out.status_2) and back.status_2.equals(out.status_1) and back.changed.equals(out.changed)
    assert np.allclose(back.wt_1, out.wt_2, equal_nan=True)


@pytest.mark.parametrize(
    ("keys", "fault"), [(["a", "b"], None), (["a"], "1 missing k, such as 'b'"), (["a", "b", "B"], "1 extra"), (["a", "b", "b"], "1 repeated"), (["a", "b", None], "1 null")]
)
def test_aligned_tables_join_and_others_are_refused(spark, keys, fault):
    left = spark.createDataFrame([("a", 1), ("b", 2)], "k string, x int")
    right = spark.createDataFrame([(k, 3) for k in keys], "k string, y int")
    if fault is None:
        assert sorted(map(tuple, attach_aligned(left, right, "k").collect())) == [("a", 1, 3), ("b", 2, 3)]
    else:
        with pytest.raises(AlignmentError, match=fault):
            attach_aligned(left, right, "k")


def test_cases_get_the_lineages_of_one_hot_deck_run(spark, small_dir):
    out = variants.attach_aligned(spark, small_dir).toPandas().set_index("ptid")
    deck = variants.lineage_hot_deck(spark, small_dir).toPandas()
    assert len(out) == deck.ptid.nunique() > 0
    for r in deck.itertuples():
        assert out.at[r.ptid, f"hotdeck_{r.imp_id}"] == r.lineage or r.lineage is None


def test_batch_shift_by_quartile_equals_pandas(spark):
    rng = np.random.default_rng(6)
    anchor = np.round(rng.normal(2.5, 0.8, 900), 2)
    batch = rng.integers(1, 3, 900)
    value = np.maximum(anchor + rng.normal(0, 0.3, 900) + 0.25 * (batch == 1), math.log10(20))
    df = pd.DataFrame({"batch": batch, "value": value, "anchor": anchor})
    got = {(r.subset, r.ties): r for r in lab.shift_by_quartile(spark.createDataFrame(df)).collect()}
    assert len(got) == 12
    cuts, limit = np.quantile(anchor, [0.25, 0.5, 0.75]), math.log10(40)
    quartile = 1 + (cuts < anchor[:, None]).sum(1)
    for (subset, ties), r in got.items():
        rows = df[np.isin(quartile, lab.SUBSETS[subset]) & ((ties == "keep") | (value > limit))]
        scores = {}
        for c in lab.SHIFT_GRID:
            moved = rows.value - c * (rows.batch == 1)
            moved = moved.where(moved >= limit, math.log10(20))
            kept = (moved > limit) | (ties == "keep")
            scores[c] = moved[kept].rank().corr(rows.anchor[kept].rank()) if kept.sum() >= 50 else 0.0
        best = max(scores.values())
        assert r.n == len(rows) and math.isclose(r.score, best, rel_tol=1e-9)
        assert r.shift == (min(c for c, s in scores.items() if s >= best - 1e-9) if best >= 0.4 else None)


def test_a_constant_anchor_gives_no_shift(spark):
    pairs = spark.createDataFrame([(1 + i % 2, 2.0 + i / 100, 3.0) for i in range(200)], "batch int, value double, anchor double")
    assert {(r.shift, r.score) for r in lab.shift_by_quartile(pairs).collect()} == {(None, 0.0)}
    best = lab.choose_shift(lab.shift_scores(pairs, lab.SHIFT_GRID)).first()
    assert best.shift is None and best.score is None


def test_a_constant_marker_has_no_correlation(spark):
    df = spark.createDataFrame([(0, 1.0, float(i), 2.0 * i) for i in range(5)], "g int, same double, x double, y double")
    got = {(r.marker_a, r.marker_b): r.r for r in pearson_matrix(df, ["same", "x", "y"], ["g"]).collect()}
    assert got["same", "x"] is None and math.isclose(got["x", "y"], 1.0)


def test_only_rare_yes_or_no_features_are_dropped(spark):
    rows = [(f, float(x), int(i < 10)) for i in range(40) for f, x in (("stage", 1 + (i == 0)), ("rare", i == 0), ("often", i % 2), ("never", 0), ("age", i))]
    rows += [("gaps", None if i < 3 else 0.5 * i, 0) for i in range(40)]
    drops = {r.feature: r.reason for r in rk.feature_drops(spark.createDataFrame(rows, "feature string, x double, y int")).collect()}
    assert drops == {"rare": "sparse_binary", "never": "sparse_binary", "gaps": "high_missing"}


def test_naive_bayes_by_hand_and_by_fold(spark):
    hand = [(1, "f", 1, 0.0), (2, "f", 1, 2.0), (1, "f", 0, -2.0), (2, "f", 0, 0.0)]
    moments = class_moments(spark.createDataFrame(hand, "fold int, feature string, y int, value double"), 2)
    rows = spark.createDataFrame([("a", 0, "f", 1.0), ("b", 1, "f", 1.0)], "ptid string, split int, feature string, value double")
    got = {r.ptid: r.log_odds for r in log_odds(rows, moments).collect()}
    assert math.isclose(got["a"], 1.0)
    # one training row of either kind is left: both sds count as 0.001
    assert math.isclose(got["b"], (1.0 - 1.0) / 2e-6, abs_tol=1e-6)
    lacking = class_moments(spark.createDataFrame(hand[:2], "fold int, feature string, y int, value double"), 2)
    assert [r.log_odds for r in log_odds(rows, lacking).collect()] == [None, None]
