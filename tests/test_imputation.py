"""Imputed values: where they come from, how near they lie to hidden true values, and how copies are exported."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialspark.operators.chained import impute_chained, impute_copies
from trialspark.plans import imputation
from trialspark.plans.common import design_day29
from trialspark.sources.schemas import main_marker_columns


def test_chained_imputation_keeps_observed_values_and_draws_group_values(spark, small_dir):
    cols = main_marker_columns()
    ph2 = design_day29(spark, small_dir).where("ph2").select("ptid", "trt", "bserostatus", *cols).toPandas()
    out = imputation.impute_chained_markers(spark, small_dir).toPandas()
    for c in cols:
        got = out[out.marker == c].set_index("ptid")
        for _, r in ph2.iterrows():
            if r[c] == r[c]:
                assert got.loc[r.ptid, "value"] == r[c] and not got.loc[r.ptid, "imputed"]
            else:
                same = ph2[(ph2.trt == r.trt) & (ph2.bserostatus == r.bserostatus)][c].dropna()
                assert got.loc[r.ptid, "imputed"] and got.loc[r.ptid, "value"] in set(same)


def test_chained_imputation_finds_values_that_follow_from_other_columns(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 1000, 3000)
    rows = [
        (i, i % 2, float(v), None if i % 10 < 2 else float(2 * v), None if i % 2 else float(rng.normal()), 7.0 if i % 3 else None)
        for i, v in enumerate(x)
    ]
    df = spark.createDataFrame(rows, "ptid long, g int, x double, twice double, noise double, same double")
    out = impute_chained(df, ["x", "twice", "noise", "same"]).toPandas()
    assert sorted(out.ptid) == list(range(3000))
    for g, part in out.groupby("g"):
        assert part.twice_imputed.sum() == 300
        # a random observed value would be wrong by 667 on average
        assert (part.twice - 2 * part.x).abs().mean() < 10
        assert not part.noise_imputed.any() and part.noise.isna().all() == (g == 1)
        assert (part.same == 7).all()


def test_chained_imputation_of_an_empty_table(spark):
    df = spark.createDataFrame([], "ptid string, g int, x double, y double")
    assert impute_chained(df, ["x", "y"]).count() == 0


def test_copies_keep_the_spread_and_the_relation_of_the_markers(spark):
    """Half of one marker is missing, more often where the other one is high; its mean must not drift."""
    rng = np.random.default_rng(3)
    a = rng.normal(size=4000)
    b = 0.8 * a + 0.6 * rng.normal(size=4000)
    hidden = rng.random(4000) < 1 / (1 + np.exp(-2 * a))
    rows = [(f"p{i}", None, float(u), None if h else float(v)) for i, (u, v, h) in enumerate(zip(a, b, hidden))]
    df = spark.createDataFrame(rows, "ptid string, g string, a double, b double")
    out = impute_copies(df, ["a", "b"], copies=4).toPandas()
    assert len(out) == 4000 * 2 * 4 and not out.value.isna().any()
    wide = out.pivot(index=["ptid", "copy"], columns="marker", values="value")
    assert abs(wide.b.mean() - b.mean()) < 0.06 and abs(wide.b.std() - b.std()) < 0.06
    assert abs(np.corrcoef(wide.a, wide.b)[0, 1] - 0.8) < 0.04
    fills = out[~out.observed]
    assert fills.groupby(["ptid", "marker"]).value.nunique().mean() > 2
    assert set(fills.value) <= {float(v) for v, h in zip(b, hidden) if not h}


@pytest.fixture(scope="module")
def variant_run(spark, medium_dir):
    run = imputation._written(imputation.impute_variant_markers(spark, medium_dir), "test_variant_run")
    return run, imputation.variant_panel(spark, medium_dir)


def test_variant_panel_is_complete_ten_times_with_values_of_the_region(variant_run):
    run, (panel, assays) = variant_run
    out, values = run.toPandas(), panel.toPandas().set_index("ptid")
    assert len(out) == len(values) * len(assays) * 10 and set(out.imp_id) == set(range(1, 11))
    pools = {(g, a): set(part[a].dropna()) for g, part in values.groupby("region") for a in assays}
    for r in out.itertuples():
        own, pool = values.at[r.ptid, r.assay], pools[values.at[r.ptid, "region"], r.assay]
        assert r.observed == (own == own)
        assert r.value == own if r.observed else (r.value in pool if pool else np.isnan(r.value))


def test_exported_copies_turn_back_into_the_same_rows(variant_run):
    run, (_, assays) = variant_run
    wide = imputation.copies_to_columns(run)
    back = wide.select("ptid", "assay", F.posexplode(F.array(*[f"imp_{i}" for i in range(1, 11)])).alias("at", "value"))
    back = back.select("ptid", "assay", (F.col("at") + 1).alias("imp_id"), "value")
    same = run.select("ptid", "assay", "imp_id", "value")
    assert back.exceptAll(same).isEmpty() and same.exceptAll(back).isEmpty()
    by_participant = imputation.participant_columns(wide, assays)
    assert by_participant.count() == run.select("ptid").distinct().count() and len(by_participant.columns) == 1 + 10 * len(assays)


def test_later_pass_takes_over_what_the_first_one_filled(spark):
    """Everyone has the same five latent values; a third never came on day 57."""
    rng = np.random.default_rng(4)
    cols = main_marker_columns()
    base = rng.normal(size=(1500, 5))
    truth = np.hstack([base + 0.3 * rng.normal(size=(1500, 5)) for _ in range(3)])
    seen = truth.copy()
    seen[rng.random(truth.shape) < 0.1] = np.nan
    seen[::3, 10:] = np.nan
    seen[5] = np.nan
    rows = [(f"p{i}", i % 2, *[None if v != v else float(v) for v in r]) for i, r in enumerate(seen)]
    df = spark.createDataFrame(rows, "ptid string, g int, " + ", ".join(f"{c} double" for c in cols))
    out = imputation.fill_visits_in_sequence(df).toPandas()
    assert "p5" not in set(out.ptid) and not out.value.isna().any()
    third = out.ptid.str[1:].astype(int) % 3 == 0
    assert set(out[third & out.original.isna()].pass_no) == {2} and set(out[~third & out.original.isna()].pass_no) == {1}
    assert set(out[third].visit) == {"B", "Day29"}
    assert (out.pass_no == 0).equals(out.original.notna()) and (out.value == out.original)[out.pass_no == 0].all()
    place = {("B", "Day29", "Day57")[i // 5] + c.split("_", 1)[1]: i for i, c in enumerate(cols)}
    fills = out[out.pass_no > 0]
    error = np.mean([abs(r.value - truth[int(r.ptid[1:]), place[r.visit + r.assay]]) for r in fills.itertuples()])
    assert error < 0.6 * np.abs(truth[:, 0][:, None] - truth[:, 0]).mean()
