"""The resumed intake stream, extracts of other studies, the Omicron follow-up and the score of the variant panel."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from conftest import duck
from trialspark.operators.lab import changed_values
from trialspark.plans import variant_studies as vs
from trialspark.plans.common import current, design_day29
from trialspark.plans.extracts import harmonize_extract
from trialspark.plans.lab_monitoring import LAB_INTAKE_SQL
from trialspark.sources.extracts import ColumnClashError, canonical_names
from trialspark.sources.tables import read_table
from trialspark.streaming.lab_intake import read_intake, start_intake


def test_a_resumed_intake_counts_every_result_once(spark, odd_dir, tmp_path):
    lab = read_table(spark, odd_dir, "lab_readouts")
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    tables = [read_table(spark, odd_dir, t) for t in ("participants", "assay_limits")]
    # the second delivery repeats a part of the first one and also brings earlier days
    for part in ("result_id % 3 > 0", "result_id % 3 < 2"):
        lab.where(part).repartition(2).write.mode("append").parquet(landing)
        start_intake(spark, landing, *tables, out, max_files_per_trigger=1).awaitTermination()
    got = read_intake(spark, out).toPandas().sort_values(["received_on", "assay"], ignore_index=True)
    want = duck(odd_dir).execute(LAB_INTAKE_SQL).df().sort_values(["received_on", "assay"], ignore_index=True)
    assert len(os.listdir(f"{out}/counts")) >= 4 and got.n_results.sum() == lab.select("result_id").distinct().count()
    assert got.drop(columns="received_on").astype(str).equals(want.drop(columns="received_on").astype(str))


def test_values_are_compared_as_known_at_each_cutoff(spark):
    day = datetime(2025, 1, 1)

    def result(ptid, number, run, received, value=1.0):
        return ptid, "B", "a", number, value, day + timedelta(run), day + timedelta(received)

    rows = [result("same", 1, 0, 1), result("new", 2, 0, 15), result("rerun", 3, 0, 1), result("rerun", 4, 2, 15), result("late old run", 5, 2, 3), result("late old run", 6, 1, 15), result("later", 7, 0, 30)]
    acc = spark.createDataFrame(rows * 2, "ptid string, visit string, assay string, result_id long, value double, run_at timestamp, received_at timestamp")

    def changes(first, second):
        cutoffs = spark.createDataFrame([(first and day + timedelta(first), second and day + timedelta(second))], "cutoff_1 timestamp, cutoff_2 timestamp")
        return {r.ptid: (r.change, r.result_id_1, r.result_id_2) for r in changed_values(acc, cutoffs).collect()}

    assert changes(10, 20) == {"new": ("added", None, 2), "rerun": ("replaced", 3, 4)}
    assert changes(20, 10) == {"new": ("removed", 2, None), "rerun": ("replaced", 4, 3)}
    assert set(changes(10, None)) == {"same", "rerun", "late old run"} and changes(None, None) == {}


def test_columns_that_would_share_a_name_are_named():
    assert canonical_names(["SUBJECTID", "EVENT.IND.PRIMARY.D1", "age"]) == ["ptid", "event_ind_primary_d1", "age"]
    with pytest.raises(ColumnClashError, match="A.B, a_b -> a_b; ptid, SUBJECTID -> ptid"):
        canonical_names(["A.B", "ptid", "a_b", "SUBJECTID"])


def test_an_extract_reads_the_same_in_any_column_order(spark, odd_dir, tmp_path):
    rows = current(spark, odd_dir)
    found = []
    for i, columns in enumerate((rows.columns, sorted(rows.columns, reverse=True))):
        names = ["SUBJECTID" if c == "ptid" else c.upper().replace("_", ".") for c in columns]
        rows.select(columns).toDF(*names).write.csv(f"{tmp_path}/{i}", header=True, nullValue="NA")
        found.append(harmonize_extract(spark, f"{tmp_path}/{i}").toPandas().sort_values("ptid", ignore_index=True))
    assert len(found[0]) > 0 and found[0].equals(found[1])
    (tmp_path / "clash.csv").write_text("SUBJECTID,AGE,AGE\nx,1,2\n")
    with pytest.raises(ColumnClashError, match="AGE, AGE -> age"):
        harmonize_extract(spark, f"{tmp_path}/clash.csv")


def test_omicron_cases_are_weighted_apart_in_each_imputation(spark, odd_dir):
    members = design_day29(spark, odd_dir).where("trt = 1 and bserostatus = 0")
    people = members.toPandas().set_index("ptid")
    cases = people.index[people.event_ind_primary_d1 == 1]
    lineages = [(p, i, ["Omicron", "Delta", None, "Omicron-XBB"][(i + n) % 4]) for n, p in enumerate(cases) for i in range(1, 11)]
    out = vs.followup_weights(members, spark.createDataFrame(lineages, "ptid string, imp_id int, lineage string")).toPandas()
    assert len(out) == 10 * len(people)
    omicron = {(p, i) for p, i, lineage in lineages if (lineage or "").startswith("Omicron")}
    k = people._k.iloc[0]
    for r in out.itertuples():
        p = people.loc[r.ptid]
        assert r.is_case == ((r.ptid, r.imp_id) in omicron)
        stratum = k + 1 if r.is_case else p.demo_stratum
        assert r.wstratum == stratum or (pd.isna(r.wstratum) and pd.isna(stratum))
        ph1 = p.perprotocol == 1 and p.earlyinfection_d57 == 0 and p.event_time_primary_d57 >= 108 and pd.notna(stratum) and (r.is_case or p.event_ind_primary_d1 == 0)
        assert r.ph1 == ph1
        assert r.ph2 == (ph1 and pd.notna(p.day57_bind_spike) and (pd.notna(p.day57_pseudoneutid50) or pd.notna(p.day57_pseudoneutid80)))
    counts = out[out.ph1].groupby(["imp_id", "wstratum"]).agg(n1=("ph1", "sum"), n2=("ph2", "sum"), low=("wt", "min"), high=("wt", "max"))
    seen = counts[counts.n2 > 0]
    assert np.allclose(seen.n1 / seen.n2, seen.low) and np.allclose(seen.low, seen.high) and counts[counts.n2 == 0].high.isna().all()
    assert out[~out.ph1].wt.isna().all()


def test_panel_scores_equal_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(2, 1, (10, 60, 1)) * [1, 0.5, 2] + rng.normal(0, 0.3, (10, 60, 3))
    weights = rng.uniform(1, 5, 60)
    rows = [(f"p{m:02}", "abc"[a], i + 1, float(x[i, m, a])) for i in range(10) for m in range(60) for a in range(3)]
    rows += [(f"p{m:02}", "gaps", i + 1, None if m == 7 else 1.0) for i in range(10) for m in range(60)]
    values = spark.createDataFrame(rows, "ptid string, assay string, imp_id int, value double")
    scores, loadings, cuts = vs.panel_composite(values, spark.createDataFrame([(f"p{m:02}", float(w)) for m, w in enumerate(weights)], "ptid string, wt double"))
    direction = np.linalg.eigh(np.cov(x[0].T, aweights=weights))[1][:, -1]
    direction *= np.sign(direction.sum())
    assert np.allclose([r.loading for r in loadings.orderBy("assay").collect()], direction)
    out = scores.toPandas().pivot(index="imp_id", columns="ptid")
    assert np.allclose(out.score.to_numpy(), x @ direction)
    low, high = cuts.first()
    assert (out.level.to_numpy() == (x @ direction > low + 1e-12).astype(int) + (x @ direction > high + 1e-12)).all()
    order = np.argsort(x[0] @ direction)
    share = weights[order].cumsum() / weights.sum()
    assert np.isclose(low, (x[0] @ direction)[order][np.searchsorted(share, 1 / 3)])


@pytest.mark.parametrize("rows", [[("p", "a", 1, 2.0)], [("p", "a", 1, 2.0), ("q", "a", 1, 2.0)], [("p", "a", 1, None), ("q", "a", 1, 2.0)], []])
def test_no_score_where_nothing_varies(spark, rows):
    values = spark.createDataFrame(rows, "ptid string, assay string, imp_id int, value double")
    scores, loadings, _ = vs.panel_composite(values, spark.createDataFrame([("p", 1.0), ("q", 2.0)], "ptid string, wt double"))
    assert [(r.score, r.level) for r in scores.collect()] == [(None, None)] * len(rows) and loadings.count() == 0
