"""Jobs with random draws or search: exact counts, brute-force neighbours, order-free results."""

from __future__ import annotations

import duckdb
import numpy as np
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from conftest import duck
from trialspark.operators.checks import table_fingerprint
from trialspark.plans import design, publish, variants
from trialspark.plans.common import DESIGN_SQL


def test_built_subcohort_meets_each_stratum_quota(spark, medium_dir):
    got = design.sample_cases_into_subcohort(spark, medium_dir)
    sql = "WITH " + DESIGN_SQL + """,
s AS (
  SELECT tps_stratum,
    count(*) FILTER (WHERE ph2 AND NOT case_d29) AS mnc, count(*) FILTER (WHERE ph1 AND NOT case_d29) AS nc,
    count(*) FILTER (WHERE ph2 AND case_d29) AS mc
  FROM design WHERE tps_stratum IS NOT NULL GROUP BY tps_stratum
)
SELECT tps_stratum, mnc + least(mc, CAST(round_even(mc * (CAST(mnc AS DOUBLE) / nullif(nc, 0)), 0) AS BIGINT)) FROM s"""
    want = {k: v for k, v in duck(medium_dir).execute(sql).fetchall()}
    have = {r[0]: r[1] for r in got.where("in_subcohort").groupBy("tps_stratum").count().collect()}
    for k, v in want.items():
        assert have.get(k, 0) == (v or 0), k


def test_hot_deck_draws_only_from_the_nearest_donors(spark, odd_dir):
    rows = variants.lineage_hot_deck(spark, odd_dir).collect()
    nearest = {r[0]: r[1] for r in duck(odd_dir).execute(variants.HOT_DECK_NEIGHBOURS_SQL).fetchall()}
    by_case = {}
    for r in rows:
        by_case.setdefault(r.ptid, []).append(r)
    for ptid, imps in by_case.items():
        assert sorted(i.imp_id for i in imps) == list(range(1, 11))
        observed = {i.observed for i in imps}
        assert len(observed) == 1
        if not imps[0].observed:
            allowed = nearest.get(ptid)
            for i in imps:
                assert (i.lineage is None) if allowed is None else (i.lineage in allowed)
        else:
            assert len({i.lineage for i in imps}) == 1


def test_variant_endpoints_follow_the_imputed_lineages(spark, small_dir):
    imputed = variants.lineage_hot_deck(spark, small_dir).toPandas()
    ends = variants.lineage_endpoints(variants.current(spark, small_dir), spark.createDataFrame(imputed)).toPandas()
    con = duck(small_dir)
    con.register("imp", imputed)
    sql = """
WITH cur AS (SELECT * FROM participants QUALIFY row_number() OVER (PARTITION BY ptid ORDER BY data_cut DESC) = 1),
g AS (SELECT * FROM (VALUES ('d1', 150), ('d1', 180), ('d1', 360), ('d29', 129), ('d29', 159), ('d29', 339)) t(origin, horizon)),
tg AS (SELECT * FROM (VALUES ('omicron'), ('non_omicron')) t(target)),
base AS (
  SELECT c.ptid, i.imp_id, g.origin, g.horizon, tg.target,
    CASE WHEN g.origin = 'd1' THEN c.event_ind_primary_d1 ELSE c.event_ind_primary_d29 END AS ind,
    CASE WHEN g.origin = 'd1' THEN c.event_time_primary_d1 ELSE c.event_time_primary_d29 END AS t,
    CASE WHEN i.ptid IS NULL THEN 0
         WHEN (CASE WHEN g.origin = 'd1' THEN c.event_ind_primary_d1 ELSE c.event_ind_primary_d29 END) IS NULL THEN NULL
         WHEN tg.target = 'omicron' AND i.lineage IN ('Omicron', 'Omicron-BA2', 'Omicron-XBB') THEN 1
         WHEN tg.target = 'non_omicron' AND i.lineage IS NOT NULL AND i.lineage NOT IN ('Omicron', 'Omicron-BA2', 'Omicron-XBB') THEN 1
         ELSE 0 END AS ev
  FROM cur c
  LEFT JOIN imp i ON i.ptid = c.ptid
  CROSS JOIN g CROSS JOIN tg
  WHERE i.ptid IS NOT NULL OR c.event_ind_primary_d1 <> 1
)
SELECT ptid, imp_id, origin, target, horizon, CASE WHEN t > horizon THEN 0 ELSE ev END AS event,
  CASE WHEN t > horizon THEN horizon ELSE t END AS time FROM base WHERE imp_id IS NOT NULL"""
    want = con.execute(sql).fetchdf()
    cases = ends[ends.ptid.isin(set(imputed.ptid))]
    key = ["ptid", "imp_id", "origin", "target", "horizon"]
    m = cases.merge(want, on=key, suffixes=("", "_w"))
    assert len(m) == len(cases) == len(want)
    assert (m.event.fillna(-1) == m.event_w.fillna(-1)).all()
    assert (m.time.fillna(-1) == m.time_w.fillna(-1)).all()
    others = ends[~ends.ptid.isin(set(imputed.ptid))]
    assert (others.event == 0).all()
    assert set(others.imp_id) <= set(range(1, 11))


def test_fingerprint_ignores_row_and_column_order_and_sees_changes(spark, small_dir):
    merged = publish.merged_cohort(spark, small_dir)
    base = table_fingerprint(merged).first()
    shuffled = merged.select(*reversed(merged.columns)).orderBy(F.rand(7)).repartition(5)
    assert table_fingerprint(shuffled).first().fingerprint == base.fingerprint
    one = merged.orderBy("ptid").limit(1).first().ptid
    changed = merged.withColumn("bmi", F.when(F.col("ptid") == one, F.coalesce("bmi", F.lit(0.0)) + 1e-3).otherwise(F.col("bmi")))
    assert table_fingerprint(changed).first().fingerprint != base.fingerprint
    doubled = merged.unionByName(merged.where(F.col("ptid") == one))
    assert table_fingerprint(doubled).first().fingerprint != base.fingerprint
    assert table_fingerprint(merged, base.fingerprint).first().matches is True


def test_publishing_keeps_versions_and_serves_the_latest(spark, small_dir, tmp_path):
    from trialspark.sources.store import read_current_version

    store = str(tmp_path / "store")
    first = publish.publish_analysis_version(spark, small_dir, reason="first", store=store).collect()
    assert [(r.version, r.reason) for r in first] == [(1, "first")]
    n = publish.merged_cohort(spark, small_dir).select("ptid").distinct().count()
    assert first[0].n_rows == n
    log = publish.publish_analysis_version(spark, small_dir, reason="second", store=store)
    assert sorted(r.version for r in log.collect()) == [1, 2]
    assert read_current_version(spark, store).count() == n


def test_split_outputs_add_up_to_the_input(spark, small_dir, tmp_path):
    path = str(tmp_path / "split")
    counts = {r.age_group: r.n_rows for r in publish.write_split_by_age(spark, small_dir, path=path).collect()}
    assert sum(counts.values()) == publish.merged_cohort(spark, small_dir).count()
    back = spark.read.parquet(path)
    assert back.where("age_group = 'age_60_plus' AND age < 60").count() == 0


def test_agreement_matches_pairwise_counting(spark, small_dir):
    imp = variants.lineage_hot_deck(spark, small_dir).where("NOT observed").toPandas()
    out = variants.imputation_agreement(spark, small_dir).first()
    if imp.empty:
        return
    shares = []
    wide = imp.pivot(index="ptid", columns="imp_id", values="lineage").fillna("missing")
    for a in range(1, 11):
        for b in range(a + 1, 11):
            shares.append(float(np.mean(wide[a].to_numpy() == wide[b].to_numpy())))
    assert abs(out.agreement - float(np.mean(shares))) < 1e-9


def test_duckdb_is_available():
    assert duckdb.connect().execute("SELECT 1").fetchall() == [(1,)]


def test_endpoints_are_written_without_sorting_them_first(spark, small_dir, tmp_path, monkeypatch):
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, parted = spark.conf.get(name), DataFrameWriter.partitionBy
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda self, *cols: seen.append(int(spark.conf.get(name))) or parted(self, *cols))
    found = variants.variant_endpoints_hotdeck(spark, small_dir, out=str(tmp_path / "out"))
    assert seen and seen[0] >= found.select("origin", "target").distinct().count()
    assert spark.conf.get(name) == before
