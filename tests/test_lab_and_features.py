"""The laboratory stream over a table of several files, titre floors, and features without variation."""

from __future__ import annotations

import math
import os

from trialspark.operators.risk import feature_drops
from trialspark.plans import lab


def test_stream_reads_all_files_of_a_table(spark, small_dir, tmp_path):
    for name in ("participants", "assay_limits"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    readouts = spark.read.parquet(os.path.join(small_dir, "lab_readouts.parquet"))
    readouts.repartition(5).write.parquet(str(tmp_path / "lab_readouts.parquet"))
    want = sorted(map(str, lab.lab_readout_stream(spark, small_dir).collect()))
    assert sorted(map(str, lab.lab_readout_stream(spark, str(tmp_path)).collect())) == want
    assert want


def test_all_titres_reach_the_detection_limit(spark, medium_dir):
    rows = lab.impute_deming(spark, medium_dir).where("y is not null").collect()
    assert min(r.y for r in rows) >= math.log10(lab.LIVE_LIMIT)
    assert {r.imputed for r in rows} == {True, False}


def test_features_without_cases_at_a_level_are_dropped(spark):
    rows = [(f, "p", 0, int(i < 20), x) for i in range(40) for f, x in (("constant", 0.0), ("even", float(i % 2)), ("late", float(i >= 20)), ("wide", float(i)))]
    long = spark.createDataFrame(rows, "feature string, ptid string, trt int, y int, x double")
    assert {r.feature: r.reason for r in feature_drops(long).collect()} == {"constant": "sparse_binary", "late": "sparse_binary"}
