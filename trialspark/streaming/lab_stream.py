"""Structured Streaming form of the laboratory ingest.

Results arrive in receipt order, late ones included. The stream classifies each row exactly as the
batch ingest does, quarantines rejects, and keeps per (ptid, visit, assay) the latest accepted result
and the set of result ids seen. Both folds are order-free and idempotent (a max over a struct and a
set union), so redelivered rows, arrival order and micro-batch boundaries cannot change the answer,
and no late row is dropped: there is no watermark on the fold.

State and progress live in the checkpoint folder, so a stopped query restarts where it left off.
Each micro-batch writes its updated keys to ``updates/batch_id=<n>`` (overwritten if the batch is
replayed after a failure) and its rejects to ``quarantine/batch_id=<n>``; readers take, per key, the
row of the highest batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.operators.lab import classify_readouts
from trialspark.sources.schemas import LAB_READOUTS

KEYS = ["ptid", "visit", "assay"]


def read_lab_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1000, file_glob: str | None = None
) -> DataFrame:
    """Stream laboratory results from one Parquet file or from all files landing in a folder.

    ``file_glob`` restricts the stream to matching file names when the folder holds other tables.
    """
    reader = spark.readStream.schema(LAB_READOUTS).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    folder, name = os.path.split(source_dir.rstrip("/"))
    return reader.parquet(f"{folder}/{{{name}}}")  # as a pattern, the path may also be a single file


def fold_current(classified: DataFrame) -> DataFrame:
    """Streaming aggregate of accepted rows: latest result and the set of result ids per key."""
    acc = classified.where(F.col("reason").isNull())
    return acc.groupBy(*KEYS).agg(
        F.max(F.struct("run_at", "result_id", "value", "batch", "resp_call")).alias("cur"),
        F.collect_set("result_id").alias("ids"),
    )


def _writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        snap = batch.select(
            *KEYS,
            F.col("cur.value").alias("value"),
            F.col("cur.batch").alias("batch"),
            F.col("cur.result_id").alias("result_id"),
            F.col("cur.run_at").alias("run_at"),
            F.col("cur.resp_call").alias("resp_call"),
            F.size("ids").cast("long").alias("n_results"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        snap.write.mode("overwrite").parquet(os.path.join(out_dir, "updates", f"batch_id={batch_id}"))

    return write


def _quarantine_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(out_dir, "quarantine", f"batch_id={batch_id}")
        batch.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(path)

    return write


def run_lab_stream(
    spark: SparkSession,
    source_dir: str,
    participants: DataFrame,
    limits: DataFrame,
    out_dir: str,
    available_now: bool = True,
    file_glob: str | None = None,
):
    """Start (or resume) the stream into ``out_dir``; returns the two streaming queries.

    With ``available_now`` the queries process everything present and stop, which is how a scheduled
    job runs it; otherwise they keep running until stopped.
    """
    stream = read_lab_stream(spark, source_dir, file_glob=file_glob)
    classified = classify_readouts(stream, participants, limits, dedupe=False)
    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    current_q = (
        fold_current(classified)
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint_current"))
        .foreachBatch(_writer(out_dir))
        .trigger(**trig)
        .start()
    )
    quarantine_q = (
        classified.writeStream.outputMode("append")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint_quarantine"))
        .foreachBatch(_quarantine_writer(out_dir))
        .trigger(**trig)
        .start()
    )
    return current_q, quarantine_q


def read_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current table: per key, the row written by the latest micro-batch."""
    upd = spark.read.parquet(os.path.join(out_dir, "updates"))
    row = F.struct("value", "batch", "result_id", "run_at", "resp_call", "n_results")
    latest = upd.groupBy(*KEYS).agg(F.max_by(row, "batch_id").alias("r"))
    return latest.select(*KEYS, "r.*")
