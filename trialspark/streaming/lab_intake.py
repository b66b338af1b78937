"""Daily counts of incoming laboratory results, kept current by a stream.

Repeated deliveries are dropped by their result id before anything is counted, however late they come, so
arrival order and batch boundaries don't change a count. The ids seen so far are the stream's state; they are
dealt over all partitions and kept on disk by RocksDB. The counts themselves have one row per day and assay:
every micro-batch writes the whole table anew, and readers take the newest one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialspark.operators.lab import below_limit, classify_readouts
from trialspark.streaming.lab_stream import read_lab_stream

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNTS = "received_on date, assay string, n_results bigint, n_rejected bigint, n_below_limit bigint, max_delay_days int"


def count_intake(classified: DataFrame) -> DataFrame:
    """Per day of receipt and assay: results, rejected ones, those below the limit, and the longest delay in whole days."""
    rejected = F.col("reason").isNotNull()
    days = F.date_part(F.lit("DAY"), F.col("received_at") - F.col("run_at"))
    once = classified.dropDuplicates(["result_id"])
    return once.groupBy(F.to_date("received_at").alias("received_on"), "assay").agg(
        F.count("*").alias("n_results"),
        F.count_if(rejected).alias("n_rejected"),
        F.count_if(~rejected & below_limit("readout")).alias("n_below_limit"),
        F.max(days).cast("int").alias("max_delay_days"),
    )


def start_intake(
    spark: SparkSession, source: str, participants: DataFrame, limits: DataFrame, out_dir: str, available_now: bool = True, max_files_per_trigger: int = 1000
) -> StreamingQuery:
    """Starts the counts in ``out_dir``, or resumes them where an earlier run stopped.

    With ``available_now`` the query works off what is there and ends; otherwise it runs until it is stopped.
    A micro-batch that is repeated after a failure overwrites its own table.
    """

    def write(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(os.path.join(out_dir, "counts", f"batch_id={batch_id}"))

    results = classify_readouts(read_lab_stream(spark, source, max_files_per_trigger), participants, limits, dedupe=False)
    writer = count_intake(results).writeStream.outputMode("complete").foreachBatch(write)
    writer = writer.option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings that it starts with
    try:
        return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"})).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_intake(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts after the latest micro-batch."""
    tables = spark.read.schema(f"{COUNTS}, batch_id bigint").parquet(os.path.join(out_dir, "counts"))
    return tables.where(F.col("batch_id") == tables.agg(F.max("batch_id")).scalar()).drop("batch_id")
