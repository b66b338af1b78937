"""Token counts of the documents in flat token files without an index.

A file holds fixed-width token identifiers, and an end-of-document identifier closes each document.
Blocks of a file are searched for it with one vectorised comparison each. Where a document crosses
blocks, a prefix scan over the blocks gives the place of the last separator before each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialspark.llm.storage import single_row_batches, stored

BLOCK_TOKENS = 1 << 20


def count_tokens(spark: SparkSession, path: str, separator: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: ``file, document, start, n_tokens``, numbered from 0 within its file.

    Identifiers are little-endian and unsigned, ``token_bytes`` (1, 2, 4 or 8) wide. The separator is not
    counted. Two separators in a row enclose an empty document; tokens after the last separator are a
    document of their own; an empty file has none. A file whose size is no multiple of the width
    raises an error. Spark reads a file as one row, which a task holds in memory: write many small files, none above 2 GB.
    """
    kind = np.dtype(f"<u{token_bytes}")

    def run(batches):
        for batch in batches:
            for file, content in zip(*batch.columns):
                data = content.as_buffer()
                if data.size % token_bytes:
                    raise ValueError(f"{file} ends within a token")
                tokens = np.frombuffer(data, kind)
                for block, begin in enumerate(range(0, len(tokens), block_tokens)):
                    part = tokens[begin : begin + block_tokens]
                    ends = begin + np.flatnonzero(part == separator)
                    if begin + len(part) == len(tokens) and tokens[-1] != separator:
                        ends = np.append(ends, len(tokens))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file.as_py()]), pa.array([block], pa.int32()), pa.array([ends], pa.list_(pa.int64()))], ["file", "block", "ends"]
                    )

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0")
    with single_row_batches(spark):
        blocks = stored(files.select("path", "content").mapInArrow(run, "file string, block int, ends array<long>"), "token_blocks")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.select(
        "file",
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)).alias("last"),
        "ends",
    )
    starts = F.transform(F.concat(F.array("last"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0)))), lambda x: x + 1)
    return stitched.where(F.size("ends") > 0).select(
        "file", "documents", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("at", "document")
    ).select("file", (F.col("documents") + F.col("at")).alias("document"), "document.start", (F.col("document.end") - F.col("document.start")).alias("n_tokens"))
