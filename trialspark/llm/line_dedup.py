"""Fuzzy line deduplication by MinHash over character shingles.

Each distinct line gets one minimum per bin of its shingles' hashes. Bands of these minima are the
keys under which lines meet; lines with a Jaccard similarity of 0.75 share at least one of the bands
with a chance of about 99 %. Lines that meet are compared exactly, linked lines are joined by
distributed union-find, and each component keeps the line that comes first in the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.llm.components import connected_components
from trialspark.llm.overlap import in_filter, node_filter, packed_sets, similar_nodes
from trialspark.llm.storage import discard, free_name, stored
from trialspark.llm.text import byte_class, mix, running_hash, span_hashes, text_blocks, word_spans

#: Shingles are runs of this many bytes of the UTF-8 text, A-Z lower-cased.
SHINGLE_BYTES = 8
THRESHOLD_PERCENT = 75
BANDS, BAND_ROWS = 12, 4
#: Bits of a shingle's hash in a line's set. Two lines of 1,000 shingles then share a hash by mere chance once in a million pairs.
SHINGLE_BITS = 40
_LINE = byte_class(b"\n")
_EMPTY = np.uint64(0xFFFFFFFF)


def _line_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the lines that hold anything, without a carriage return at their end, and where rows begin among them."""
    starts, ends, _ = word_spans(data, bounds, _LINE)
    if len(ends):
        ends = ends - (data[ends - 1] == ord("\r"))
    starts, ends = starts[ends > starts], ends[ends > starts]
    return starts, ends, np.searchsorted(starts, bounds)


def _lines(data: np.ndarray, bounds: np.ndarray):
    """Hash prefix sums, starts, ends and hashes of the block's lines, and where rows begin among them."""
    starts, ends, rows = _line_spans(data, bounds)
    sums = running_hash(data)
    return sums, starts, ends, span_hashes(sums, starts, ends).view(np.int64), rows


def _first_seen(nodes: np.ndarray, seen: set[int]) -> np.ndarray:
    """Positions of the nodes that are not in ``seen``, each once; adds them."""
    values, at = np.unique(nodes, return_index=True)
    new = [i for i, value in zip(at.tolist(), values.tolist()) if value not in seen]
    seen.update(nodes[new].tolist())
    return np.array(sorted(new), np.int64)


def _line_shingles(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lines' shingles and where each line's begin; a shorter line is its own only shingle."""
    sizes = np.maximum(ends - starts - SHINGLE_BYTES + 1, 1)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(begins[-1]) + np.repeat(starts - begins[:-1], sizes)
    return span_hashes(sums, at, np.minimum(at + SHINGLE_BYTES, np.repeat(ends, sizes))), begins


def _band_keys(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One key per line and band from the minimum of each bin; empty bins take over the next filled one."""
    bins, n = BANDS * BAND_ROWS, len(begins) - 1
    slot = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    least = np.full(n * bins, _EMPTY)
    np.minimum.at(least, np.repeat(np.arange(n) * bins, np.diff(begins)) + slot.astype(np.int64), shingles & _EMPTY)
    least = least.reshape(n, bins)
    gaps = np.flatnonzero((least == _EMPTY).any(axis=1))
    some = least[gaps]
    following = np.where(some == _EMPTY, bins, np.arange(bins, dtype=np.int16))
    following = np.minimum.accumulate(following[:, ::-1], axis=1)[:, ::-1]
    following = np.where(following == bins, following[:, :1], following) % bins
    least[gaps] = np.take_along_axis(some, following.astype(np.int64), axis=1)
    factors = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((least.reshape(n, BANDS, BAND_ROWS) * factors).sum(2) + np.arange(BANDS, dtype=np.uint64))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))


def line_meetings(docs: DataFrame) -> DataFrame:
    """Lines that share a band, in the form of ``overlap.meetings``: each line with the first one under its key and the one before it.

    Any two lines under a key may be partners, whatever their sizes, so rows are sorted by the key alone.
    """

    def keys(batches):
        seen: set[int] = set()
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column(0)):
                sums, starts, ends, nodes, _ = _lines(data, bounds)
                new = _first_seen(nodes, seen)
                bands = _band_keys(*_line_shingles(sums, starts[new], ends[new]))
                yield pa.RecordBatch.from_arrays([pa.array(bands.ravel().view(np.int64)), pa.array(np.repeat(nodes[new], BANDS))], ["key", "node"])

    def meet(batches):
        last_key, first, last = None, 0, 0
        for batch in batches:
            key, node = (batch.column(i).to_numpy() for i in (0, 1))
            if not len(key):
                continue
            new = np.concatenate([[key[0] != last_key], key[1:] != key[:-1]])
            at = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            firsts, before = np.where(at < 0, first, node[at]), np.concatenate([[last], node[:-1]])
            last_key, first, last = key[-1], firsts[-1], node[-1]
            keep = ~new & (node != firsts) & (node != before)
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (key, firsts, before, node)], ["key", "first", "before", "node"])

    bands = docs.select("text").mapInArrow(keys, "key long, node long")
    met = bands.repartition("key").sortWithinPartitions("key").mapInArrow(meet, "key long, first long, before long, node long")
    one, yes = F.lit(1).cast("long"), F.lit(True)
    return met.select("key", "first", one.alias("first_size"), "before", "node", one.alias("size"), yes.alias("to_first"), yes.alias("to_before"))


def line_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sorted shingle hashes and bitmaps of (at least) the given lines: ``node, n, grams, bits``."""
    shared = docs.sparkSession.sparkContext.broadcast(node_filter(nodes))

    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column(0)):
                sums, starts, ends, lines, _ = _lines(data, bounds)
                wanted = np.flatnonzero(in_filter(shared.value, lines))
                wanted = wanted[_first_seen(lines[wanted], seen)]
                shingles, begins = _line_shingles(sums, starts[wanted], ends[wanted])
                shingles >>= np.uint64(64 - SHINGLE_BITS)
                # lines that begin within the same 65,536 shingles are sorted together
                cuts = np.unique(np.append(np.searchsorted(begins[:-1], np.arange(0, begins[-1], 1 << 16)), len(wanted)))
                for a, b in zip(cuts[:-1], cuts[1:]):
                    sets = packed_sets(shingles[begins[a] : begins[b]], begins[a : b + 1] - begins[a], SHINGLE_BITS)
                    yield pa.RecordBatch.from_arrays([pa.array(lines[wanted[a:b]]), *sets], ["node", "n", "grams", "bits"])

    return docs.select("text").mapInArrow(run, "node long, n long, grams binary, bits binary")


def line_places(docs: DataFrame) -> DataFrame:
    """Every line that is not empty: ``doc_id, text_hash, line, node``; lines are numbered from 0 in their text."""

    def run(batches):
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(1)):
                starts, ends, rows = _line_spans(data, bounds)
                counts = np.diff(rows)
                nodes = span_hashes(running_hash(data), starts, ends).view(np.int64)
                breaks = np.cumsum(data == ord("\n"))
                before = np.where(bounds[:-1] > 0, breaks[np.maximum(bounds[:-1] - 1, 0)], 0) if len(data) else bounds[:-1]
                line = (breaks[starts] if len(starts) else starts) - np.repeat(before, counts)
                of = pa.array(first + np.repeat(np.arange(len(counts)), counts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(of), batch.column(2).take(of), pa.array(line.astype(np.int32)), pa.array(nodes)],
                    ["doc_id", "text_hash", "line", "node"],
                )

    return docs.mapInArrow(run, "doc_id long, text_hash long, line int, node long")


def repeated_lines(docs: DataFrame, percent: int = THRESHOLD_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which lines of each document repeat an earlier line of the corpus: ``doc_id, n_lines, repeated, text_hash``.

    Lines end at a line feed, before which a carriage return doesn't count, and are alike if the Jaccard
    similarity of their shingles is at least ``percent`` / 100, directly or through other lines. Of each
    group the line with the smallest (id, text hash, line number) stays; ``repeated`` lists the sorted
    numbers of the others, from 0; null ids come last. Empty lines are neither counted nor repeated. One row per id and text:
    rows that repeat both are one, and different texts may share an id or have none. Null and empty texts
    have no lines. ``without_lines`` applies the result.
    """
    texts = _texts(docs, id_col, text_col)
    met = stored(line_meetings(texts), "line_meetings")
    nodes = met.select("node").union(met.select("first")).distinct()
    sets = stored(line_sets(texts, nodes), "line_sets")
    groups = stored(connected_components(similar_nodes(met, sets, percent, SHINGLE_BITS)), "line_groups")
    discard(met, sets)
    places = stored(
        line_places(texts).join(groups, "node", "left").select("doc_id", "text_hash", "line", F.coalesce("component", "node").alias("part")), "line_places"
    )
    discard(groups)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "line")
    first = places.groupBy("part").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = places.join(first, "part").where(~place.eqNullSafe(F.col("first")))
    row = ["doc_id", "text_hash"]
    repeated = repeats.groupBy(*row).agg(F.sort_array(F.collect_set("line")).alias("repeated"))
    counts = places.groupBy(*row).agg(F.count_distinct("line").alias("n_lines"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("text_hash").eqNullSafe(F.col("_hash"))
    found = counts.join(repeated.toDF("_id", "_hash", "repeated"), same, "left").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "n_lines", "repeated")
    return (
        texts.select(*row).distinct().join(found, same, "left")
        .select("doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"), "text_hash")
    )


def without_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the lines that ``repeated_lines`` lists for them."""
    names = [free_name(docs, c) for c in ("id", "hash", "lines")]
    lists = repeated.select("doc_id", "text_hash", "repeated").toDF(*names)
    same = F.col(id_col).cast("long").eqNullSafe(F.col(names[0])) & F.xxhash64(F.col(text_col).cast("string")).eqNullSafe(F.col(names[1]))
    lines = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.coalesce(F.array_contains(names[2], i), F.lit(False)))
    return docs.join(lists, same, "left").withColumn(text_col, F.array_join(lines, "\n")).select(docs.columns)
