"""Similarity self-join of documents on their word shingles, exact at a Jaccard threshold.

1. All shingles are counted in a fixed number of hash bins, which orders them from rare to frequent.
   Two sets that reach the threshold share a shingle among the rarest ``(1 - threshold)`` of each, so
   only that prefix is shuffled. Frequent shingles stand last and seldom become keys.
2. Texts with the same set share one *node*. Nodes that meet under a key, and could reach the threshold
   by their sizes and the key's place in them, get a sorted array of 48-bit shingle hashes and a parity
   bitmap whose width follows the size of the set (its size band). Reading the texts once more for
   these takes less than storing the arrays of all texts.
3. Nodes that meet under a key are compared in tiles of compatible sizes, by bitmaps first and by
   their sorted arrays where the bitmaps leave it open (``overlap``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.llm.components import connected_components
from trialspark.llm.overlap import HASH_BITS, in_filter, meetings, node_filter, pack, parity_bitmap, similar_nodes
from trialspark.llm.storage import discard, free_name, stored
from trialspark.llm.text import mix, shingle_hashes, text_blocks, word_hashes

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
#: Shingles are counted in this many hash bins (2 ** BIN_BITS); the table has this size for any corpus.
BIN_BITS = 20
_SLICES = 16
#: Up to this many rows to remove (16 bytes each) are sent to all executors, which saves a shuffle of the texts.
MAX_BROADCAST_ROWS = 1_000_000


def _text_sets(column: pa.Array, k: int, seen: set[int]):
    """Blocks of a column of texts: first row, each row's sorted shingle hashes, its node, and whether the node is new to ``seen``."""
    for first, data, bounds in text_blocks(column):
        runs, begins = shingle_hashes(*word_hashes(data, bounds), k)
        runs >>= np.uint64(64 - HASH_BITS)
        sets = [np.unique(runs[a:b]) for a, b in zip(begins[:-1], begins[1:])]
        nodes = [int(mix(own + np.uint64(1)).sum().view(np.int64)) if len(own) else None for own in sets]
        new = []
        for node in nodes:
            new.append(node is not None and node not in seen)
            seen.add(node)
        yield first, sets, nodes, new


def shingle_ranks(texts: DataFrame, k: int = SHINGLE_WORDS) -> np.ndarray:
    """The place of each hash bin in the order from rare to frequent, counted over all texts."""
    shift, width = np.uint64(HASH_BITS - BIN_BITS), (1 << BIN_BITS) // _SLICES

    def count(batches):
        total, seen = np.zeros(1 << BIN_BITS, np.int64), set()
        for batch in batches:
            for _, sets, _, new in _text_sets(batch.column(0), k, seen):
                own = [x for x, first in zip(sets, new) if first]
                if own:
                    total += np.bincount((np.concatenate(own) >> shift).astype(np.int64), minlength=len(total))
        packed = [zlib.compress(part.tobytes(), 1) for part in total.reshape(_SLICES, width)]
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(_SLICES), pa.int32()), "counts": packed})

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
        yield pa.RecordBatch.from_pydict(
            {"slice": pa.array(list(totals), pa.int32()), "counts": pa.array([x.tobytes() for x in totals.values()], pa.binary())}
        )

    schema = "slice int, counts binary"
    rows = texts.select("text").mapInArrow(count, schema).repartition(_SLICES, "slice").mapInArrow(add, schema).collect()
    counts = np.zeros((_SLICES, width), np.int64)
    for part, data in rows:
        counts[part] = np.frombuffer(data, np.int64)
    ranks = np.empty(1 << BIN_BITS, np.uint64)
    ranks[np.argsort(counts.ravel(), kind="stable")] = np.arange(1 << BIN_BITS, dtype=np.uint64)
    return ranks


def prefix_keys(texts: DataFrame, ranks: np.ndarray, k: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """The rarest shingles of each node, as many as any partner at the threshold must meet: ``key, most, size, node``.

    If two sets share no rarer shingle than the one at place ``i`` of a set of ``n``, they share at most
    ``n - i``. So a partner that is first met there has at most ``most`` members.
    """
    shift = np.uint64(HASH_BITS - BIN_BITS)
    shared = texts.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        low, seen = (np.uint64(1) << shift) - np.uint64(1), set()
        for batch in batches:
            for _, sets, nodes, new in _text_sets(batch.column(0), k, seen):
                keys, most, kept = [], [], [i for i, first in enumerate(new) if first]
                for i in kept:
                    own = (shared.value[sets[i] >> shift] << shift) | (sets[i] & low)
                    size = len(own) - -(-percent * len(own) // 100) + 1
                    keys.append(np.sort(np.partition(own, size - 1)[:size]))
                    most.append(((100 + percent) * (len(own) - np.arange(size)) - percent * len(own)) // percent)
                if kept:
                    counts = [len(x) for x in keys]
                    columns = [
                        # the bytes that change from row to row stand together, which compresses best
                        (np.concatenate(keys) << np.uint64(64 - HASH_BITS)).view(np.int64),
                        np.concatenate(most),
                        np.repeat([len(sets[i]) for i in kept], counts),
                        np.repeat([nodes[i] for i in kept], counts),
                    ]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "most", "size", "node"])

    return texts.select("text").mapInArrow(run, "key long, most long, size long, node long")


def document_sets(texts: DataFrame, nodes: DataFrame, k: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: the columns of ``texts`` but the text (all of them long), and ``n, node, grams, bits``.

    ``node`` identifies the set; it is null for texts without words. ``grams`` and ``bits`` are given
    for (at least) the asked ``nodes``, by each task only with the first document of a node that it sees.
    """
    shared = texts.sparkSession.sparkContext.broadcast(node_filter(nodes))
    own_columns = [c for c in texts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for first, sets, own, new in _text_sets(batch.column(len(own_columns)), k, seen):
                wanted = np.array(new) & in_filter(shared.value, np.array([x or 0 for x in own], np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        *[batch.column(i)[first : first + len(sets)] for i in range(len(own_columns))],
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array(own, pa.int64()),
                        pa.array([pack(x) if w else None for x, w in zip(sets, wanted)], pa.binary()),
                        pa.array([parity_bitmap(x) if w else None for x, w in zip(sets, wanted)], pa.binary()),
                    ],
                    [*own_columns, "n", "node", "grams", "bits"],
                )

    schema = ", ".join(f"{c} long" for c in [*own_columns, "n", "node"]) + ", grams binary, bits binary"
    return texts.select(*own_columns, "text").mapInArrow(run, schema)


def _sets_and_links(texts: DataFrame, k: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The nodes of all texts, and links ``a, b`` that join the nodes of near duplicates."""
    met = stored(meetings(prefix_keys(texts, shingle_ranks(texts, k), k, percent)), "shingle_meetings")
    sets = stored(document_sets(texts, met.select("node").union(met.select("first")), k), "shingle_sets")
    links = similar_nodes(met, sets, percent)
    nodes = stored(sets.drop("grams", "bits"), "shingle_nodes")
    discard(met, sets)
    return nodes, links


def ngram_components(
    docs: DataFrame,
    k: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Groups documents that are linked by a Jaccard similarity of at least ``percent`` / 100.

    A document's set holds its distinct runs of ``k`` words, lower-cased in A-Z and separated by white
    space; a shorter text has its whole sequence as its only member. Returns one row per input row:
    ``doc_id, n_shingles, component_id``, where the component is the smallest id reachable by links.
    Null, empty and blank texts have an empty set and stay alone. Repeated rows are returned as often
    as they come. Rows with a null id get a component too if their text has one, else null.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sets, links = _sets_and_links(texts, k, percent)
    ids = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("id"))
    edges = links.join(ids.toDF("a", "x"), "a").join(ids.toDF("b", "y"), "b").select("x", "y")
    found = connected_components(edges, "x", "y").toDF("id", "component")
    classes = ids.join(found, "id", "left").select("node", F.coalesce("component", "id").alias("component"))
    return sets.select("doc_id", F.col("n").alias("n_shingles"), "node").join(classes, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def without_near_duplicates(
    docs: DataFrame,
    k: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row, with all its columns, of each group of near duplicates, and all rows without words.

    Groups are those of ``ngram_components``, but joined by texts only, so an id that several texts share
    links nothing. The row with the smallest id stays; null ids come last. Rows are told apart by id and
    text; of those equal in both, the one with the smallest other columns stays.
    """
    doc_id, text = F.col(id_col).cast("long"), F.col(text_col).cast("string")
    sets, links = _sets_and_links(docs.select(doc_id.alias("doc_id"), F.xxhash64(text).alias("digest"), text.alias("text")), k, percent)
    rows = sets.where("node is not null").select("node", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "digest").alias("row"))
    nodes = rows.groupBy("node").agg(F.min("row").alias("row"), F.count("*").alias("n"))
    nodes = nodes.join(connected_components(links), "node", "left").withColumn("part", F.coalesce("component", "node"))
    kept = nodes.groupBy("part").agg(F.min("row").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    copies = rows.join(nodes.select("node", "part").join(kept.select("part", "kept"), "part"), "node")
    copies = copies.groupBy("row").agg(F.count("*").alias("n"), F.first(F.col("row") == F.col("kept")).alias("stays")).where("n > 1 or not stays")
    copy_id, copy_digest, stays = (free_name(docs, c) for c in ("id", "digest", "stays"))
    copies = stored(copies.select(F.col("row.doc_id").alias(copy_id), F.col("row.digest").alias(copy_digest), F.col("stays").alias(stays)), "extra_copies")

    def sent(found: DataFrame) -> DataFrame:
        return F.broadcast(found) if found.count() <= MAX_BROADCAST_ROWS else found

    same = doc_id.eqNullSafe(F.col(copy_id)) & (F.xxhash64(text) == F.col(copy_digest))
    others = docs.join(sent(copies), same, "left_anti")
    repeated = copies.where(F.col(stays))
    if repeated.isEmpty():
        return others
    one = docs.join(sent(repeated), same).groupBy(copy_id, copy_digest).agg(F.min(F.struct(*docs.columns)).alias("one"))
    return others.unionByName(one.select("one.*"))
