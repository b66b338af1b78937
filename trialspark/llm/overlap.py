"""Exact similarity links among sets that meet under shared keys, without comparing all pairs.

Sets are sorted arrays of hashes, of 48 bits unless told otherwise; equal sets share one *node*. Nodes that meet under a key are
first compared with the first node of that key and with the one before. Most groups of copies fall into one component that
way. Then components that still meet under a key are compared in tiles: packed members of compatible
sizes against each other. Every comparison first bounds the overlap from above by the differing bits
of two parity bitmaps; pairs that may reach the threshold are settled by intersecting the arrays.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialspark.llm.components import connected_components
from trialspark.llm.storage import discard, stored
from trialspark.llm.text import mix

#: Bits of a hash in a set.
HASH_BITS = 48
#: Slots of the filter that keeps most sets without a partner out of the shuffles.
FILTER_BITS = 1 << 24


def pack(hashes: np.ndarray, bits: int = HASH_BITS) -> bytes:
    """Numbers of so many bits, in whole bytes: 6 bytes each by default."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, : bits // 8].tobytes()


def unpack(data, bits: int = HASH_BITS) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8).reshape(-1, bits // 8)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, : bits // 8] = raw
    return wide.view(np.uint64).ravel()


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """One parity bit per hash slot; at least four times as many slots as members, a power of two."""
    width = max(64, 1 << int(4 * len(hashes) - 1).bit_length())
    return np.packbits(np.bincount((hashes & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1).tobytes()


def packed_sets(hashes: np.ndarray, begins: np.ndarray, hash_bits: int = HASH_BITS) -> list[pa.Array]:
    """Sizes, members as by ``pack`` and bitmaps as by ``parity_bitmap`` of many small sets, with one sort for all.

    Set i holds the ``hashes`` of ``hash_bits`` bits from ``begins[i]`` on, in any order and with repeats. There may be 65,536 sets.
    """
    n = len(begins) - 1
    owner = np.repeat(np.arange(n, dtype=np.uint64), np.diff(begins))
    members = np.unique(hashes | owner << np.uint64(hash_bits))
    owner = (members >> np.uint64(hash_bits)).astype(np.int64)
    sizes = np.bincount(owner, minlength=n)
    widths = np.maximum(64, 1 << np.frexp(np.maximum(4 * sizes - 1, 0))[1].astype(np.int64))
    starts = np.concatenate([[0], np.cumsum(widths)])
    slots = starts[owner] + (members & (widths[owner] - 1).astype(np.uint64)).astype(np.int64)
    bits = np.packbits(np.bincount(slots, minlength=starts[-1]) & 1)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return [pa.array(sizes), _binary(pack(members, hash_bits), hash_bits // 8 * ends), _binary(bits, starts // 8)]


def _binary(data, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def meetings(keys: DataFrame) -> DataFrame:
    """Groups the nodes that hold the same key, split where no partners can stand on both sides.

    ``keys`` has ``key, most, size, node``: a partner met under this key has at most ``most`` members.
    In order of size, a group ends before a node that is too large for all nodes ahead of it. Returns each
    node but the first of its group: ``key, first, first_size, before, node, size``, with a key for each
    group, and ``to_first`` and ``to_before``, which tell if the node may be a partner of these two.
    """

    def run(batches):
        last_key, reach = None, 0
        first, last = np.zeros(3, np.int64), np.zeros(3, np.int64)
        for batch in batches:
            key = batch.column(0).to_numpy()
            if not len(key):
                continue
            rows = np.stack([batch.column(i).to_numpy() for i in (3, 2, 1)])
            node, size, most = rows
            base = np.cumsum(np.concatenate([[key[0] != last_key], key[1:] != key[:-1]])).astype(np.int64) << 40
            reached = np.maximum.accumulate(np.concatenate([[reach], most + base]))
            new = reached[:-1] < size + base
            at = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            firsts = np.where(at < 0, first[:, None], rows[:, at])
            before = np.concatenate([last[:, None], rows[:, :-1]], axis=1)
            near = [(size <= other[2]) & (other[1] <= most) for other in (firsts, before)]
            last_key, reach, first, last = key[-1], reached[-1] - base[-1], firsts[:, -1], rows[:, -1]
            group = key ^ mix(firsts[0].astype(np.uint64)).view(np.int64)
            keep = ~new & (node != firsts[0]) & (node != before[0])
            columns = [group, firsts[0], firsts[1], before[0], node, size, *near]
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in columns], names)

    names = ["key", "first", "first_size", "before", "node", "size", "to_first", "to_before"]
    schema = "key long, first long, first_size long, before long, node long, size long, to_first boolean, to_before boolean"
    return keys.repartition("key").sortWithinPartitions("key", "size", "node").mapInArrow(run, schema)


#: Members of one packed side of a tile, on average.
TILE_MEMBERS = 256
#: Nodes of a key that are put into one random order, on average.
RING_MEMBERS = 4096


def _folded(bits: bytes, width: int) -> np.ndarray:
    """A parity bitmap at a smaller width."""
    words = np.frombuffer(bits, np.uint64)
    while len(words) > width:
        words = words[: len(words) // 2] ^ words[len(words) // 2 :]
    return words


#: Words of bitmaps that are compared at once.
COMPARED_WORDS = 1 << 20


def _differing_bits(one: pa.Array, two: pa.Array) -> np.ndarray:
    """In how many bits the bitmaps of each row differ, at the width of the smaller one."""
    sides = []
    for side in (one, two):
        offsets = np.frombuffer(side.buffers()[1], np.int32)[side.offset : side.offset + len(side) + 1] // 8
        data = side.buffers()[2]
        sides.append((offsets[:-1].astype(np.int64), np.diff(offsets), np.frombuffer(data, np.uint64, data.size // 8)))
    differ = np.zeros(len(one), np.int64)
    widths, which = np.unique(np.stack([sides[0][1], sides[1][1]]), axis=1, return_inverse=True)
    for i, pair in enumerate(widths.T.tolist()):
        rows = np.flatnonzero(which.ravel() == i)
        step = max(1, COMPARED_WORDS // max(pair))
        for part in (rows[at : at + step] for at in range(0, len(rows), step)):
            maps = []
            for (starts, _, words), width in zip(sides, pair):
                found = words[starts[part, None] + np.arange(width)]
                while found.shape[1] > min(pair):
                    half = found.shape[1] // 2
                    found = found[:, :half] ^ found[:, half:]
                maps.append(found)
            differ[part] = np.bitwise_count(maps[0] ^ maps[1]).sum(1, dtype=np.int64)
    return differ


def _may_link(one, two, differ, percent: int) -> np.ndarray:
    """If sets of these sizes, whose bitmaps differ in so many bits, can reach the threshold."""
    total = one + two
    return ((100 + percent) * (total - differ) >= 2 * percent * total) & (100 * np.minimum(one, two) >= percent * np.maximum(one, two))


def _pair_candidates(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose bitmaps allow the threshold; ``pairs`` also has both sizes and bitmaps."""

    def run(batches):
        for batch in batches:
            if len(batch):
                sizes = (batch.column(i).to_numpy() for i in (2, 4))
                may = _may_link(*sizes, _differing_bits(batch.column(3), batch.column(5)), percent)
                yield batch.filter(pa.array(may)).select(["a", "b"])

    return pairs.select("a", "b", "a_size", "a_bits", "b_size", "b_bits").mapInArrow(run, "a long, b long")


def _tile_candidates(tiles: DataFrame, percent: int) -> DataFrame:
    """Pairs of a tile's sides that lie in different parts and whose bitmaps allow the threshold: ``a, b``."""

    def run(batches):
        for batch in batches:
            left, right = [], []
            for one, two in zip(batch.column(0), batch.column(1)):
                sides = [one.values, two.values]
                bits = [side.field("bits").to_pylist() for side in sides]
                width = min(len(x) for side in bits for x in side) // 8
                maps = [np.stack([_folded(x, width) for x in side]) for side in bits]
                node, part, size = ([side.field(f).to_numpy() for side in sides] for f in ("node", "part", "size"))
                for i in range(len(maps[0])):
                    differ = np.bitwise_count(maps[0][i] ^ maps[1]).sum(1, dtype=np.int64)
                    may = _may_link(size[0][i], size[1], differ, percent)
                    found = node[1][may & (part[1] != part[0][i])]
                    left.append(np.full(len(found), node[0][i]))
                    right.append(found)
            if left:
                a, b = np.concatenate(left), np.concatenate(right)
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return tiles.mapInArrow(run, "a long, b long").distinct()


def node_filter(nodes: DataFrame) -> np.ndarray:
    """A bit per hash slot that any of the nodes falls into, eight to a byte; it has the same size for any number of nodes."""

    def mark(batches):
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            bits[batch.column(0).to_numpy() & (FILTER_BITS - 1)] = True
        yield pa.RecordBatch.from_pydict({"bits": [zlib.compress(np.packbits(bits).tobytes(), 1)]})

    def unite(batches):
        bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for batch in batches:
            for part in batch.column(0).to_pylist():
                bits |= np.frombuffer(zlib.decompress(part), np.uint8)
        yield pa.RecordBatch.from_pydict({"bits": [bits.tobytes()]})

    data = nodes.mapInArrow(mark, "bits binary").repartition(1).mapInArrow(unite, "bits binary").first()[0]
    return np.frombuffer(data, np.uint8)


def in_filter(bits: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    slot = nodes & (FILTER_BITS - 1)
    return (bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int, hash_bits: int) -> DataFrame:
    """The pairs whose sets reach the threshold, by intersecting their sorted arrays."""

    def run(batches):
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2), batch.column(3)):
                x, y = unpack(one.as_buffer(), hash_bits), unpack(two.as_buffer(), hash_bits)
                at = np.searchsorted(y, x)
                both = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    shared = sets.sparkSession.sparkContext.broadcast(node_filter(ends))

    def held(batches):
        for batch in batches:
            yield batch.filter(pa.array(in_filter(shared.value, batch.column(0).to_numpy())))

    known = sets.where("grams is not null").select("node", "grams").mapInArrow(held, "node long, grams binary")
    grams = known.join(ends, "node", "left_semi").dropDuplicates(["node"])
    return (
        pairs.join(grams.toDF("a", "x"), "a").join(grams.toDF("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")
    )


def _mixed_members(met: DataFrame, parts: DataFrame) -> DataFrame:
    """The nodes under each key that still joins several parts: ``key, node, size, part, n``, with ``n`` nodes under the key.

    Keys with two nodes are settled, and of several keys with the same nodes one is enough. A key is also spared if all its nodes have the same
    other key as their most crowded one, for they meet there: the shingles of a passage that many texts
    share come down to a few keys that way.
    """
    members = stored(
        met.select("key", F.col("first").alias("node"), F.col("first_size").alias("size")).union(met.select("key", "node", "size")).distinct()
        .join(parts, "node", "left").withColumn("part", F.coalesce("part", "node")),
        "key_members",
    )
    mixed = (
        members.groupBy("key")
        .agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("n"), F.expr("bit_xor(xxhash64(node))").alias("who"))
        .where("low < high and n > 2")
        .groupBy("n", "who")
        .agg(F.min("key").alias("key"))
    )
    most = members.join(mixed, "key").withColumn("most", F.max(F.struct("n", "key")).over(Window.partitionBy("node")))
    needed = most.groupBy("key").agg(F.min("most").alias("low"), F.max("most").alias("high"), F.first("n").alias("n"))
    needed = needed.where("low < high or low.key = key").select("key", "n")
    kept = stored(members.join(needed, "key"), "mixed_members")
    discard(members)
    return kept


def _chance_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs each node with the one before it in a random order of its key, if they lie in different parts: ``a, b``.

    The order differs from key to key, so a node that shares many keys with a large group of copies gets
    many partners in it, and hardly any node of such a group stays apart.
    """
    order = Window.partitionBy("key", F.expr(f"pmod(xxhash64(node), ceil(n / {RING_MEMBERS}))")).orderBy(F.xxhash64("node", "key"))
    pairs = members.select("node", "size", "part", F.lag(F.struct("node", "size", "part")).over(order).alias("other"))
    fits = 100 * F.least("size", "other.size") >= percent * F.greatest("size", "other.size")
    return pairs.where((F.col("part") != F.col("other.part")) & fits).select(
        F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")
    )


def _tiles(members: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Packs the nodes under each key and pairs packs of compatible sizes.

    Packs hold nodes of one size band; a band spans the size ratio of the threshold, so linked nodes
    stand in the same band or in neighbouring ones. Large bands are spread over several packs. Sizes come
    from ``marks``, as keys may hold for any size.
    """
    members = members.drop("size").join(marks.select("node", "size"), "node").withColumn("band", F.floor(F.log("size") / F.log(F.lit(100.0 / percent)) + 1e-9))
    packs = members.groupBy("key", "band").agg(F.ceil(F.count("*") / TILE_MEMBERS).alias("packs"))
    packed = (
        members.join(packs, ["key", "band"]).join(marks.select("node", "bits"), "node")
        .groupBy("key", "band", F.expr("pmod(xxhash64(node), packs)").alias("pack"))
        .agg(F.collect_list(F.struct("node", "part", "size", "bits")).alias("members"))
    )
    left = packed.withColumn("near", F.explode(F.array(F.col("band"), F.col("band") + 1))).select("key", "band", "pack", "members", "near")
    left = left.toDF("key", "own", "pack", "one", "band")
    right = packed.toDF("key", "band", "other", "two")
    return left.join(right, ["key", "band"]).where("own < band or pack <= other").select("one", "two")


def similar_nodes(met: DataFrame, sets: DataFrame, percent: int, hash_bits: int = HASH_BITS) -> DataFrame:
    """Links that connect all nodes with a Jaccard similarity of ``percent`` / 100 or more: ``a, b``.

    ``met`` comes from ``meetings``; ``sets`` has ``node, n, grams, bits`` for at least the nodes in it,
    possibly more than once or with nulls; members of ``grams`` have ``hash_bits`` bits. Only nodes that share a key are compared. Of a group of
    copies not every link is returned, but enough to join exactly the nodes that all links would join.
    """
    marks = sets.where("bits is not null").groupBy("node").agg(F.first("n").alias("size"), F.first("bits").alias("bits"))

    def linked(pairs: DataFrame) -> DataFrame:
        a, b = (marks.toDF(side, f"{side}_size", f"{side}_bits") for side in ("a", "b"))
        return settled(_pair_candidates(pairs.where("a != b").distinct().join(a, "a").join(b, "b"), percent))

    def settled(found: DataFrame) -> DataFrame:
        candidates = stored(found, "pairs")
        links = stored(_linked(candidates, sets, percent, hash_bits), "links")
        discard(candidates)
        return links

    def parts(links: DataFrame) -> DataFrame:
        return connected_components(links).toDF("node", "part")

    near = met.where("to_first").select("first", "node").union(met.where("to_before").select("before", "node"))
    links = linked(near.select(F.least("first", "node").alias("a"), F.greatest("first", "node").alias("b")))
    members = _mixed_members(met, parts(links))
    links = links.unionByName(linked(_chance_pairs(members, percent)))
    discard(members)
    members = _mixed_members(met, parts(links))
    links = links.unionByName(settled(_tile_candidates(_tiles(members, marks, percent), percent)))
    discard(members)
    return links
