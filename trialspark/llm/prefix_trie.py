"""Prefix trie of conversations: what they share from their first turn on, and what sharing it saves.

Conversations that open with the same turns share a path from the root. Totals over subtrees come from
parallel tree contraction: each round *rakes* the leaves into their parents and *compresses* chains by
taking out nodes with a single child, until only the root is left; then the rounds are undone in
reverse, which gives every node its total. A chain of any length halves in each round, so the number
of rounds grows with the logarithm of the longest conversation, and no task walks a path.

Texts are read once and replaced by 128-bit fingerprints and word counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialspark.llm.storage import discard, stored

#: Turns of one conversation that are put in order together.
RUN_TURNS = 1024
#: A node that holds more than this share of all rows is joined by broadcast; there are at most 1 / HOT_SHARE of them.
HOT_SHARE = 1e-4


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: one row per distinct opening; ``ends``: the node at which each conversation ends.

    A node is named by its depth and the smallest conversation that goes through it.
    """

    nodes: DataFrame
    ends: DataFrame


def numbered_turns(conversations: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of each conversation, numbered from 1 and without their texts: ``conv_id, place, print_a, print_b, words``.

    Turns stand in the order of ``turn_col``, null first; equal ones in the order of role and text (texts
    that share their first 32 characters by fingerprint). Null roles and texts count as empty, and rows
    without a conversation are left out. A long conversation is spread over several tasks.
    """
    role, text = F.coalesce(F.col(role_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    turns = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"), F.substring(text, 1, 32).alias("head"),
        F.xxhash64(role, text).alias("print_a"), F.xxhash64(F.lit("turn"), text, role).alias("print_b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("head"), F.col("print_a"), F.col("print_b")]
    spread = turns.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(F.col("conv_id"), *order, F.col("row"))
    blocks = stored(spread.withColumn("block", F.spark_partition_id()), "turn_blocks")
    inside = Window.partitionBy("conv_id", "block").orderBy(*order)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy("conv_id", "block").count().select("conv_id", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return (
        blocks.withColumn("place", F.row_number().over(inside)).join(starts, ["conv_id", "block"])
        .select("conv_id", (F.col("place") + F.col("start")).alias("place"), "print_a", "print_b", "words")
    )


def _openings(turns: DataFrame) -> DataFrame:
    """Adds fingerprints of each conversation's opening up to each turn (``a, b``) and up to the one before (``up_a, up_b``).

    An opening's fingerprint is the exclusive-or of fingerprints of (place, turn), so parts of a long
    conversation can be summed apart.
    """
    marked = turns.withColumns({
        "run": F.floor(F.col("place") / RUN_TURNS), "mark_a": F.xxhash64("place", "print_a", "print_b"), "mark_b": F.xxhash64("print_b", "place", "print_a"),
    })
    runs = marked.groupBy("conv_id", "run").agg(F.expr("bit_xor(mark_a)").alias("sum_a"), F.expr("bit_xor(mark_b)").alias("sum_b"))
    before = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("conv_id", "run").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("long")
    starts = runs.select("conv_id", "run", *(F.coalesce(F.expr(f"bit_xor(sum_{x})").over(before), zero).alias(f"start_{x}") for x in "ab"))
    sums = marked.withColumns({x: F.expr(f"bit_xor(mark_{x})").over(inside) for x in "ab"}).join(starts, ["conv_id", "run"])
    sums = sums.withColumns({x: F.col(x).bitwiseXOR(F.col(f"start_{x}")) for x in "ab"})
    return sums.select("conv_id", F.col("place").alias("depth"), "words", "a", "b", *(F.col(x).bitwiseXOR(F.col(f"mark_{x}")).alias(f"up_{x}") for x in "ab"))


def _with_node(rows: DataFrame, nodes: DataFrame, weight: str, total: int) -> DataFrame:
    """Joins ``rows`` to ``nodes`` by their equal columns; nodes with very many rows are broadcast, so no key gathers them.

    ``total`` is the sum of ``weight`` over all nodes, which bounds how many are broadcast.
    """
    keys = [c for c in nodes.columns if c in rows.columns]
    hot = nodes.where(F.col(weight) > total * HOT_SHARE).drop(weight)
    usual = rows.join(F.broadcast(hot.select(keys)), keys, "left_anti").join(nodes.drop(weight), keys)
    return usual.unionByName(rows.join(F.broadcast(hot), keys))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Builds the trie of ``turns``, as ``numbered_turns`` gives them.

    ``conversations`` (``conv_id``) may name conversations without turns; they end at the root.

    ``nodes`` has ``conv_id, depth, parent_conv_id, words, n_convs, n_children, n_leaves, saved_tokens``: the
    words of the opening's last turn, the conversations that begin with it, the turns that follow it, the
    openings below it that nothing follows, and the words that a model need not read again when it
    keeps each opening of the subtree instead of reading it for every conversation. The root stands for
    the empty opening; without any conversation there are no nodes. ``ends`` has ``member, conv_id, depth``.
    """
    rows = stored(_openings(turns), "openings")
    last = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select("conv_id").distinct()
        last = ids.join(last, "conv_id", "full").select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("depth", "a", "b")))
    last = stored(last, "conversation_ends")
    inner = rows.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("words").alias("words"), F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b")
    )
    zero = F.lit(0).cast("long")
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(zero.alias("depth"), zero.alias("a"), zero.alias("b"), "conv_id", "n_convs", zero.alias("words"), zero.alias("up_a"), zero.alias("up_b"))
    found = stored(inner.withColumn("depth", F.col("depth").cast("long")).unionByName(root), "openings_found")

    followers = found.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = stored(found.join(followers, ["depth", "a", "b"], "left").withColumn("n_children", F.coalesce("n_children", zero)), "trie_nodes")
    n, members = nodes.agg(F.count("*"), F.coalesce(F.sum("n_convs"), zero)).first()
    parents = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    below = _with_node(nodes.where("depth > 0").withColumnRenamed("n_children", "children"), parents, "n_children", n).withColumnRenamed("children", "n_children")
    tree = stored(
        below.unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast(nodes.schema["conv_id"].dataType)))
        .select("conv_id", "depth", "parent_conv_id", "words", "n_convs", "n_children"),
        "trie",
    )
    node, parent = F.struct("conv_id", "depth"), F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    totals = subtree_totals(
        tree.select(
            node.alias("node"), F.when(F.col("depth") > 0, parent).alias("parent"), "n_children",
            (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        ),
        ["n_leaves", "saved_tokens"],
    )
    ends = _with_node(
        last.withColumnRenamed("conv_id", "member"), nodes.select("depth", "a", "b", "conv_id", "n_convs"), "n_convs", members
    ).select("member", "conv_id", "depth")
    discard(rows, found)
    return PrefixTrie(tree.join(totals.select("node.*", "n_leaves", "saved_tokens"), ["conv_id", "depth"]), ends)


def _turn_in_chain(node: str) -> Column:
    """When a node of a chain may be taken out: the lower this value, the earlier. Odd depths first, then odd multiples of 2, and so on."""
    depth = F.col(f"{node}.depth")
    return F.struct(F.when(depth == 0, F.lit((1 << 63) - 1)).otherwise(depth.bitwiseAND(-depth)).alias("power"), depth.alias("depth"))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sums each of ``values`` over the subtree of every node, by tree contraction: ``node`` and the sums.

    ``tree`` has ``node`` and ``parent`` (structs that hold a ``depth`` below which all descendants lie; null for a
    root), ``n_children`` and the values, which must be whole numbers. Joins meet one row per node on both
    sides, and sums over children start before the shuffle, so a node with very many children does no harm.

    State of a round: each live node has the sums of itself and of all that was raked into it
    (``own``), and what taken-out nodes between it and its parent add on the way up (``way``).
    """
    own, way = [f"own_{v}" for v in values], [f"way_{v}" for v in values]
    zero = F.lit(0).cast("long")
    live = tree.select("node", "parent", F.col("n_children").alias("kids"), *(F.col(v).cast("long").alias(o) for v, o in zip(values, own)), *(zero.alias(w) for w in way))
    rounds: list[tuple[DataFrame, DataFrame]] = []
    previous = None
    while True:
        leaf = "kids = 0"
        up = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count(F.when(F.expr(leaf), 1)).alias("raked"),
            *(F.coalesce(F.sum(F.when(F.expr(leaf), F.col(o) + F.col(w))), zero).alias(f"got_{o}") for o, w in zip(own, way)),
            F.max(F.struct("node", "kids", *way)).alias("kid"),
        )
        seen = live.join(up, "node", "left")
        earlier = (F.col("kid.kids") > 1) | (_turn_in_chain("node") < _turn_in_chain("kid.node"))
        out = F.expr("kids = 1 and parent is not null and kid.kids > 0") & earlier & (_turn_in_chain("node") < _turn_in_chain("parent"))
        step = stored(seen.withColumn("gone", F.when(F.expr(f"{leaf} or (kids = raked and parent is null)"), "raked").when(out, "compressed")), "contraction")
        gone = step.where("gone is not null").select(
            "node", F.when(F.col("gone") == "compressed", F.col("kid.node")).alias("kid"),
            *(F.when(F.col("gone") == "compressed", F.col(o) + F.col(f"kid.{w}")).otherwise(F.col(o) + F.coalesce(f"got_{o}", zero)).alias(v) for v, o, w in zip(values, own, way)),
        )
        rounds.append((step, gone))
        moved = step.where("gone = 'compressed'").select(F.col("kid.node").alias("node"), F.col("parent").alias("above"), *((F.col(o) + F.col(w)).alias(f"more_{w}") for o, w in zip(own, way)))
        kept = step.where("gone is null").join(moved, "node", "left")
        live = stored(
            kept.select(
                "node", F.coalesce("above", "parent").alias("parent"), (F.col("kids") - F.coalesce("raked", zero)).alias("kids"),
                *((F.col(o) + F.coalesce(f"got_{o}", zero)).alias(o) for o in own), *((F.col(w) + F.coalesce(f"more_{w}", zero)).alias(w) for w in way),
            ),
            "live_nodes",
        )
        if previous is not None:
            discard(previous)
        previous = live
        if live.isEmpty():
            break
    discard(live)
    totals = None
    for step, gone in reversed(rounds):
        known = gone.where("kid is null").select("node", *values)
        if totals is not None:
            through = gone.where("kid is not null").join(totals.select(F.col("node").alias("kid"), *(F.col(v).alias(f"kid_{v}") for v in values)), "kid")
            known = known.unionByName(totals).unionByName(through.select("node", *((F.col(v) + F.col(f"kid_{v}")).alias(v) for v in values)))
        before, totals = totals, stored(known, "subtree_totals")
        discard(step, *([before] if before is not None else []))
    return totals
