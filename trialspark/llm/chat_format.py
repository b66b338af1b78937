"""Chat formatting with any template, and the place of every turn in its output.

A template is a function from a list of turns to a text; nothing is known about its inside. Each
conversation is rendered turn by turn: the output for the first k turns must begin with the output for the
first k - 1, and what follows is the k-th turn's span. A template for which this does not hold rewrites
its history (for example, it drops earlier reasoning), and the conversations it does this to are marked.
Rendering a turn once more with a marker as its text shows where in the span the text stands.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Turn = dict[str, str]
Template = Callable[[list[Turn]], str]

#: A conversation is rendered in pieces of at most this many turns or characters, whichever comes first.
PIECE_TURNS, PIECE_CHARS = 16, 1 << 20
#: Conversations with more than this share of all turns are cut into slices for several tasks; at most 1 / HOT_SHARE are.
HOT_SHARE = 1e-3
SLICES = 64
#: Stands in for a text to find its place; two characters of private use, so no text should hold it.
_MARKER = "\ue000\ue001"

# ---- a template with marked turns -------------------------------------------------------------

_CONTROL = re.compile(r"<s>|</s>|\[INST\]|\[/INST\]|\[ROLE\]")
_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|<s>(.*?)\[ROLE\](.*?)</s>|(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """Breaks up control strings with a backslash, and doubles backslashes, so that ``unescape`` can undo it."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def instruction_template(turns: list[Turn]) -> str:
    """User turns between instruction marks, assistant turns up to an end mark, other roles by name."""
    out = []
    for turn in turns:
        text = escape(turn["text"])
        if turn["role"] == "user":
            out.append(f"[INST] {text} [/INST]")
        elif turn["role"] == "assistant":
            out.append(f"{text}</s>")
        else:
            out.append(f"<s>{escape(turn['role'])}[ROLE]{text}</s>")
    return "".join(out)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that ``instruction_template`` was given."""
    turns = []
    for m in _TURN.finditer(formatted):
        user, role, other, assistant = m.groups()
        turns.append(("user", user) if user is not None else (role, other) if role is not None else ("assistant", assistant))
    return [(unescape(role), unescape(text)) for role, text in turns]


# ---- spans of a black-box template ------------------------------------------------------------


def locate_turns(template: Template, turns: list[Turn], context: list[Turn]) -> tuple[str, list[dict] | None]:
    """The formatted ``turns`` and each one's span; no spans if the template rewrites what it wrote before.

    ``context`` holds earlier turns that the template sees but whose text isn't returned.
    """
    base = before = template(context) if context else ""
    spans: list[dict] | None = []
    for k, turn in enumerate(turns):
        so_far = context + turns[:k]
        after = template([*so_far, turn])
        marked = template([*so_far, {**turn, "text": _MARKER}])
        head = marked.find(_MARKER, len(before))
        if not after.startswith(before) or not marked.startswith(before) or head < 0:
            return template(context + turns)[len(base) :], None
        start, shift = len(before) - len(base), len(base)
        stop = len(after) - (len(marked) - head - len(_MARKER))
        spans.append({"role": turn["role"], "start": start, "stop": len(after) - shift, "text_start": head - shift, "text_stop": stop - shift})
        before = after
    return before[len(base) :], spans


_SPAN = pa.struct([("role", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("text_start", pa.int32()), ("text_stop", pa.int32())])
_SPAN_SQL = "array<struct<role:string,start:int,stop:int,text_start:int,text_stop:int>>"


def _pieces(rows: Iterator[tuple], template: Template, context_turns: int) -> Iterator[dict]:
    """Renders the sorted turns of many conversations; holds one piece at a time."""
    key, turns, context, number, chars = None, [], [], 0, 0

    def piece(whole: bool) -> dict:
        text, spans = locate_turns(template, turns, context)
        return {
            "conversation": key[0], "piece": (key[1] << 32) + number, "whole": whole and not number and not key[2], "text": text, "turns": spans or [], "rewritten": spans is None
        }

    for conversation, piece_slice, sliced, lent, role, text in rows:
        if (conversation, piece_slice, sliced) != key:
            if turns:
                yield piece(True)
            key, turns, context, number, chars = (conversation, piece_slice, sliced), [], [], 0, 0
        elif len(turns) >= PIECE_TURNS or chars > PIECE_CHARS:
            yield piece(False)
            context = (context + turns)[-context_turns:] if context_turns else []
            turns, number, chars = [], number + 1, 0
        if lent:
            context.append({"role": role, "text": text})
        else:
            turns.append({"role": role, "text": text})
            chars += len(text)
    if turns:
        yield piece(True)


def format_conversations(
    conversations: DataFrame, template: Template = instruction_template, *, context_turns: int = 1,
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """Formats every conversation: ``id_col, piece, whole, text, turns, rewritten``.

    Turns stand in the order of ``turn_col``, null first, then of role and text; null roles and texts count
    as empty, and rows without an id form one conversation. A conversation has one row with ``whole`` true, or, if it is long, several whose texts follow
    each other in the order of ``piece``. ``turns`` gives each turn's role, its span in ``text``, and the part
    of the span that is the turn's own text: the texts of assistant turns are what a model is trained on.
    ``rewritten`` marks pieces in which the template changes the output of earlier turns; they have no spans.

    A template sees all earlier turns of a short conversation, and the last ``context_turns`` (0 or 1)
    before each piece of a long one. Each text is shuffled once. Conversations that hold a large share of
    all turns are cut at quantiles of ``turn_col`` and formatted by several tasks.
    """
    if context_turns not in (0, 1):
        raise ValueError("a piece takes over one earlier turn or none")
    rows = conversations.select(
        F.col(id_col).alias("conversation"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    counts = rows.groupBy("conversation").count()
    total = conversations.count()
    hot = counts.where(F.col("count") > max(total * HOT_SHARE, 4 * PIECE_TURNS)).select("conversation")
    shares = [i / SLICES for i in range(1, SLICES)]
    cuts = rows.join(F.broadcast(hot), "conversation").groupBy("conversation").agg(F.percentile_approx("turn", shares, 10_000).alias("cuts"))
    cuts = F.broadcast(cuts.withColumnRenamed("conversation", "_hot"))
    after = F.when(F.col("turn").isNull() | F.col("cuts").isNull(), 0).otherwise(F.size(F.filter("cuts", lambda c: c < F.col("turn"))))
    sliced = rows.join(cuts, F.col("conversation").eqNullSafe(F.col("_hot")), "left").select(
        "conversation", after.cast("long").alias("slice"), F.col("_hot").isNotNull().alias("sliced"), F.lit(False).alias("lent"), "turn", "role", "text"
    )
    if context_turns:
        last = F.max(F.struct(F.col("turn").isNotNull().alias("known"), "turn", "role", "text")).alias("last")
        ends = sliced.where("sliced").groupBy("conversation", "slice").agg(last)
        following = F.lead("slice").over(Window.partitionBy("conversation").orderBy("slice"))
        ends = ends.withColumn("slice", following).where("slice is not null")
        sliced = sliced.unionByName(ends.select("conversation", "slice", F.lit(True).alias("sliced"), F.lit(True).alias("lent"), "last.turn", "last.role", "last.text"))
    order = ["conversation", "slice", F.col("lent").desc(), F.col("turn").asc_nulls_first(), "role", "text"]
    kind = conversations.schema[id_col].dataType

    def run(batches):
        def turns():
            for batch in batches:
                yield from zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 3, 5, 6)))

        done, size = [], 0
        for piece in _pieces(turns(), template, context_turns):
            done.append(piece)
            size += len(piece["text"])
            if size > PIECE_CHARS:
                yield _batch(done)
                done, size = [], 0
        yield _batch(done)

    def _batch(pieces):
        types = {"piece": pa.int64(), "whole": pa.bool_(), "text": pa.string(), "turns": pa.list_(_SPAN), "rewritten": pa.bool_()}
        first = pa.array([p["conversation"] for p in pieces], None if pieces else pa.int64())
        return pa.RecordBatch.from_arrays([first, *(pa.array([p[c] for p in pieces], t) for c, t in types.items())], [id_col, *types])

    schema = f"`{id_col}` {kind.simpleString()}, piece long, whole boolean, text string, turns {_SPAN_SQL}, rewritten boolean"
    return sliced.repartition("conversation", "slice").sortWithinPartitions(*order).mapInArrow(run, schema)
