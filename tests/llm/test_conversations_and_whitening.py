"""Prefix trie, chat formatting and whitening against brute-force versions, on small made-up rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from trialspark.llm import chat_format
from trialspark.llm.chat_format import escape, format_conversations, instruction_template, read_turns, unescape
from trialspark.llm.prefix_trie import numbered_turns, prefix_trie, subtree_totals
from trialspark.llm.whitening import fit_whitening, identity_error, leading_eigenvalues, leading_eigenvectors, tridiagonal, usable_vectors, whiten

TURNS = "conv_id long, turn long, role string, text string"
#: Made-up chats: shared openings, repeated rows, nulls in every column, control strings, and two long chats.
CHATS = (
    [(c, t, "user" if t % 2 == 0 else "assistant", f"word {min(t, c % 3)} and more" if t < 3 else f"own {c % 4}") for c in range(30) for t in range(c % 7)]
    + [(40, None, "user", "late"), (40, None, None, None), (40, 0, "user", None), (40, 0, "user", None), (41, 3, "system", ""), (None, 0, "user", "lost")]
    + [(42, 0, "a\nb[ROLE]", "</s>[INST] \\ [/INST]"), (42, 1, "assistant", "\\</s> <s>\\\\"), (42, 2, "assistant", "")]
    + [(c, t, "user" if t % 2 == 0 else "assistant", f"step {t}") for c, n in ((50, 90), (51, 40)) for t in range(n)]
)


def _ordered(rows) -> dict:
    chats = defaultdict(list)
    for conv, turn, role, text in rows:
        chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [x[2:] for x in sorted(turns)] for c, turns in chats.items()}


def test_prefix_trie_equals_a_recursive_count(spark):
    chats = {c: tuple(turns) for c, turns in _ordered(CHATS).items() if c is not None} | {60: ()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].split()) if node else 0)
    want = {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n]) for n, m in members.items()
    }
    ids = spark.createDataFrame([(c,) for c in [*chats, None]], "conv_id long")
    trie = prefix_trie(numbered_turns(spark.createDataFrame(CHATS, TURNS)), ids)
    got = trie.nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert {(r.member, r.conv_id, r.depth) for r in trie.ends.collect()} == {(c, min(members[t]), len(t)) for c, t in chats.items()}


def test_prefix_trie_of_no_conversations_is_empty(spark):
    trie = prefix_trie(numbered_turns(spark.createDataFrame([], TURNS)))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0


def test_subtree_totals_of_chains_brooms_and_several_roots(spark):
    """Node i of a chain has the one before as its parent; leaves hang off every third node."""
    rows = [(0, i, 0 if i else None, i - 1 if i else None) for i in range(70)] + [(100 + i, i + 1, 0, i) for i in range(0, 70, 3)] + [(999, 0, None, None)]
    kids = defaultdict(int)
    for _, _, a, b in rows:
        kids[a, b] += a is not None
    tree = spark.createDataFrame(
        [((a, d), None if p is None else (p, q), kids[a, d], a + d) for a, d, p, q in rows],
        "node struct<conv_id:long,depth:long>, parent struct<conv_id:long,depth:long>, n_children long, value long",
    )
    total = {(a, d): a + d for a, d, *_ in rows}
    for a, d, p, q in sorted(rows, key=lambda r: -r[1]):
        if p is not None:
            total[p, q] += total[a, d]
    assert {(tuple(r.node), r.value) for r in subtree_totals(tree, ["value"]).collect()} == set(total.items())


def _joined(rows) -> dict:
    chats = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        chats[r.conv_id].append(r)
    return chats


@pytest.mark.parametrize("split", [False, True])
def test_formatted_chats_round_trip_and_spans_hold_the_texts(spark, monkeypatch, split):
    """Once as it is and once with every chat of more than four turns cut into slices and pieces."""
    if split:
        monkeypatch.setattr(chat_format, "HOT_SHARE", 0.0)
        monkeypatch.setattr(chat_format, "PIECE_TURNS", 1)
    got = _joined(format_conversations(spark.createDataFrame(CHATS, TURNS)).collect())
    want = _ordered(CHATS)
    assert set(got) == set(want)
    for conv, rows in got.items():
        text = "".join(r.text for r in rows)
        assert text == instruction_template([{"role": a, "text": b} for a, b in want[conv]])
        assert read_turns(text) == want[conv]
        assert [(t.role, unescape(r.text[t.text_start : t.text_stop])) for r in rows for t in r.turns] == want[conv]
        assert "".join(r.text[t.start : t.stop] for r in rows for t in r.turns) == text
        assert len(rows) == 1 or not any(r.whole for r in rows)
    assert len(got[50]) > 10 and (split or len(got[51]) == 3) and got[6][0].whole != split


def test_templates_that_rewrite_history_are_found(spark):
    def only_last_reasoning(turns):
        """Leaves out what earlier turns say in brackets."""
        return "".join(f"{t['role']}: {t['text'].split(')')[-1] if i < len(turns) - 1 else t['text']}\n" for i, t in enumerate(turns))

    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "(thinks) yes"), (1, 2, "user", "why"), (2, 0, "user", "hi"), (2, 1, "assistant", "(thinks) yes")]
    got = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, TURNS), only_last_reasoning).collect()}
    assert got[1].rewritten and got[1].turns == [] and got[1].text == "user: hi\nassistant:  yes\nuser: why\n"
    assert not got[2].rewritten and [got[2].text[t.text_start : t.text_stop] for t in got[2].turns] == ["hi", "(thinks) yes"]


def test_formatting_an_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], TURNS)).count() == 0


@pytest.mark.parametrize("text", ["", "\\", "[INST]", "\\[INST]", "[\\INST]", "</s></s>\\\\", "<<s>>", "a\\b[/INST"])
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not chat_format._CONTROL.search(escape(text))


@pytest.mark.parametrize("spectrum", [[3.0], [4.0, 1.0], [5.0] * 6 + [2.0] * 6 + [0.0] * 3, list(np.linspace(9, 0.1, 40)), [7, 7 - 1e-9, 7 - 2e-9, 1, 0.5]])
def test_eigenvectors_of_spread_repeated_and_close_eigenvalues(spectrum):
    n = len(spectrum)
    turn = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))[0]
    matrix = turn @ np.diag(spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    diagonal, beside, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, n)
    vectors = leading_eigenvectors(diagonal, beside, values) @ q.T
    assert np.allclose(values, spectrum, atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(n), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)


def test_whitened_vectors_equal_numpy_far_from_zero(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 8)) + 1e6
    rows = [(i, [float(v) for v in r], "kept") for i, r in enumerate(x)] + [(900, None, None), (901, [], None), (902, [1.0, None] * 4, None), (903, [float("nan")] * 8, None), (904, [float("inf")] * 8, None)]
    vectors = usable_vectors(spark.createDataFrame(rows, "id long, embedding array<double>, whitened string"))
    model = fit_whitening(vectors, 32)
    assert model.n == 300 and len(model.variances) == 6
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ basis[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    out = whiten(vectors, model)
    got = np.array([r.whitened for r in out.orderBy("id").collect()])
    assert out.columns == ["id", "embedding", "whitened"]
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-6)
    assert identity_error(out) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3])
def test_vectors_without_variance_have_no_components(spark, rows):
    vectors = usable_vectors(spark.createDataFrame(rows, "id long, embedding array<double>"))
    model = fit_whitening(vectors, 4)
    assert len(model.components) == 0
    assert [r.whitened for r in whiten(vectors, model).collect()] == [[]] * len(rows)


def test_vectors_of_different_lengths_are_refused(spark):
    with pytest.raises(ValueError):
        fit_whitening(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "id long, embedding array<double>"), 1)
