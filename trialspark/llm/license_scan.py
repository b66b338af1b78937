"""License scans by template markup: fixed wording with optional and replaceable regions.

A template is a text in which ``<<beginOptional>>`` ... ``<<endOptional>>`` may be left out and
``<<var;max=N>>`` stands for one to N words of any kind. It is compiled to an automaton over words. A
text holds the license if somewhere the mandatory wording follows word by word; case, punctuation and
line breaks do not matter. Plain phrases are found besides and give their labels too.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.llm.text import ALPHANUMERIC, hash_words, text_blocks, word_hashes

#: Phrases whose words stand one after another, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: License notices in template markup, by label.
TEMPLATES = {
    "mit": (
        "<<beginOptional>>This <<var;max=3>> is<<endOptional>> <<beginOptional>>released<<endOptional>> "
        "<<beginOptional>>licensed<<endOptional>> under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;max=6>> and associated "
        "documentation files (the <<var;max=3>>), to deal in the <<var;max=3>> without restriction",
    ),
    "apache-2": ("Licensed under the Apache License, Version 2.0 <<beginOptional>>(the License)<<endOptional>>",),
    "gpl-3": (
        "<<beginOptional>>This <<var;max=3>> is<<endOptional>> licensed under the GNU General Public License, "
        "version 3 <<beginOptional>>or any later version<<endOptional>>",
    ),
    "cc-by-nc-4": (
        "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>Creative Commons<<endOptional>> CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
}
_MARKUP = re.compile(r"<<(beginOptional|endOptional|var(?:;max=(\d+))?)>>")


@dataclass(frozen=True)
class Automaton:
    """``steps[i]`` lists (word or None for any word, next state); ``skips[i]`` are states reached without a word."""

    label: str
    steps: tuple[tuple[tuple[int | None, int], ...], ...]
    skips: tuple[tuple[int, ...], ...]
    mandatory: frozenset[int]

    def open_states(self, states: set[int]) -> set[int]:
        waiting, seen = list(states), set(states)
        while waiting:
            for state in self.skips[waiting.pop()]:
                if state not in seen:
                    seen.add(state)
                    waiting.append(state)
        return seen

    def first_words(self) -> set[int | None]:
        return {word for state in self.open_states({0}) for word, _ in self.steps[state]}

    def match(self, words: list[int], start: int) -> int:
        """The end of the longest accepted text that begins at ``start``; -1 if none does."""
        final, end = len(self.steps) - 1, -1
        states = self.open_states({0})
        for at in range(start, len(words) + 1):
            if final in states:
                end = at
            if at == len(words):
                break
            states = self.open_states({to for s in states for word, to in self.steps[s] if word is None or word == words[at]})
            if not states:
                break
        return end


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of a template. Mandatory wording must come with at least one word."""
    steps: list[list[tuple[int | None, int]]] = [[]]
    skips: list[list[int]] = [[]]
    mandatory: set[int] = set()
    opened: list[int] = []

    def add(word: int | None) -> None:
        steps[-1].append((word, len(steps)))
        steps.append([])
        skips.append([])

    at = 0
    for mark in [*_MARKUP.finditer(template), None]:
        for word in hash_words(template[at : mark.start() if mark else None], ALPHANUMERIC).tolist():
            add(word)
            if not opened:
                mandatory.add(word)
        if mark is None:
            break
        at = mark.end()
        if mark[1] == "beginOptional":
            opened.append(len(steps) - 1)
        elif mark[1] == "endOptional":
            if not opened:
                raise ValueError(f"endOptional without beginOptional in the template of {label}")
            skips[opened.pop()].append(len(steps) - 1)
        else:
            begin = len(steps)
            for _ in range(int(mark[2] or 1)):
                add(None)
            for state in range(begin, len(steps) - 1):
                skips[state].append(len(steps) - 1)
    if opened or not mandatory:
        raise ValueError(f"the template of {label} has an open region or no mandatory word")
    return Automaton(label, tuple(map(tuple, steps)), tuple(map(tuple, skips)), frozenset(mandatory))


def _places(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase's words stand one after another."""
    last = len(words) - len(phrase) + 1
    if last <= 0:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(words[:last] == phrase[0])
    for i in range(1, len(phrase)):
        at = at[words[at + i] == phrase[i]]
    return at


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, tuple[str, ...]] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licenses of every whole text: one row per row given.

    ``n_words``; ``n_base``, ``first_word``, ``last_word``: number of phrase places, their first and last
    start (null without one); ``base_labels``, ``labels``: distinct, sorted and comma-joined labels of
    phrases, and of phrases and templates; ``score``: share of the words that belong to license wording.
    Null and empty texts have no words, empty labels and score 0.
    """
    base = [(hash_words(phrase, ALPHANUMERIC), label) for phrase, label in phrases.items()]
    automata = [compile_template(label, text) for label, texts in templates.items() for text in texts]
    frequent = {word for a in automata for word in a.first_words() if word is not None}
    starts_of = np.array(sorted(frequent), np.uint64)

    def scan(words: np.ndarray):
        places, base_labels, labels = [], set(), set()
        covered = np.zeros(len(words), bool)
        for phrase, label in base:
            found = _places(words, phrase)
            if len(found):
                places.append(found)
                base_labels.add(label)
                covered[found[:, None] + np.arange(len(phrase))] = True
        known = set(words[np.isin(words, mandatory)].tolist())
        possible = [a for a in automata if a.mandatory <= known]
        if possible:
            listed = words.tolist()
            for start in np.flatnonzero(np.isin(words, starts_of)).tolist():
                for automaton in possible:
                    end = automaton.match(listed, start)
                    if end >= 0:
                        labels.add(automaton.label)
                        covered[start:end] = True
        places = np.concatenate(places) if places else np.zeros(0, np.int64)
        ends = (int(places.min()), int(places.max())) if len(places) else (None, None)
        return len(places), *ends, ",".join(sorted(base_labels)), ",".join(sorted(base_labels | labels)), float(covered.mean())

    mandatory = np.array(sorted({word for a in automata for word in a.mandatory}), np.uint64)
    anchors = np.array(sorted({int(phrase[-1]) for phrase, _ in base} | {_rarest(a, automata) for a in automata}), np.uint64)
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches):
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(1)):
                words, rows = word_hashes(data, bounds, ALPHANUMERIC)
                with_anchor = set((np.searchsorted(rows, np.flatnonzero(np.isin(words, anchors)), "right") - 1).tolist())
                none = (0, None, None, "", "", 0.0)
                out = [scan(words[rows[i] : rows[i + 1]]) if i in with_anchor else none for i in range(len(rows) - 1)]
                columns = [np.diff(rows).tolist(), *map(list, zip(*out))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first : first + len(out)], *(pa.array(c, k) for c, k in zip(columns, kinds))], [id_col, *names]
                )

    texts = docs.select(id_col, F.col(text_col).cast("string").alias("text"))
    kind = texts.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(
        run,
        f"`{id_col}` {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


def _rarest(automaton: Automaton, automata: list[Automaton]) -> int:
    """A mandatory word that few templates use; texts without it need no scan for this template."""
    return min(automaton.mandatory, key=lambda word: (sum(word in a.mandatory for a in automata), word))
