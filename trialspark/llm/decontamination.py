"""Benchmark decontamination: every training passage queries a BM25 index of the test items.

Test items are cut into entries of at most half a passage, so an item that occurs in a text always
has its entries whole inside some passage. Scores are fractions of an entry's score against itself.
The index keeps, per word, the largest score in all and the largest in each block of entries. What
the most frequent words together can add to any entry is bounded once. A passage is dropped if this
and the largest scores of its other words stay below the threshold, then each block likewise, and
only the remaining blocks are scored entry by entry. What is retrieved counts
as contaminated when the document holds most of the item's question and most of its answer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.llm.storage import stored
from trialspark.llm.text import ALPHANUMERIC, hash_words, shingle_hashes, text_blocks, word_hashes

PASSAGE_WORDS = 64
#: Part of an entry's own score that a passage must reach.
RETRIEVE = 0.7
#: Part of the question's and of the answer's word runs that the document must hold.
OVERLAP = 0.6
RUN_WORDS = 3
BLOCK_ENTRIES = 16
FREQUENT_SHARE = 0.3
#: One index holds at most about this many items; more are searched in several passes.
MAX_INDEX_ITEMS = 20_000
_K1, _B = 1.2, 0.75


def _spread(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of many ranges, and the range of each position."""
    counts = stops - starts
    of = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(of)) - (np.cumsum(counts) - counts)[of] + starts[of], of


@dataclass(frozen=True)
class Postings:
    """Scores by key: those of ``keys[i]`` are ``starts[i]`` up to ``starts[i + 1]``."""

    keys: np.ndarray
    starts: np.ndarray
    targets: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, targets: np.ndarray, scores: np.ndarray) -> Postings:
        """Keeps the largest score of each key and target."""
        order = np.lexsort((-scores, targets, keys))
        keys, targets, scores = keys[order], targets[order], scores[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (targets[1:] != targets[:-1])
        known, starts = np.unique(keys[new], return_index=True)
        return cls(known, np.append(starts, new.sum()), targets[new], scores[new])

    def sums(self, group: np.ndarray, keys: np.ndarray, n_targets: int) -> tuple[np.ndarray, np.ndarray]:
        """Total score per (group, target), as sorted ``group * n_targets + target``."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        held = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        group, at = group[held], at[held]
        posting, of = _spread(self.starts[at], self.starts[at + 1])
        cells, inverse = np.unique(group[of] * n_targets + self.targets[posting], return_inverse=True)
        return cells, np.bincount(inverse, self.scores[posting], len(cells))


@dataclass(frozen=True)
class BenchmarkIndex:
    vocabulary: np.ndarray
    most: np.ndarray
    frequent: float
    blocks: Postings
    entries: Postings
    item_of: np.ndarray
    items: list[tuple[int, tuple[int, np.ndarray], tuple[int, np.ndarray]]]

    @property
    def n_blocks(self) -> int:
        return len(self.item_of) // BLOCK_ENTRIES + 1

    def retrieve(self, passage: np.ndarray, word: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, entry, score) of all pairs that reach ``least``, from each passage's distinct known words in order."""
        rare = self.most[word] > 0
        bound = np.bincount(passage[rare], self.most[word[rare]], passage.max(initial=-1) + 1) + self.frequent
        kept = rare & (bound[passage] >= least)
        blocks, bound = self.blocks.sums(passage[kept], word[kept], self.n_blocks)
        passages, blocks = np.divmod(blocks[bound + self.frequent >= least], self.n_blocks)
        at, of = _spread(np.searchsorted(passage, passages), np.searchsorted(passage, passages, "right"))
        n = len(self.item_of)
        cells, scores = self.entries.sums(passages[of], word[at] * self.n_blocks + blocks[of], n)
        found = scores >= least
        return cells[found] // n, cells[found] % n, scores[found]


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence is the answer; of a single sentence, its last third."""
    sentences = re.findall(r"[^.!?\n]*\w[^.!?\n]*", text)
    if len(sentences) > 1:
        return " ".join(sentences[:-1]), sentences[-1]
    words = text.split()
    cut = len(words) - len(words) // 3
    return " ".join(words[:cut]), " ".join(words[cut:])


def _runs(words: np.ndarray, k: int) -> np.ndarray:
    return np.unique(shingle_hashes(words, np.array([0, len(words)]), k)[0])


def _part(text: str) -> tuple[int, np.ndarray]:
    """Word runs of a question or answer, and their length (shorter for a very short text)."""
    words = hash_words(text, ALPHANUMERIC)
    k = min(RUN_WORDS, max(len(words), 1))
    return k, _runs(words, k)


def _entries(words: np.ndarray) -> list[np.ndarray]:
    """The words of an item in entries of at most half a passage."""
    return np.array_split(words, -(-2 * len(words) // PASSAGE_WORDS)) if len(words) else []


@dataclass(frozen=True)
class WordCounts:
    """Number and mean length of all entries of a benchmark, and how many of them hold each of the sorted ``words``."""

    entries: int
    length: float
    words: np.ndarray
    holders: np.ndarray


def build_index(items: list[tuple[int, str]], counts: WordCounts | None = None) -> BenchmarkIndex | None:
    """BM25 index of (id, text) items; None if no item has a word.

    If the items are a part of a benchmark, ``counts`` holds their words as counted over the whole of it.
    """
    known, item_of, hashes, entry = [], [], [], []
    for item, text in items:
        words = hash_words(text or "", ALPHANUMERIC)
        if not len(words):
            continue
        known.append((item, *map(_part, question_and_answer(text))))
        for piece in _entries(words):
            hashes.append(piece)
            entry.append(np.full(len(piece), len(item_of)))
            item_of.append(len(known) - 1)
    if not known:
        return None
    vocabulary, word = np.unique(np.concatenate(hashes), return_inverse=True)
    entry, n = np.concatenate(entry), len(item_of)
    cells, times = np.unique(word * n + entry, return_counts=True)
    word, entry = cells // n, cells % n
    length = np.bincount(entry, times)
    if counts is None:
        counts = WordCounts(n, length.mean(), vocabulary, np.bincount(word))
    holders = counts.holders[np.searchsorted(counts.words, vocabulary)]
    rarity = np.log1p((counts.entries - holders + 0.5) / (holders + 0.5))
    score = rarity[word] * times * (_K1 + 1) / (times + _K1 * (1 - _B + _B * length[entry] / counts.length))
    score /= np.bincount(entry, score)[entry]
    most = np.zeros(len(vocabulary))
    np.maximum.at(most, word, score)
    # frequent words are set apart as long as no entry has more than FREQUENT_SHARE of its score from them
    place = np.empty(len(vocabulary), np.int64)
    place[np.argsort(-holders, kind="stable")] = np.arange(len(vocabulary))
    order = np.lexsort((place[word], entry))
    running = np.cumsum(score[order]) - entry[order]  # each entry's scores add up to 1
    cut = place[word[order]][running > FREQUENT_SHARE].min(initial=len(vocabulary))
    apart = place < cut
    frequent = float(np.bincount(entry, score * apart[word], n).max())
    most[apart] = 0
    rare = ~apart[word]
    return BenchmarkIndex(
        vocabulary,
        most,
        frequent,
        Postings.of(word[rare], entry[rare] // BLOCK_ENTRIES, score[rare]),
        Postings.of(word * (n // BLOCK_ENTRIES + 1) + entry // BLOCK_ENTRIES, entry, score),
        np.array(item_of),
        known,
    )


def _search_block(index: BenchmarkIndex, slots: np.ndarray, data: np.ndarray, bounds: np.ndarray, least: float, overlap: float):
    """(row, item, score, question overlap, answer overlap) of the contaminated rows of a text block."""
    hashes, rows = word_hashes(data, bounds, ALPHANUMERIC)
    at = np.flatnonzero(slots[hashes & np.uint64(len(slots) - 1)])
    word = np.minimum(np.searchsorted(index.vocabulary, hashes[at]), len(index.vocabulary) - 1)
    at, word = (x[index.vocabulary[word] == hashes[at]] for x in (at, word))
    # each word stands in two passages: half-passages are numbered through the block, with a gap between rows
    half = PASSAGE_WORDS // 2
    halves = np.diff(rows) // half + 2
    first = np.cumsum(halves) - halves
    row = np.searchsorted(rows, at, "right") - 1
    passage = first[row] + (at - rows[row]) // half
    cells = np.sort(np.concatenate([passage, passage + 1]) * len(index.vocabulary) + np.concatenate([word, word]))
    cells = cells[np.diff(cells, prepend=-1) > 0]
    passage, entry, score = index.retrieve(cells // len(index.vocabulary), cells % len(index.vocabulary), least)
    row, item = np.searchsorted(first, passage, "right") - 1, index.item_of[entry]
    best: dict[tuple[int, int], float] = {}
    for key, value in zip(zip(row.tolist(), item.tolist()), score.tolist()):
        best[key] = max(value, best.get(key, 0.0))
    for (row, item), value in best.items():
        own = hashes[rows[row] : rows[row + 1]]
        name, *parts = index.items[item]
        shares = [float(np.isin(runs, _runs(own, k)).mean()) if len(runs) else 1.0 for k, runs in parts]
        if min(shares) >= overlap:
            yield row, name, value, *shares


def find_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    least: float = RETRIEVE,
    overlap: float = OVERLAP,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item: ``id_col, item_id, score, question_overlap, answer_overlap``.

    One row per document and item. Null or empty texts and items match nothing; an empty benchmark
    gives no rows. Repeated documents and items are each reported. ``score`` is the best passage's
    part of the score that the item's entry has against itself.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")).where("text is not null")
    kind = texts.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, item_id long, score double, question_overlap double, answer_overlap double"
    result = spark.createDataFrame([], schema)
    for index in _indexes(benchmark, item_col, item_text_col):
        result = result.union(texts.mapInArrow(_searcher(spark.sparkContext.broadcast(index), least, overlap), schema))
    return result


def without_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    least: float = RETRIEVE,
    overlap: float = OVERLAP,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item; no shuffle."""
    at = docs.columns.index(text_col)
    for index in _indexes(benchmark, item_col, item_text_col):
        docs = docs.mapInArrow(_cleaner(docs.sparkSession.sparkContext.broadcast(index), at, least, overlap), docs.schema)
    return docs


def _word_counts(items: DataFrame) -> Callable[[int], WordCounts]:
    """Counts the words of all items (``part, text``); gives them for the words of one part, so that no part needs all words."""

    def run(batches):
        for batch in batches:
            parts, lengths, words = [], [], []
            for part, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for piece in _entries(hash_words(text or "", ALPHANUMERIC)):
                    parts.append(part)
                    lengths.append(len(piece))
                    words.append(np.unique(piece).view(np.int64))
            columns = [pa.array(parts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(words, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "length", "words"])

    entries = stored(items.select("part", "text").mapInArrow(run, "part long, length long, words array<long>"), "benchmark_entries")
    n, length = entries.agg(F.count("*"), F.avg("length")).first()
    held = entries.select("part", F.explode("words").alias("word")).groupBy("word")
    held = stored(held.agg(F.count("*").alias("holders"), F.collect_set("part").alias("parts")), "benchmark_words")

    def of_part(number: int) -> WordCounts:
        own = held.where(F.array_contains("parts", F.lit(number).cast("long"))).select("word", "holders").toArrow()
        words = own.column("word").to_numpy().view(np.uint64)
        order = np.argsort(words)
        return WordCounts(n, length, words[order], own.column("holders").to_numpy()[order])

    return of_part


def _indexes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[BenchmarkIndex]:
    """One index per part of the benchmark, so that none outgrows a task; scores do not depend on the parts."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text"))
    parts = items.count() // MAX_INDEX_ITEMS + 1
    items = items.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(parts).cast("long")))
    counts = _word_counts(items) if parts > 1 else lambda number: None
    for number in range(parts):
        part = items.where(F.col("part") == number).orderBy("item", "text").select("item", "text").collect()
        index = build_index([tuple(x) for x in part], counts(number))
        if index is not None:
            yield index


def _slots(index: BenchmarkIndex) -> np.ndarray:
    """A small table that rules out most words that no item has."""
    slots = np.zeros(1 << 20, bool)
    slots[index.vocabulary & np.uint64(len(slots) - 1)] = True
    return slots


def _cleaner(shared, at: int, least: float, overlap: float):
    def run(batches):
        slots = _slots(shared.value)
        for batch in batches:
            clean = np.ones(len(batch), bool)
            for first, data, bounds in text_blocks(batch.column(at)):
                for row, *_ in _search_block(shared.value, slots, data, bounds, least, overlap):
                    clean[first + row] = False
            yield batch.filter(pa.array(clean))

    return run


def _searcher(shared, least: float, overlap: float):
    def run(batches):
        index = shared.value
        slots = _slots(index)
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(1)):
                hits = list(_search_block(index, slots, data, bounds, least, overlap))
                if hits:
                    rows, *columns = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([first + r for r in rows])), *map(pa.array, columns)],
                        [batch.schema.names[0], "item_id", "score", "question_overlap", "answer_overlap"],
                    )

    return run
