"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A document is a bag of sentences. A logistic model on a sentence's distinct words gives the chance
that the sentence is toxic, and a document is toxic if at least one sentence is (noisy-or). Training
needs document labels only; the fitted sentence scores then point at the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.llm.text import ALPHANUMERIC, text_blocks, word_spans, running_hash, span_hashes

#: The model is fitted on at most this many labelled documents, taken in the order of a hash of their id.
MAX_TRAINING_DOCS = 8_000
#: From this score on a document counts as toxic.
TOXIC_SCORE = 0.7
#: Besides whole words, word beginnings of these lengths are features, so inflected forms count together.
STEM_BYTES = (4, 6)
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of known words and word beginnings (by sorted hash); others weigh nothing."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def feature_weights(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.weights[at], 0.0)


def _sentences(data: np.ndarray, bounds: np.ndarray):
    """Features of a block: (hashes, sentence of each), (row, start, end) of each sentence."""
    starts, ends, rows = word_spans(data, bounds, ALPHANUMERIC)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(rows))
    stop = np.cumsum(_ENDS[data])[starts] if len(starts) else starts
    new = np.ones(len(starts), bool)
    new[1:] = (stop[1:] != stop[:-1]) | (row[1:] != row[:-1])
    sentence, begin = np.cumsum(new) - 1, np.flatnonzero(new)
    last = np.append(begin[1:], len(starts)) - 1 if len(begin) else begin
    sums = running_hash(data)
    hashes, of = [span_hashes(sums, starts, ends)], [sentence]
    for size in STEM_BYTES:
        longer = ends - starts > size
        hashes.append(span_hashes(sums, starts[longer], starts[longer] + size) + np.uint64(size))
        of.append(sentence[longer])
    return np.concatenate(hashes), np.concatenate(of), row[begin], starts[begin], ends[last]


def _distinct(sentence: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions that hold each sentence's features once."""
    order = np.lexsort((hashes, sentence))
    new = np.ones(len(order), bool)
    new[1:] = (sentence[order][1:] != sentence[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
    return order[new]


def train_toxicity(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    id_col: str = "doc_id",
    max_docs: int = MAX_TRAINING_DOCS,
    min_docs: int = 3,
    penalty: float = 0.3,
    steps: int = 400,
) -> ToxicityModel:
    """Fits the sentence model on at most ``max_docs`` labelled documents.

    Tasks turn the texts into word hashes, and one task fits the model on them; ``max_docs`` bounds
    its memory. Features enter the fit if at least ``min_docs`` toxic documents hold them and they
    are twice as frequent among toxic documents as among all; an L1 penalty (in documents) then
    keeps those without evidence at zero. Rows with a null label or text are skipped.
    Without any toxic or any clean document the model has no words, and scores follow the labels' mean.
    """

    def words(batches):
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(1)):
                hashes, sentence, row, _, _ = _sentences(data, bounds)
                kept = _distinct(sentence, hashes)
                hashes, sentence = hashes[kept], sentence[kept].astype(np.int32)
                cuts = np.searchsorted(row[sentence], np.arange(len(bounds)))
                out = [(sentence[a:b], hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[first : first + len(out)],
                        pa.array([s.tobytes() for s, _ in out], pa.binary()),
                        pa.array([h.tobytes() for _, h in out], pa.binary()),
                    ],
                    ["label", "sentence", "hashes"],
                )

    usable = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = usable.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(max_docs)
    rows = (
        usable.join(F.broadcast(chosen.distinct()), id_col, "left_semi")
        .select(F.col(label_col).cast("double").alias("label"), F.col(text_col).alias("text"))
        .mapInArrow(words, "label double, sentence binary, hashes binary")
    )

    def fit(batches):
        model = _fit((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), min_docs, penalty, steps)
        yield pa.RecordBatch.from_pydict({"words": [model.words.tobytes()], "weights": [model.weights.tobytes()], "bias": [model.bias]})

    known, weights, bias = rows.repartition(1).mapInArrow(fit, "words binary, weights binary, bias double").first()
    return ToxicityModel(np.frombuffer(known, np.uint64), np.frombuffer(weights), bias)


def _document_counts(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted features of some documents, and how many of these hold each."""
    return np.unique(np.concatenate([np.unique(x) for x in documents]), return_counts=True)


def _among(values: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Which values the sorted vocabulary holds."""
    if not len(vocabulary):
        return np.zeros(len(values), bool)
    return vocabulary[np.minimum(np.searchsorted(vocabulary, values), len(vocabulary) - 1)] == values


def _fit(rows: Iterator[tuple[float, bytes, bytes]], min_docs: int, penalty: float, steps: int) -> ToxicityModel:
    """Fits the model on (label, sentence of each feature, features) of each document.

    Features that cannot enter are dropped first, so the arrays of the fit itself stay small.
    """
    documents = [(label > 0, np.frombuffer(sentence, np.int32), np.frombuffer(hashes, np.uint64)) for label, sentence, hashes in rows]
    labels = np.array([label for label, *_ in documents], bool)
    prior = float(labels.mean()) if len(labels) else 0.0
    if prior in (0.0, 1.0):
        bias = -20.0 if prior == 0.0 else 20.0
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), bias)
    vocabulary, toxic_holders = _document_counts([x for label, _, x in documents if label])
    vocabulary, toxic_holders = vocabulary[toxic_holders >= min_docs], toxic_holders[toxic_holders >= min_docs]
    known = [_among(x, vocabulary) for *_, x in documents]
    held, holders = _document_counts([x[k] for (*_, x), k in zip(documents, known)])
    common = toxic_holders >= 2 * prior * holders[np.searchsorted(held, vocabulary)] if len(vocabulary) else np.zeros(0, bool)
    vocabulary = vocabulary[common]

    sizes = np.array([len(np.unique(sentence)) for _, sentence, _ in documents])
    kept = [_among(x, vocabulary) for *_, x in documents]
    word = np.searchsorted(vocabulary, np.concatenate([x[k] for (*_, x), k in zip(documents, kept)]))
    doc = np.repeat(np.arange(len(documents)), [int(k.sum()) for k in kept])
    sentence = np.concatenate([s[k] for (_, s, _), k in zip(documents, kept)])
    theta, bias = np.zeros(len(vocabulary)), np.log(prior / max(1.0, sizes.sum() / len(labels)))
    # sentences without any feature score alike, so each document needs only one, with their number
    spoken, instance = np.unique(doc.astype(np.int64) << 32 | sentence, return_inverse=True)
    plain = sizes - np.bincount(spoken >> 32, minlength=len(labels))
    bag = np.concatenate([spoken >> 32, np.arange(len(labels))])
    times = np.concatenate([np.ones(len(spoken)), plain])

    squares, bias_square = np.full(len(vocabulary), 1.0), 1.0
    toxic = labels[bag]
    for _ in range(steps):
        z = np.clip(bias + np.bincount(instance, theta[word], len(bag)), -30, 30)
        chance = times / (1 + np.exp(-z))
        clean = np.exp(-np.bincount(bag, times * np.logaddexp(0, z), len(labels)))
        slope = np.where(toxic, -chance * (clean / np.maximum(1 - clean, 1e-12))[bag], chance)
        gradient = np.bincount(word, slope[instance], len(theta))
        squares += gradient**2
        bias_square += slope.sum() ** 2
        rate = 1 / np.sqrt(squares)
        theta -= rate * gradient
        theta = np.sign(theta) * np.maximum(np.abs(theta) - rate * penalty, 0)
        bias -= slope.sum() / np.sqrt(bias_square)
    used = theta != 0
    return ToxicityModel(vocabulary[used], theta[used], float(bias))


def _block_scores(model: ToxicityModel, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[list[str]]]:
    """Score and offending sentences of each row of a text block."""
    hashes, sentence, row, starts, ends = _sentences(data, bounds)
    weights = model.feature_weights(hashes)
    hit = np.flatnonzero(weights)
    hit = hit[_distinct(sentence[hit], hashes[hit])]
    z = model.bias + np.bincount(sentence[hit], weights[hit], len(row))
    score = -np.expm1(-np.bincount(row, np.logaddexp(0, z), len(bounds) - 1))
    offending: list[list[str]] = [[] for _ in score]
    for i in np.flatnonzero(z > 0):
        offending[row[i]].append(data[starts[i] : ends[i]].tobytes().decode(errors="replace"))
    return score, offending


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every whole text: ``id_col, score, offending``.

    ``score`` is the chance (0 to 1) that at least one sentence is toxic. ``offending`` lists the
    sentences that are more likely toxic than not, in their order. Null and empty texts have no
    sentence: score 0, nothing offending. One row comes back for each row given.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(1)):
                score, offending = _block_scores(shared.value, data, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first : first + len(score)], pa.array(score), pa.array(offending, pa.list_(pa.string()))],
                    [id_col, "score", "offending"],
                )

    rows = docs.select(id_col, F.col(text_col).cast("string").alias("text"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, score double, offending array<string>")


def without_toxic(docs: DataFrame, model: ToxicityModel, least: float = TOXIC_SCORE, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``least``; no shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            scores = [_block_scores(shared.value, data, bounds)[0] for _, data, bounds in text_blocks(batch.column(at))]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) < least))

    return docs.mapInArrow(run, docs.schema)
