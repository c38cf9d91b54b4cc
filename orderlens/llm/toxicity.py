"""Toxicity scores from a recurrent network over all overlapping windows of a text.

Each word is read in two ways: as a whole, and as its sequences of five characters, so
that inflected or compounded words are recognized too. Both inputs state how
strongly the training labels tie the word or sequence to toxic texts. A
bidirectional gated recurrent network with attention pooling scores windows of
words, and the highest window decides. Training is in numpy, on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.recurrent import BidirectionalGru, sigmoid
from orderlens.llm.samples import collected, fold, labelled_texts
from orderlens.llm.word_hashing import LETTERS_DIGITS, Words, mix, text_slices

WINDOW, STEP = 32, 24
SEQUENCE, BITS = 5, 17
_BYTES = 16  # of a word are looked at together


class WordInputs:
    """The distinct words of some texts, with the hashed sequences of characters in each."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts, LETTERS_DIGITS)
        self.hashes, first, self.which = np.unique(words.hashes, return_index=True, return_inverse=True)
        self.word_cells = (self.hashes >> np.uint64(64 - BITS)).astype(np.int64)
        starts = words.starts[first]
        owners, cells = [], []
        owner = np.arange(len(starts))
        while len(starts):  # a word longer than _BYTES goes on in another round
            places = starts[:, None] + np.arange(-1, _BYTES + SEQUENCE - 1)
            inside = places < words.offsets[-1]
            data = words.data[np.minimum(places, len(words.data) - 1)]
            letters = LETTERS_DIGITS.values[data] * inside
            going = np.logical_and.accumulate(letters[:, 1:] != 0, axis=1)
            letters[:, 1:] *= going
            letters[:, 0] = np.where(starts == words.starts[first][owner], 0, letters[:, 0])
            code = np.zeros((len(starts), _BYTES), np.uint64)
            for k in range(SEQUENCE):
                code = code * np.uint64(0x9E3779B97F4A7C15) + letters[:, k:k + _BYTES]
            # A sequence counts if it has a letter after its first place; a short word is one with padding.
            real = np.hstack([np.ones((len(starts), 1), bool), going[:, SEQUENCE - 2:SEQUENCE - 2 + _BYTES - 1]])
            row, place = np.nonzero(real)
            owners.append(owner[row])
            cells.append((mix(code[row, place]) >> np.uint64(64 - BITS)).astype(np.int64))
            longer = going[:, _BYTES]
            starts, owner = starts[longer] + _BYTES, owner[longer]
        owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        order = np.argsort(owner, kind="stable")
        self.cells = np.concatenate(cells)[order] if cells else owner
        self.bounds = np.searchsorted(owner[order], np.arange(len(self.hashes)))

    def features(self, evidence: np.ndarray) -> np.ndarray:
        """Evidence of the word, and the largest and mean evidence of its characters; the last row is padding."""
        found = np.zeros((len(self.hashes) + 1, 3), np.float32)
        if len(self.hashes):
            sequences = evidence[1][self.cells]
            found[:-1, 0] = evidence[0][self.word_cells]
            found[:-1, 1] = np.maximum.reduceat(sequences, self.bounds)
            found[:-1, 2] = np.add.reduceat(sequences, self.bounds) / np.diff(np.append(self.bounds, len(self.cells)))
        return found

    def cells_of_texts(self, texts_at_once: int = 200) -> tuple[np.ndarray, np.ndarray]:
        """The distinct word cells and sequence cells of each text, as ``text << BITS | cell``."""
        sizes = np.diff(np.append(self.bounds, len(self.cells)))
        of_words, of_sequences = [], []
        for low in range(0, len(self.words.counts), texts_at_once):
            first, end = self.words.first[[low, min(low + texts_at_once, len(self.words.counts))]]
            pairs = np.unique(self.words.word_row()[first:end] << 32 | self.which[first:end])
            row, word = pairs >> 32, pairs & 0xFFFFFFFF
            of_words.append(np.unique(row << BITS | self.word_cells[word]))
            count = sizes[word]
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - self.bounds[word], count)
            of_sequences.append(np.unique(np.repeat(row, count) << BITS | self.cells[place]))
        return np.concatenate(of_words), np.concatenate(of_sequences)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of every window; the windows of a text cover all its words."""
        count = np.maximum(1, -(-(self.words.counts - WINDOW) // STEP) + 1) * (self.words.counts > 0)
        row = np.repeat(np.arange(len(count)), count)
        number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        return row, self.words.first[row] + number * STEP

    def read(self, row: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window, the input of each place and whether the text reaches so far."""
        places = start[:, None] + np.arange(WINDOW)
        present = places < self.words.first[row + 1][:, None]
        index = np.where(present, np.append(self.which, 0)[np.where(present, places, 0)], len(self.hashes))
        return index.astype(np.int32), present


@dataclass
class ToxicityModel:
    evidence: np.ndarray
    network: BidirectionalGru
    scale: float = 1.0
    shift: float = 0.0

    def window_logits(self, inputs: WordInputs, row: np.ndarray, start: np.ndarray) -> np.ndarray:
        projected = self.network.projected(inputs.features(self.evidence))
        found = [self.network.logits(projected, *inputs.read(row[i:i + 4096], start[i:i + 4096]))
                 for i in range(0, len(row), 4096)]
        return np.concatenate(found) if found else np.zeros(0, np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """One score for each whole text, from its highest window; a text without words gets that of no evidence."""
        inputs = WordInputs(texts)
        row, start = inputs.windows()
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, row, self.window_logits(inputs, row, start))
        return sigmoid(self.scale * np.where(np.isfinite(best), best, -8.0) - self.shift)


def _evidence(pairs: np.ndarray, labels: np.ndarray, of: np.ndarray) -> np.ndarray:
    """How much more often toxic texts hold each cell than clean ones do, from -1 to 1, among the texts ``of``.

    The logarithm of the ratio moves towards 0 by 1.5 standard errors, so that rare
    words say nothing and the scale does not depend on the number of texts.
    """
    pairs = pairs[of[pairs >> BITS]]
    row, cell = pairs >> BITS, pairs & ((1 << BITS) - 1)
    labels_of = labels[of]
    toxic = np.bincount(cell, weights=labels[row], minlength=1 << BITS)
    clean = np.bincount(cell, weights=1 - labels[row], minlength=1 << BITS)
    ratio = np.log((toxic + 0.5) / (labels_of.sum() + 1)) - np.log((clean + 0.5) / ((1 - labels_of).sum() + 1))
    sure = np.maximum(np.abs(ratio) - 1.5 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)), 0)
    return np.tanh(np.sign(ratio) * sure / 2).astype(np.float32)


def learn_toxicity(texts: list[str], labels: list[int], rounds: int = 16, rescore: int = 8, hidden: int = 8,
                   seed: int = 11) -> ToxicityModel:
    """Fit the network to whole texts of which only some windows are toxic.

    The highest window of each text stands for it, beside a random one of each clean
    text; windows are scored anew after every ``rescore`` rounds. The evidence that a text is trained on comes from
    the other half of the texts, so that no text speaks for itself.
    """
    labels = np.array(labels, float)
    texts = [text or "" for text in texts]
    random = np.random.default_rng(seed)
    network = BidirectionalGru(3, hidden, seed)
    if not 0 < labels.sum() < len(labels):
        network.weights["o"][:] = 0
        return ToxicityModel(np.zeros((2, 1 << BITS), np.float32), network, 0.0, -5.0 if labels.sum() else 5.0)
    inputs = WordInputs(pa.array(texts, pa.string()))
    word_pairs, sequence_pairs = inputs.cells_of_texts()

    def evidence(of: np.ndarray) -> np.ndarray:
        return np.stack([_evidence(word_pairs, labels, of), _evidence(sequence_pairs, labels, of)])

    half = random.permutation(len(labels)) % 2 == 0
    row, start = inputs.windows()
    count = len(inputs.hashes) + 1
    features = np.concatenate([inputs.features(evidence(~half)), inputs.features(evidence(half))])
    index, present = inputs.read(row, start)
    index += np.where(half[row], 0, count).astype(np.int32)[:, None]
    logits = features[:, :2].sum(axis=1)[index].max(axis=1)  # before training: the strongest evidence
    mean = {name: np.zeros_like(value) for name, value in network.weights.items()}
    square = {name: np.zeros_like(value) for name, value in network.weights.items()}
    step, balance = 0, len(labels) / 2 / np.array([(1 - labels).sum(), labels.sum()])
    for number in range(1, rounds + 1):
        order = np.lexsort((logits, row))
        best = order[np.append(row[order][1:] != row[order][:-1], True)]
        other = random.integers(0, len(row), len(best))
        chosen = random.permutation(np.concatenate([best, other[labels[row[other]] == 0]]))
        for low in range(0, len(chosen), 256):
            some = chosen[low:low + 256]
            label = labels[row[some]]
            step += 1
            for name, value in network.gradients(features, index[some], present[some], label, balance[label.astype(int)]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * value
                square[name] = 0.99 * square[name] + 0.01 * value * value
                network.weights[name] -= (0.02 * mean[name] / (1 - 0.9**step)
                                          / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        if number % rescore == 0:
            projected = network.projected(features)
            logits = np.concatenate([network.logits(projected, index[i:i + 4096], present[i:i + 4096])
                                     for i in range(0, len(row), 4096)])
    best = np.full(len(labels), -8.0)
    np.maximum.at(best, row, logits)
    return ToxicityModel(evidence(np.ones(len(labels), bool)), network, 1.0, _best_cut(best, labels, balance))


def _best_cut(logits: np.ndarray, labels: np.ndarray, balance: np.ndarray) -> float:
    """The middle of the cut with the fewest errors, where those on clean texts weigh five times."""
    order = np.argsort(logits)
    ordered, toxic = logits[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(toxic)]) * balance[1]
    errors += 5 * balance[0] * np.concatenate([np.cumsum((1 - toxic)[::-1])[::-1], [0]])
    at = np.flatnonzero(errors == errors.min())
    at = at[len(at) // 2]
    return float((ordered[max(at - 1, 0)] + ordered[min(at, len(ordered) - 1)]) / 2)


@tables.beside_other_columns("doc_id", "text")
def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on); null and empty texts count as clean."""
    docs, schema = tables.with_result_columns(docs, "score double, predicted int")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column(text), 2 << 20):
                part = batch.slice(low, high - low)
                scores = shared.value.scores(part.column(text)).astype(float)
                yield tables.named(tables.append_columns(part, scores, (scores >= 0.5).astype(np.int32)), schema)

    return docs.mapInArrow(run, schema)


def fitted_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 2400) -> ToxicityModel:
    """A model from the labels of four of five folds, ``sample_rows`` of them at most or so."""
    return learn_toxicity(*collected(labelled_texts(docs, labels, "toxic", fold(5) != 0, sample_rows)))


def toxicity_report(spark, folder: str) -> DataFrame:
    """A toxicity score for every text of ``<folder>/documents.parquet``, learned from four of five folds of its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fitted_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")
