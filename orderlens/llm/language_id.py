"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed three-byte sequences of its lower-cased
letters, of length one. Each language has a few centroids from spherical k-means,
as one language may hold several kinds of text. The language of the centroid with
the largest cosine wins. A text farther from it than nearly all training texts are
from theirs is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.samples import balanced, fold
from orderlens.llm.word_hashing import text_buffer, text_slices

FEATURES = 4096
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    owner: np.ndarray       # the language of each centroid
    centroids: np.ndarray   # one row each, of length one
    weights: np.ndarray     # inverse document frequencies
    least_cosine: np.ndarray  # of each language; nearly all training texts reach it

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest language, its cosine and whether it is close enough."""
        cosines = weighted(counts, self.weights) @ self.centroids.T
        nearest = cosines.argmax(axis=1)
        best = np.clip(cosines[np.arange(len(counts)), nearest], 0, 1)
        language = self.owner[nearest]
        return language, best, best >= self.least_cosine[language]


_letters = np.full(256, ord(" "), np.uint32)
_letters[128:] = np.arange(128, 256)
_letters[ord("a"):ord("z") + 1] = _letters[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def sequence_counts(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Row ranges of whole texts with the number of each hashed three-byte sequence in each text."""
    for first, last in text_slices(texts):
        for low in range(first, last, 512):
            high = min(low + 512, last)
            data, offsets = text_buffer(texts.slice(low, high - low))
            letters = _letters[data[offsets[0]:offsets[-1]]]
            count = max(len(letters) - 2, 0)
            code = letters[:count] * np.uint32(0x9E3779B1) + letters[1:count + 1] * np.uint32(0x85EBCA77)
            code = (code + letters[2:count + 2] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
            lengths = np.diff(offsets)
            row = np.repeat(np.arange(high - low), lengths)[:count]
            inside = np.repeat(offsets[1:] - offsets[0], lengths)[:count] > np.arange(count) + 2
            cells = row[inside] * FEATURES + code[inside]
            yield low, high, np.bincount(cells, minlength=(high - low) * FEATURES).reshape(-1, FEATURES)


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts.astype(np.float32)) * weights.astype(np.float32)
    return vectors / np.maximum(np.sqrt((vectors * vectors).sum(axis=1, keepdims=True)), 1e-9)


def learn_languages(docs: DataFrame, learn: Column, sample_rows: int = 2000, clusters: int = 4) -> LanguageModel:
    """Fit a model to the ``text`` and non-null ``lang`` of the documents for which ``learn`` holds.

    Document frequencies count all of these documents. The centroids come from
    about ``sample_rows`` of them, as many from each language.
    """
    known = docs.filter(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for low, high, counts in sequence_counts(batch.column(0)):
                total += (counts > 0).sum(axis=0)
                rows += high - low
        yield pa.RecordBatch.from_arrays([pa.array([np.append(total, rows)], pa.list_(pa.int64()))], names=["found"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, counts in sequence_counts(batch.column(1)):
                values = tables.packed(counts.astype(np.uint32).ravel(), np.arange(high - low + 1) * FEATURES)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), values],
                                                 names=["lang", "counts"])

    found = (known.select("text").mapInArrow(frequencies, "found array<long>")
             .select(F.posexplode("found").alias("feature", "n")).groupBy("feature").agg(F.sum("n").alias("n")).collect())
    document_counts = np.zeros(FEATURES + 1)
    for row in found:
        document_counts[row["feature"]] = row["n"]
    weights = np.log((1 + document_counts[-1]) / (1 + document_counts[:-1])) + 0.1
    sample = balanced(known, "lang", sample_rows).select("lang", "text").mapInArrow(vectors, "lang string, counts binary")
    rows = sorted((row["lang"], bytes(row["counts"])) for row in sample.collect())
    languages = sorted({lang for lang, _ in rows}) or [UNDETERMINED]
    owner, centroids, least = [], [], []
    for number, language in enumerate(languages):
        own = [np.frombuffer(counts, np.uint32) for lang, counts in rows if lang == language]
        points = weighted(np.array(own).reshape(-1, FEATURES), weights)
        centers, cosines = _spherical_k_means(points, clusters) if len(points) else (np.zeros((1, FEATURES)), np.ones(1))
        owner += [number] * len(centers)
        centroids.append(centers)
        least.append(np.quantile(cosines, 0.005))
    return LanguageModel(languages, np.array(owner), np.concatenate(centroids).astype(np.float32), weights, np.array(least))


def _spherical_k_means(points: np.ndarray, clusters: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length one, and the cosine of each point with its nearest; starts from far-apart points."""
    centers = points[:1]
    while len(centers) < min(clusters, len(points)):
        centers = np.vstack([centers, points[(points @ centers.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (points @ centers.T).argmax(axis=1)
        sums = np.array([points[nearest == c].sum(axis=0) if (nearest == c).any() else centers[c]
                         for c in range(len(centers))])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centers, (points @ centers.T).max(axis=1)


@tables.beside_other_columns("doc_id", "text")
def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``accepted``.

    A null text, or one without any letter, is ``und`` with score 0 and not
    accepted. ``accepted`` is false for texts too far from every centroid; they
    still name the nearest language. Other columns pass through.
    """
    docs, _ = tables.with_result_columns(docs, "lang_pred string, score double, accepted boolean")
    docs = docs.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    schema = tables.with_result_columns(docs, "lang_pred string, score double, accepted boolean")[1]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for low, high, counts in sequence_counts(batch.column(text)):
                language, score, close = model.predict(counts)
                names = pa.array([model.languages[i] for i in language], pa.string())
                yield tables.named(tables.append_columns(batch.slice(low, high - low), names,
                                                         pa.array(score, pa.float64()), pa.array(close)), schema)

    found = docs.mapInArrow(run, schema)
    letters = F.col("_letters")
    return found.withColumns({"lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNDETERMINED),
                              "score": F.when(letters, F.col("score")).otherwise(0.0),
                              "accepted": letters & F.col("accepted")}).drop("_letters")


def language_report(spark, folder: str) -> DataFrame:
    """The language of every text of ``<folder>/documents.parquet``, learned from three of four folds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_languages(docs.select("doc_id", "text", "lang"), fold(4) != 2)
    held_out = F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out")
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out, "lang_pred", "score", "accepted")
