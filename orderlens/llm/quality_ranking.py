"""Document quality by pairwise ranking (Bradley-Terry) on the shape of a text.

The chance that one document is preferred to another is the logistic function of the
difference of their scores. Scores are linear in features of the whole text: how
often each kind of character follows another, how often words repeat at once, and
the lengths of words and text. Every labelled text takes part: groups of texts are
fitted in tasks of their own and the weights are averaged. The cut between good and
bad is a quantile of the scores of all labelled texts: as many fall below it as are
labelled bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.samples import fold
from orderlens.llm.word_hashing import SPACED_LOWER, Words, text_buffer, text_slices

#: Kinds of bytes: these marks one by one, then other marks, digits, capitals, small letters, and non-ASCII.
_MARKS = " \n.,!?|#*$%&-:;/\\\"'<>()=@_"
KINDS = len(_MARKS) + 5
_kind = np.full(256, len(_MARKS), np.uint8)
_kind[[ord(c) for c in _MARKS]] = np.arange(len(_MARKS))
_kind[ord("0"):ord("9") + 1] = len(_MARKS) + 1
_kind[ord("A"):ord("Z") + 1] = len(_MARKS) + 2
_kind[ord("a"):ord("z") + 1] = len(_MARKS) + 3
_kind[128:] = len(_MARKS) + 4
GOOD = 0.7  # scores from here on count as good


def shape_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Row ranges of whole texts with the features of each text."""
    for low, high in text_slices(texts):
        part = texts.slice(low, high - low)
        data, offsets = text_buffer(part)
        kinds = _kind[data[offsets[0]:offsets[-1]]].astype(np.int64)
        lengths = np.diff(offsets)
        row = np.repeat(np.arange(high - low), lengths)
        same = row[1:] == row[:-1]
        cells = ((row[:-1] * KINDS + kinds[:-1]) * KINDS + kinds[1:])[same]
        pairs = np.bincount(cells, minlength=(high - low) * KINDS * KINDS).reshape(high - low, -1)
        words = Words(part, SPACED_LOWER)
        count = np.maximum(words.counts, 1)
        repeats = []
        for lag in (1, 2, 3):
            equal = np.zeros(len(words) + 1, np.int64)
            equal[lag + 1:] = np.cumsum((words.hashes[lag:] == words.hashes[:-lag]) & (words.place()[lag:] >= lag))
            repeats.append(np.sqrt((equal[words.first[1:]] - equal[words.first[:-1]]) / count))
        yield low, high, np.column_stack([np.sqrt(pairs / np.maximum(lengths, 1)[:, None]), *repeats,
                                          np.log1p(lengths) / 10, np.log1p(lengths / count) / 5]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; the cut between bad and good lies at :data:`GOOD`."""
        distance = features @ self.weights - self.cut + np.log(GOOD / (1 - GOOD))
        return 1 / (1 + np.exp(-np.clip(distance, -30, 30)))


def learn_quality(texts: list[str], labels: list[int], bad_share: float, steps: int = 1500, seed: int = 5) -> QualityModel:
    """Fit scores to random pairs of a good and a bad text; ``bad_share`` sets the quantile of the cut.

    Without texts of both kinds every text gets the same score, good or bad as all labels are.
    """
    labels = np.array(labels, int)
    features = [found for *_, found in shape_features(pa.array(texts, pa.string()))]
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(bad):
        return QualityModel(np.zeros(KINDS * KINDS + 5, np.float32), 5.0 if len(bad) else -5.0)
    features = np.concatenate(features)
    spread = features.std(axis=0) + 0.02
    scaled = features / spread
    random = np.random.default_rng(seed)
    weights = np.zeros(features.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        better = scaled[random.choice(good, 256)] - scaled[random.choice(bad, 256)]
        miss = 1 / (1 + np.exp(np.clip(better @ weights, -30, 30)))
        gradient = -(miss @ better) / len(better) + 1e-3 * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    scores = scaled @ weights
    share = np.where(labels == 0, bad_share / len(bad), (1 - bad_share) / len(good))
    order = np.argsort(scores)
    below = int(np.searchsorted(np.cumsum(share[order]), bad_share))
    cut = scores[order][min(below, len(order) - 1):][:2].mean()
    return QualityModel((weights / spread).astype(np.float32), float(cut))


@tables.beside_other_columns("doc_id", "text")
def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.7 on); a null text counts as empty."""
    docs, schema = tables.with_result_columns(docs, "score double, predicted int")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, features in shape_features(batch.column(text)):
                scores = shared.value.scores(features).astype(float)
                yield tables.named(tables.append_columns(batch.slice(low, high - low), scores,
                                                         (scores >= GOOD).astype(np.int32)), schema)

    return docs.mapInArrow(run, schema)


def learn_from_all(docs: DataFrame, labels: DataFrame, group_rows: int = 4000) -> QualityModel:
    """Learn from every text of ``docs`` whose ``quality`` in ``labels`` is 0 or 1.

    A hash of ``doc_id`` deals the texts to groups of about ``group_rows``, so the same tables give the same model.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    count, bad = known.agg(F.count("*"), F.count_if(F.col("label") == 0)).first()
    if not 0 < bad < count:
        return learn_quality([], [0] * min(bad, 1), 0.0)
    groups = -(-count // group_rows)
    texts = (docs.select("doc_id", "text").filter("text is not null").repartition(groups, "doc_id")
             .join(known.repartition(groups, "doc_id"), "doc_id").sortWithinPartitions("doc_id", "label", "text"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            labels += batch.column("label").to_pylist()
            if len(texts) >= 2 * group_rows:  # one id on very many rows
                yield from weights(texts, labels)
                texts, labels = [], []
        yield from weights(texts, labels)

    def weights(texts: list[str], labels: list[int]) -> Iterator[pa.RecordBatch]:
        if len(set(labels)) == 2:
            # Whole numbers add up to the same sum in any order.
            found = np.round(learn_quality(texts, labels, 1 - np.mean(labels)).weights.astype(float) * 2**30).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(found), dtype=np.int32), "weight": found * len(texts),
                                              "texts": np.full(len(found), len(texts))})

    fitted = (texts.select("text", "label").mapInArrow(fit, "place int, weight long, texts long").groupBy("place")
              .agg(F.sum("weight") / F.sum("texts") / 2**30).orderBy("place").collect())
    if not fitted:
        return learn_quality([], [0] * int(2 * bad > count), 0.0)
    model = QualityModel(np.array([row[1] for row in fitted], np.float32), 0.0)
    ranked = strengths(docs, model).join(known, "doc_id")
    count, bad = ranked.agg(F.count("*"), F.count_if(F.col("label") == 0)).first()
    around = [max(bad - 0.5, 0) / count, min(bad + 0.5, count) / count]
    return QualityModel(model.weights, float(np.mean(ranked.agg(F.percentile_approx("strength", around, 1_000_000)).first()[0])))


def strengths(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and the unbounded ``strength`` of each text that is not null, before any cut."""
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, features in shape_features(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(low, high - low),
                                                  pa.array((features @ shared.value).astype(float))], ["doc_id", "strength"])

    rows = docs.select("doc_id", "text").filter("text is not null")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, strength double")


def quality_report(spark, folder: str) -> DataFrame:
    """A quality score for every text of ``<folder>/documents.parquet``, learned from three of four folds of its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = learn_from_all(docs, spark.read.parquet(f"{folder}/labels.parquet").filter(fold(4) != 2))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")
