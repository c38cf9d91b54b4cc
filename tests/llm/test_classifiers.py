"""Language, quality and toxicity on held-out documents of the test tables, and their odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import language_id, quality_ranking, toxicity
from orderlens.llm.recurrent import BidirectionalGru, sigmoid


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def held_out_accuracy(found, truth, column, predicted):
    both = found.join(truth.where(F.col(column).isNotNull()), "doc_id").where("held_out")
    return both.groupBy(column).agg(F.avg((F.col(column) == F.col(predicted)).cast("int"))).agg(F.min(F.col("avg(CAST((" + column + " = " + predicted + ") AS INT))"))).first()[0]


def test_languages(spark, folder):
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    assert held_out_accuracy(language_id.language_report(spark, folder), truth, "lang", "lang_pred") > 0.97


def test_quality(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert held_out_accuracy(quality_ranking.quality_report(spark, folder), labels, "quality", "predicted") > 0.95


def test_quality_learns_from_every_label(spark):
    # Made-up texts: the bad ones are digits, each longer than the one before.
    rows = [(i, "7 " * (i + 5) if i % 4 == 0 else "Plain words of prose. " * (i % 9 + 1), int(i % 4 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.select("doc_id", "quality")
    model = quality_ranking.learn_from_all(docs.select("doc_id", "text"), labels, group_rows=50)
    again = quality_ranking.learn_from_all(docs.select("doc_id", "text").repartition(7), labels.repartition(3), group_rows=50)
    assert (model.weights == again.weights).all() and model.cut == again.cut
    found = quality_ranking.score_quality(docs, model)
    assert found.where("predicted = 0").count() == 100 and found.where("predicted <> quality").count() == 0


def test_toxicity(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert held_out_accuracy(toxicity.toxicity_report(spark, folder), labels, "toxic", "predicted") > 0.85


def test_texts_without_words_or_labels(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (2, "12 !"), (3, "漢字"), (4, "a" * 50_000)], "doc_id long, text string")
    model = toxicity.learn_toxicity([], [])
    assert [r.predicted for r in toxicity.score_toxicity(docs, model).collect()] == [0] * 5
    assert quality_ranking.score_quality(docs, quality_ranking.learn_quality([], [], 0.0)).count() == 5
    known = docs.withColumn("lang", F.lit("xx"))
    languages = language_id.identify_languages(docs, language_id.learn_languages(known, F.lit(True)))
    assert [r.lang_pred for r in languages.orderBy("doc_id").collect()] == ["und", "und", "und", "xx", "xx"]


def test_network_gradients_match_finite_differences():
    draw = np.random.default_rng(0)
    network = BidirectionalGru(3, 4, 1)
    network.weights = {name: value.astype(float) for name, value in network.weights.items()}
    features, index = draw.normal(size=(20, 3)), draw.integers(0, 20, (6, 5))
    present = np.arange(5) < draw.integers(1, 6, 6)[:, None]
    labels = draw.integers(0, 2, 6).astype(float)

    def loss():
        chance = sigmoid(network.logits(network.projected(features), index, present))
        return -np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance))

    gradients = network.gradients(features, index, present, labels, np.ones(6))
    for name, value in network.weights.items():
        at = tuple(draw.integers(0, size) for size in value.shape)
        before = value[at]
        value[at] = before + 0.01
        above = loss()
        value[at] = before - 0.01
        slope = (above - loss()) / 0.02
        value[at] = before
        assert abs(slope - gradients[name][at]) < 1e-3
