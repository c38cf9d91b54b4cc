"""Columns that an operator does not know pass through unchanged, whatever their names; ids may be text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.llm import (benchmark_overlap, embedding_links, language_id, mixing, quality_ranking, repeated_passages, shingle_links,
                           toxicity, url_rules, vector_codes)

NAMES = ["_row", "_group", "_part", "_letters", "_shingles", "_component", "_root", "_copies", "a.b", "a`b"]
LONG = " ".join(f"w{i}" for i in range(60))
TEXTS = ["one short text", LONG, LONG + " end", None, "", "one short text"]


def operators(items):
    languages = lambda docs: language_id.learn_languages(docs.withColumn("lang", F.lit("xx")), F.lit(True))
    return {
        "languages": lambda d: language_id.identify_languages(d, languages(d.select("doc_id", "text"))),
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.learn_toxicity([], [])),
        "quality": lambda d: quality_ranking.score_quality(d, quality_ranking.learn_quality([], [], 0.0)),
        "passages": repeated_passages.remove_repeated_passages,
        "similar": shingle_links.link_similar_documents,
        "one of each": shingle_links.keep_one_of_each_group,
        "benchmark": lambda d: benchmark_overlap.find_benchmark_overlap(d, items),
        "clean": lambda d: benchmark_overlap.remove_contaminated(d, items),
        "urls": lambda d: url_rules.filter_urls(d.withColumnsRenamed({"doc_id": "page_id", "text": "url"})),
        "mix": lambda d: mixing.mix_sources(d.withColumns({"source": F.lit("s"), "size": F.length("text")})),
        "codes": lambda d: vector_codes.compress_vectors(d.withColumnRenamed("doc_id", "vec_id").withColumn("embedding", F.expr("array(1d, 2d)")))[0],
    }


@pytest.mark.parametrize("name", operators(None))
def test_other_columns_stay(spark, name):
    rows = [(f"id{number}", text, *[f"{column}{number}" for column in NAMES]) for number, text in enumerate(TEXTS)]
    columns = ["doc_id", "text", *NAMES]
    schema = ", ".join("`" + column.replace("`", "``") + "` string" for column in columns)
    items = spark.createDataFrame([(1, "no such passage")], "item_id long, text string")
    found = operators(items)[name](spark.createDataFrame(rows, schema).repartition(2))
    assert [c for c in found.columns if c in NAMES] == NAMES
    kept = sorted(tuple(row[found.columns.index(column)] for column in NAMES) for row in found.collect())
    expected = sorted(row[2:] for row in rows)
    assert kept == expected if name != "one of each" else set(kept) < set(expected) and len(kept) == 4


def test_vectors_may_have_text_ids(spark):
    rows = [("b", [1.0, 0.0], 1), ("a", [1.0, 0.01], 1), ("c", [0.0, 1.0], 1), (None, [1.0, 0.0], 1)]
    found = embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id string, embedding array<double>, label int")).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found} == {
        ("a", 1, "a", True), ("b", 1, "a", False), ("c", 0, "c", True), (None, 0, None, True)}
