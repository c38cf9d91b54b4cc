"""The corpus pipeline on a small made-up corpus with known survivors."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder: str, texts: dict) -> None:
    """Documents, with labels by which every text with "vile" in it is toxic, and one benchmark item."""
    rows = [(doc_id, text, "en", "made up", len(text or "")) for doc_id, text in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, int("vile" in (text or ""))) for doc_id, text in texts.items()]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    item = " ".join(f"exam{i}" for i in range(12))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_known_documents_survive(spark, scratch):
    draw = random.Random(1)
    words = lambda count: " ".join(f"{draw.choice('bcdfgh')}{draw.choice('aeiou')}{draw.choice('lmnrst')}{draw.choice('aeiou')}" for _ in range(count))
    texts = {number: words(60) for number in range(200)}
    toxic = {number: " ".join(["vile scum", words(20), "you vile scum", words(20), "vile"]) for number in range(200, 280)}
    passage = words(50)
    texts |= toxic | {
        300: texts[0], 301: texts[1] + " more", 302: words(30) + " " + passage, 303: passage + " " + words(30), 304: passage,
        305: words(20) + " " + " ".join(f"exam{i}" for i in range(12)), 306: None, 307: "", 308: "tiny"}
    write_corpus(spark, scratch, texts)

    kept, docs = {}, spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, scratch), name)
        kept[name] = {row.doc_id for row in docs.select("doc_id").collect()}
        if name == "repeated_passages":
            left = {row.doc_id: row.text for row in docs.collect()}
    expected = set(texts) - set(toxic)
    assert kept["toxicity"] == expected
    expected -= {300, 301}
    assert kept["near_duplicates"] == expected
    expected -= {304}
    assert kept["repeated_passages"] == expected
    assert left[302].split() == texts[302].split()[:30] and left[303].split() == texts[303].split()[50:] and left[306] is None
    expected -= {305}
    assert kept["decontamination"] == expected == kept["packing"]


def test_no_documents(spark, scratch):
    write_corpus(spark, scratch, {})
    assert corpus_pipeline.run(spark, scratch).collect() == []
