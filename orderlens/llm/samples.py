"""Bounded samples of labelled texts for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def balanced(rows: DataFrame, label: str, limit: int) -> DataFrame:
    """About ``limit`` of the ``rows``, as many from each value of ``label`` as there are, up to an equal share.

    A hash of ``doc_id`` picks the rows, so the same table gives the same sample.
    """
    counts = {row[0]: row[1] for row in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    picked = (F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) / 1_000_000)
    shares = [F.lit(x) for value, n in counts.items() for x in (value, min(1.0, limit / len(counts) / n))]
    return rows.filter(picked < F.create_map(*shares)[F.col(label)])


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column, limit: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``limit`` documents for which ``learn`` holds."""
    known = labels.filter(learn & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    # The sample has a fixed size, so it may be broadcast.
    chosen = F.broadcast(balanced(known, "label", limit))
    return docs.select("doc_id", "text").filter("text is not null").join(chosen, "doc_id").select("text", "label")


def collected(sample: DataFrame) -> tuple[list[str], list[int]]:
    """The sampled texts and labels in an order that does not depend on the partitions."""
    rows = sorted((row["label"], row["text"]) for row in sample.collect())
    return [text for _, text in rows], [label for label, _ in rows]
