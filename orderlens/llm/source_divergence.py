"""How far the word use of each source departs from the other sources of its language.

Each document becomes an exact sparse vector of term counts. A task sums those vectors
by language and source before anything is shuffled, so only one row for each term and
source leaves it, whatever the number of documents. The vocabulary of a language stays
a distributed table: it may have any size.

Word shares are whole numbers of billionths, and two shares p and q diverge by
floor((p - q)^2 / q). Comparing two sources over a whole vocabulary touches only
terms that one of them uses: for all others the divergence is the same number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.word_hashing import Alphabet, Words, text_slices

#: Runs of ASCII letters and any non-ASCII characters, in lower case.
LETTERS = Alphabet(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), fold_case=True)
_SHARE = "1 + (cast(1000000000 as decimal(10, 0)) * (count + 1)) div (total + terms)"
_DIVERGENCE = "(p - q) * (p - q) div q"


def source_divergence(docs: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Ranked ``item`` rows with a ``value`` for each ``lang`` and ``source`` of ``docs``.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z as a-z. A
    language keeps the terms of at least ``min_documents`` of its documents.
    Rows of the ``part`` "pair" hold the divergence from every other source of
    the language. Those of the part "term" name the terms that the source uses more
    than its language does, up to ``top_terms`` of them. Equal values rank by the
    item's UTF-8 bytes.

    A null text, language or source counts as empty. A source without terms is
    compared all the same; where a language keeps no term, all values are 0.
    Repeated rows count each time. Other columns have no effect.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups = docs.select("lang", "source").distinct()
    counts = tables.materialize(_term_counts(docs, min_documents), "term-counts")

    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("count"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("total"))
    overall = kept.join(sizes, "lang").select("lang", "term", F.expr(_SHARE).alias("q"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = tables.materialize(
        groups.join(totals, ["lang", "source"], "left").join(sizes.select("lang", "terms"), "lang", "left")
        .fillna(0, ["total", "terms"])
        .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "term-groups")
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "number", "term", F.expr(_SHARE).alias("p"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.join(overall, ["lang", "term"]).filter("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_DIVERGENCE).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    pairs = _pair_values(shares, groups).withColumn("rank", F.row_number().over(order))
    return pairs.unionByName(terms)


def _term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """``lang, source, term, count`` for the kept terms that each source uses."""
    summed = (docs.select("lang", "source", "text")
              .mapInArrow(_summed_vectors, "lang string, source string, term string, count long, documents long")
              .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    summed = tables.materialize(summed, "summed-vectors")
    kept = summed.groupBy("lang", "term").agg(F.sum("documents").alias("n")).filter(F.col("n") >= min_documents)
    return summed.join(kept, ["lang", "term"]).select("lang", "source", "term", "count")


def _summed_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The count vectors of the documents of each language and source, summed over a few megabytes of text.

    Spark adds these sums up in the same task, so small slices cost little and keep the process small.
    """
    for batch in batches:
        for first, end in text_slices(batch.column("text")):
            docs = batch.slice(first, end - first)
            words = Words(docs.column("text"), LETTERS)
            terms = words.spelled().dictionary_encode()
            size = max(1, len(terms.dictionary))
            cells, counts = np.unique(words.word_row() * size + terms.indices.to_numpy(), return_counts=True)
            lang, source = (docs.column(c).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            sums, cell, documents = np.unique(group[cells // size] * size + cells % size, return_inverse=True, return_counts=True)
            total = np.zeros(len(sums), np.int64)
            np.add.at(total, cell, counts)
            group, term = sums // size, sums % size
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary))),
                 terms.dictionary.take(pa.array(term)), pa.array(total), pa.array(documents)],
                names=["lang", "source", "term", "count", "documents"])


def _pair_values(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of each source from every other one of its language, summed over the kept terms."""
    unused = groups.withColumn("count", F.lit(0)).filter("terms > 0").select("lang", "number", F.expr(_SHARE).alias("p"))
    unused = unused.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("number", "p")))["p"].alias("unused"))
    users = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "p")).alias("u"))
    users = users.join(unused, "lang").select("lang", F.col("u.number").alias("numbers"), F.col("u.p").alias("shares"), "unused")
    sums = (users.mapInArrow(_summed_divergence, "lang string, number int, other int, value long")
            .groupBy("lang", "number", "other").agg(F.sum("value").alias("value")))
    # One row for each two sources of a language is the report itself, so this join makes nothing that is dropped.
    others = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    both = groups.select("lang", "source", "number").join(others, "lang").filter("number != other")
    return both.join(sums, ["lang", "number", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))


def _summed_divergence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        lang = batch.column("lang").dictionary_encode()
        for code, name in enumerate(lang.dictionary.to_pylist()):
            rows = batch.filter(pa.array(lang.indices.to_numpy() == code))
            unused = rows.column("unused")[0].values.to_numpy()
            step = max(1, 1_000_000 // len(unused) ** 2)
            for low in range(0, len(rows), step):
                some = rows.slice(low, step)
                term = np.repeat(np.arange(len(some)), some.column("numbers").value_lengths().to_numpy())
                value = pair_divergence(term, some.column("numbers").flatten().to_numpy(),
                                        some.column("shares").flatten().to_numpy(), unused)
                sums[name] = sums[name] + value if name in sums else value
    for name, value in sums.items():
        number, other = np.indices(value.shape, np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * value.size, pa.string()), pa.array(number.ravel()), pa.array(other.ravel()), pa.array(value.ravel())],
            names=["lang", "number", "other", "value"])


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def pair_divergence(term: np.ndarray, source: np.ndarray, share: np.ndarray, unused: np.ndarray) -> np.ndarray:
    """The summed divergence of each source (row) from each other (column) over the terms 0 .. max(term).

    ``term``, ``source`` and ``share`` list who uses which term how much;
    ``unused`` has the share that a source gives to a term it does not use.
    """
    terms = term.max() + 1
    shares = np.tile(unused, (terms, 1))
    shares[term, source] = share
    absent = np.ones(shares.shape, bool)
    absent[term, source] = False
    value = (absent.T.astype(np.int64) @ absent) * divergence(unused[:, None], unused[None, :])
    np.add.at(value, source, divergence(share[:, None], shares[term]))
    np.add.at(value.T, source, np.where(absent[term], divergence(unused[None, :], share[:, None]), 0))
    return value


def divergence_report(spark, folder: str) -> DataFrame:
    """Divergence of all sources of ``<folder>/documents.parquet``."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
