"""Mixing sources to target weights by balanced sampling with the cube method.

A source that should give r times its words gives each document floor(r) times, and a
sample of its documents once more. Every document starts with the same chance,
the fraction of r. The chances of three documents at a time are then moved along the
one direction that changes neither their expected words nor their expected number,
until one of them is certain. So at most two documents of a run stay open.

Runs of one source fly side by side, and what they leave open flies again. Of the last
two documents of a source, the mix takes the first words only, as many as their chance
says. So each source gives its target to the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.links import segments
from orderlens.operators.ranking import with_equal_count_buckets

WORD = r"[^\x20\x09-\x0D]+"
_NEARLY = 1e-9


@tables.beside_other_columns("doc_id", "source", "size")
def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, run_rows: int = 20_000) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``taken``, the words that the mix takes of each document.

    ``size`` holds the words of a document. Sources in code point order, a null
    source last, weigh ``weights`` in turn and share the words of all of them. No
    target exceeds ``most`` times its source's size; the rest is shared again by weight.
    ``taken`` is a whole number of times ``size``, at most ``most``; only two
    documents of a source may also give a part of their words.

    A null size counts as 0, a document without words gives none. Repeated rows
    are separate documents. The choice depends on ``doc_id`` and ``size`` alone, so
    reruns agree; documents that share both may swap their places. Null ids are
    allowed, and other columns pass through.
    """
    docs = docs.withColumn("size", F.coalesce(F.col("size").cast("long"), F.lit(0)))
    plan = source_targets(docs, weights, most)
    largest = plan.agg(F.max("documents")).first()[0]
    if largest is None:
        return docs.selectExpr("*", "size as source_size", "cast(size as double) as target", "size as taken")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    left = (docs.withColumn("_source", _named("source")).join(plan, "_source").withColumn("_copies", copies)
            .withColumn("_chance", F.col("_copies") - F.floor("_copies")))
    runs, most_runs, done = F.ceil(F.col("documents") / run_rows), -(-largest // run_rows), []
    while True:
        flown = tables.materialize(_flown(left, runs), "mixing-flight")
        if most_runs == 1:
            break
        done.append(flown.filter("_chance in (0, 1)"))
        # A run leaves two documents at most, which tells how many runs the next flight needs.
        left, runs, most_runs = flown.filter("_chance not in (0, 1)"), F.ceil(2 * runs / run_rows), -(-2 * most_runs // run_rows)
    taken = F.col("size") * F.floor("_copies") + F.round(F.col("size") * F.col("_chance")).cast("long")
    return reduce(DataFrame.unionByName, done, flown).select(*docs.columns, "source_size", "target", taken.alias("taken"))


def _named(source: str):
    """A key that is never null, so that documents without a source find theirs."""
    return F.when(F.col(source).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source).cast("string")))


def source_targets(docs: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``_source, number, documents, source_size, target`` of each source."""
    sources = docs.groupBy(_named("source").alias("_source")).agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    sources = tables.materialize(sources, "mixing-sources")
    # With as many buckets as sources, a source's bucket is its place; the null source has the greatest key.
    ranked = with_equal_count_buckets(sources, "_source", {"number": (F.col("_source") == "").cast("long")}, max(1, sources.count()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = tables.materialize(ranked.withColumn("weight", weight.cast("decimal(38,0)")), "mixing-weights")
    total, every = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    rest, open_weight, before = total or 0, int(every or 1), None
    while before != (rest, open_weight):
        before = rest, open_weight
        full = F.expr(f"{most} * source_size * cast({open_weight} as decimal(19, 0)) < {rest} * weight")
        held, weight = ranked.filter(full).agg(F.sum("source_size"), F.sum("weight")).first()
        rest, open_weight = (total or 0) - most * (held or 0), int(every or 1) - int(weight or 0)
    target = F.when(full, (most * F.col("source_size")).cast("double")).otherwise(
        F.col("weight").cast("double") * float(rest) / float(open_weight))
    return ranked.select("_source", "number", "documents", "source_size", target.alias("target"))


def _flown(docs: DataFrame, runs) -> DataFrame:
    """``docs`` after one flight, each source cut into ``runs``."""
    mixed = F.xxhash64("doc_id", "size")
    draw = F.shiftrightunsigned(mixed, 11) / F.lit(float(2 ** 53))
    placed = docs.withColumns({"_run": F.pmod(F.xxhash64("doc_id", F.lit("run")), runs), "_draw": draw})
    ordered = placed.repartition(tables.shuffle_partitions(docs), "number", "_run").sortWithinPartitions(
        "number", "_run", "_draw", "doc_id", "size")
    return ordered.mapInArrow(_flight, ordered.schema).drop("_run", "_draw")


def _flight(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fly each run; its open documents wait for the next batch, so a run may have any length."""
    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if waiting is not None:
            batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
        number, run = (batch.column(c).to_numpy() for c in ("number", "_run"))
        bounds = np.union1d(segments(number), segments(run))
        sizes, draws, chances = (batch.column(c).to_pylist() for c in ("size", "_draw", "_chance"))
        still = []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            still = fly(sizes, chances, draws, low, high)
        batch = batch.set_column(batch.schema.get_field_index("_chance"), "_chance", pa.array(chances, pa.float64()))
        stays = np.zeros(len(sizes), bool)
        stays[still] = True
        waiting = batch.filter(pa.array(stays)) if still else None
        yield batch.filter(pa.array(~stays))
    if waiting is not None:
        yield waiting


def fly(sizes: list[int], chances: list[float], draws: list[float], low: int, high: int) -> list[int]:
    """Move the chances of the documents low .. high - 1 until at most two are open, and return those.

    For sizes a, b and c, the direction (b - c, c - a, a - b) keeps both sums. How
    far it can go either way decides the odds of the two ways, which keeps each chance fair.
    """
    still: list[int] = []
    for newest in range(low, high):
        if not 0 < chances[newest] < 1:
            continue
        still.append(newest)
        if len(still) < 3:
            continue
        a, b, c = (sizes[i] for i in still)
        moves = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        ahead = min((1 - chances[i] if m > 0 else chances[i]) / abs(m) for i, m in zip(still, moves) if m)
        back = min((chances[i] if m > 0 else 1 - chances[i]) / abs(m) for i, m in zip(still, moves) if m)
        step = ahead if draws[newest] * (ahead + back) < back else -back
        for i, move in zip(still, moves):
            chance = chances[i] + step * move
            chances[i] = 0.0 if chance < _NEARLY else 1.0 if chance > 1 - _NEARLY else chance
        still = [i for i in still if 0 < chances[i] < 1]
    return still


def mix_report(spark, folder: str) -> DataFrame:
    """The words that a mix with weights 5, 2 and 1 takes of each document of ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = docs.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")
