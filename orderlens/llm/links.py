"""Groups of linked rows: components of a link table, and groups cut into cells that fit one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpoint_root

_WORDS = 1 << 18


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates two steps until only stars are left: each node's larger neighbours,
    then its smaller ones, are linked to the smallest node it knows. The number
    of rounds grows with the logarithm of a component's size. Minima are
    aggregated before they are shuffled, so a node may have any number of links.
    """
    checkpoint_root(links.sparkSession)
    stars = _downward(links.select("a", "b")).checkpoint()
    while _unsettled(stars):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = _downward(both.filter("b > a").join(least, "a").select("b", "least"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select("b", "least").union(least)
        stars = _downward(smaller).checkpoint()
    roots = stars.select("b").distinct()
    return stars.union(roots.select("b", "b")).toDF("node", "component")


def _unsettled(links: DataFrame) -> int:
    """How many nodes of downward ``links`` have two smaller neighbours, or a smaller and a larger one."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        links.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.agg(F.count_if(F.expr("down > 1 or down = 1 and up = 1"))).first()[0]


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    a, b = links.columns
    return links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def component_labels(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of the component of each of the rows 0 .. count - 1 under the links (a, b)."""
    labels = np.arange(count)
    while True:
        least = np.minimum(labels[a], labels[b])
        after = labels.copy()
        np.minimum.at(after, labels[a], least)
        np.minimum.at(after, labels[b], least)
        after = after[after]
        if np.array_equal(after, labels):
            return labels
        labels = after


def in_cells(members: DataFrame, group: str, member: str, limit: int, parts: int, weight: str = "1",
             once: bool = False) -> DataFrame:
    """The groups of two or more ``members``, in cells such that any two rows of a group share one.

    A group of up to ``limit`` rows is one cell. A larger one is cut into blocks
    and has a cell for each two blocks, so a cell never holds more than about
    ``2 * limit`` rows, or of the sum of ``weight``. Adds ``block``, ``across`` (the cell compares two
    blocks), ``cell`` and ``part``, by which cells are dealt to tasks. With ``once``,
    only the smallest of the groups that have the same members is kept; most groups may then have one row,
    and such rows are dropped before they are shuffled.
    """
    checkpoint_root(members.sparkSession)
    # A checkpoint lets the join below split the rows of one very large group over several tasks.
    same = [F.bit_xor(F.xxhash64(member, F.lit(seed))).alias(f"_same_{seed}") for seed in range(2 if once else 0)]
    sizes = members.groupBy(group).agg(F.count("*").alias("_count"), F.sum(F.expr(weight)).alias("_weight"), *same).filter("_count > 1")
    if once:
        sizes = sizes.groupBy("_count", "_weight", "_same_0", "_same_1").agg(F.min(group).alias(group))
    sizes = sizes.select(group, F.ceil(F.least("_weight", limit * F.col("_count")) / limit).cast("int").alias("_blocks")).checkpoint()
    cut = (_mostly_among(members, sizes, group) if once else members).join(sizes, group)
    cut = cut.withColumn("block", F.pmod(F.xxhash64(member, F.lit(7)), F.col("_blocks")).cast("int"))
    cut = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    cell = F.xxhash64(group, F.least("block", "_other"), F.greatest("block", "_other"))
    return (cut.withColumn("cell", cell).withColumn("across", F.col("block") != F.col("_other"))
            .withColumn("part", F.pmod(F.xxhash64("cell"), F.lit(parts)).cast("int")).drop("_blocks", "_other"))


def _mostly_among(rows: DataFrame, kept: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose value in ``column`` is not in ``kept``; all others stay.

    The values in ``kept`` set bits in at most ``_WORDS`` numbers, so every task can hold them, however many values there are.
    """
    place = F.xxhash64(column, F.lit(11))
    word, bit = F.pmod(place, F.lit(_WORDS)), F.shiftrightunsigned(place, 58).cast("int")
    bits = kept.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    return (rows.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(bits), "_word")
            .where(F.getbit("_bits", F.col("_bit")) == 1).drop("_word", "_bit", "_bits"))


def segments(ordered: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values."""
    if not len(ordered):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, [len(ordered)]])
