"""Similarity join of documents on word shingles, with an R-tree over count vectors.

1. Each text becomes a sketch: the number of its distinct shingles, a fingerprint
   of their set, a count vector and some keys. Texts with equal sets are one
   class from here on.
2. The keys deal the classes to tasks. They are the first shingles of the set in
   one order that holds for all sets, so many that two sets without a common key
   cannot be similar enough: no pair is missed. In a task, :mod:`count_tree`
   finds the pairs whose counts allow the needed overlap.
3. Such pairs form small families. Their texts are read again, once for each class,
   and exact intersections decide.

No step lists all pairs of a group: tasks return one link for each class, to the
smallest class that it is connected with. Families are cut into cells by the length of
their texts, and a task holds one cell at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.count_tree import surviving_pairs
from orderlens.llm.links import component_labels, connected_components, in_cells, segments
from orderlens.llm.word_hashing import SPACED_LOWER, Windows, Words, mix, text_slices

GROUPS = 256
_COMMON_KEY = 1 << 62
PROBED, COMMON = 4096, 8  # a shingle in so many of the probed texts is a key only if the rarer ones do not suffice
_MOST = np.iinfo(np.uint16).max
_SLICE = 1 << 20  # bytes of text whose shingles are hashed at once


@tables.beside_other_columns("doc_id", "text")
def link_similar_documents(docs: DataFrame, percent: int = 80, shingle: int = 5, limit: int = 2048) -> DataFrame:
    """``docs`` with ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    Words are separated by ASCII white space, and A-Z count as a-z. A document's
    set holds its distinct runs of ``shingle`` words; a shorter text is one run.
    Two documents link if the intersection of their sets is at least ``percent``
    hundredths of their union. A null text or one without words links with
    nothing. Repeated rows are linked copies. A row without ``doc_id`` may connect
    others; its component is null if no member has an id. Other columns pass through.
    """
    docs, _ = tables.with_result_columns(docs, "n_shingles long, component_id long")
    return _grouped(docs, percent, shingle, limit).select(
        *docs.columns, F.coalesce("_shingles", F.lit(0)).alias("n_shingles"),
        F.when(F.col("_shingles").isNull(), F.col("doc_id")).otherwise(F.col("_component")).alias("component_id"))


def _grouped(docs: DataFrame, percent: int, shingle: int = 5, limit: int = 2048) -> DataFrame:
    """``docs`` with ``_row``, a hash of id and text, and what is known of each row's group.

    ``_root`` names the group and ``_chosen`` is the ``_row`` of its smallest
    ``doc_id``. Rows without words have no group: all but ``_row`` is null.
    """
    parts = tables.shuffle_partitions(docs)
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    texts = keyed.select("_row", "text")
    common = _common_shingles(docs, shingle)
    sketches = tables.materialize(
        keyed.select("_row", "doc_id", "text").mapInArrow(
            _sketching(percent, shingle, common), _sketch_schema(docs)), "sketches")
    classes = tables.materialize(
        sketches.filter("n_shingles > 0").groupBy("set_id").agg(F.min(F.struct("_row", "n_shingles", "counts", "keys")).alias("s"))
        .select("set_id", "s.*"), "classes")

    keys = classes.select("set_id", F.explode("keys").alias("key"))
    met = in_cells(keys, "key", "set_id", limit, parts, once=True).select("set_id", "key", "cell")
    met = met.join(classes.select("set_id", "n_shingles", "counts"), "set_id")
    likely = tables.by_cell(met, "cell", parts, _bounding(percent), "a long, b long", most=8192)
    families = connected_components(likely).withColumnsRenamed({"node": "set_id", "component": "family"})

    # A text of usual length weighs 1.
    families = families.join(classes.select("set_id", "_row", (1 + F.col("n_shingles") / 512).cast("long").alias("weight")), "set_id")
    families = tables.materialize(families, "families")
    chosen = families.join(texts, "_row").select("_row", "text").dropDuplicates(["_row"])
    compared = in_cells(families, "family", "set_id", max(1, limit // 2), parts, "weight").join(chosen, "_row")
    links = tables.by_cell(compared.select("set_id", "cell", "weight", "text"), "cell", parts, _verification(percent, shingle),
                           "a long, b long", most=limit // 8, weight="weight")
    linked = connected_components(links).withColumnsRenamed({"node": "set_id", "component": "root"})

    placed = (sketches.filter("n_shingles > 0").select("_row", "doc_id", "n_shingles", "set_id")
              .join(linked, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")))
    names = placed.groupBy("root").agg(
        F.min("doc_id").alias("component"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("chosen"))
    found = placed.join(names, "root").groupBy("_row").agg(
        F.first("n_shingles").alias("_shingles"), F.first("component").alias("_component"),
        F.first("root").alias("_root"), F.first("chosen").alias("_chosen"))
    return keyed.join(found, "_row", "left")


@tables.beside_other_columns("doc_id", "text")
def keep_one_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of similar ones, and all others; repeated rows go too.

    Ids may be missing or shared by different texts: only the texts decide which
    documents form a group. A row without words goes only if it repeats another in all columns.
    """
    grouped = _grouped(docs, percent).filter("_root is null or _row = _chosen")
    group = F.coalesce("_root", F.xxhash64(F.to_json(F.struct(*docs.columns))))
    # Rows of one group that are left here have the same _row, by which they lie together already: the texts are moved only once.
    return grouped.withColumn("_group", group).dropDuplicates(["_row", "_group"]).select(*docs.columns)


def _sketch_schema(docs: DataFrame) -> str:
    return (f"_row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long, "
            "counts binary, keys array<long>")


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ordered, and the bounds of the texts in them."""
    words = Words(texts, SPACED_LOWER)
    short = np.minimum(words.counts, shingle)
    starts = np.flatnonzero(words.rest() >= np.repeat(short, words.counts))
    starts = starts[(words.place()[starts] == 0) | (words.rest()[starts] >= shingle)]
    rows = words.word_row()[starts]
    hashes = Windows(words.hashes).at(starts, short[rows])
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    sets = [np.unique(hashes[low:high]) for low, high in zip(bounds[:-1], bounds[1:])]
    sizes = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else hashes), np.concatenate([[0], np.cumsum(sizes)])


def _common_shingles(docs: DataFrame, shingle: int) -> np.ndarray:
    """Shingles that many of the first texts share, ordered.

    They come last in the order of the keys, which keeps the groups of sets with
    a common key small. Which ones are found here has no effect on the result.
    """
    probed = docs.select(F.substring("text", 1, 10_000)).take(PROBED)
    items, _ = shingle_sets(pa.array([row[0] for row in probed], pa.string()), shingle)
    found, counts = np.unique(items, return_counts=True)
    return found[counts >= COMMON]


def _among(items: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common):
        return np.zeros(len(items), bool)
    return common[np.minimum(np.searchsorted(common, items), len(common) - 1)] == items


def _groups(items: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The group in which each shingle is counted; it never falls along the order of the keys."""
    return np.where(_among(items, common), GROUPS - 1, (items >> np.uint64(56)).astype(np.int64))


def key_shingles(items: np.ndarray, bounds: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of each set, and the bounds of the sets in them.

    Two sets that are similar enough share at least ``percent`` hundredths of
    either one. The first shared shingle then has at least that many of each
    set from it on, so it is among the keys of both. A key is a number that grows
    along the order, so of several keys with the same sets the smallest suffices.
    """
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    late = _among(items, common)
    ordered = ((items >> np.uint64(2)).astype(np.int64) + _COMMON_KEY * late)[np.argsort(2 * row + late, kind="stable")]
    needed = np.maximum(-(-percent * sizes // 100), 1)
    keys = np.where(sizes > 0, sizes - needed + 1, 0)
    place = np.arange(len(items)) - bounds[:-1][row]
    return ordered[place < keys[row]], np.concatenate([[0], np.cumsum(keys)])


def _sketching(percent: int, shingle: int, common: np.ndarray):
    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        items, bounds = shingle_sets(batch.column(2), shingle)
        sizes = np.diff(bounds)
        row = np.repeat(np.arange(len(sizes)), sizes)
        counts = np.bincount(row * GROUPS + _groups(items, common), minlength=len(sizes) * GROUPS)
        some = np.flatnonzero(sizes)
        set_ids = np.zeros(len(sizes), np.uint64)
        if len(some):
            set_ids[some] = mix(np.add.reduceat(mix(items + np.uint64(1)), bounds[:-1][some]) + sizes[some].astype(np.uint64))
        keys, key_bounds = key_shingles(items, bounds, percent, common)
        # Counts beyond the type's range stay at its end, which only _bounding has to know.
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes), pa.array(set_ids.view(np.int64)),
             tables.packed(np.minimum(counts, _MOST).astype(np.uint16), np.arange(len(sizes) + 1) * GROUPS),
             pa.ListArray.from_arrays(pa.array(key_bounds, pa.int32()), pa.array(keys))],
            names=["_row", "doc_id", "n_shingles", "set_id", "counts", "keys"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in text_slices(batch.column(2), _SLICE):
                yield sketch(batch.slice(first, end - first))
    return run


def _bounding(percent: int):
    """Links between sets whose count vectors allow enough overlap.

    Similar sets also meet at the first shingle that they share, so there the
    groups before that of the key count for nothing.
    """
    def run(met: pa.Table) -> pa.Table:
        met = met.sort_by([("cell", "ascending"), ("set_id", "ascending")])
        counts = tables.unpacked(met["counts"], np.uint16)[0].reshape(-1, GROUPS)
        if (counts == _MOST).any():  # unknown counts could be as large as the whole set
            counts = counts.astype(np.int64)
            counts[counts == _MOST] = met["n_shingles"].to_numpy().max()
        keys = met["key"].to_numpy()
        first = np.where(keys >= _COMMON_KEY, GROUPS - 1, keys >> 54)
        counts = np.where(np.arange(GROUPS) >= first[:, None], counts, 0)
        pairs = surviving_pairs(counts, met["n_shingles"].to_numpy(), segments(met["cell"].to_numpy()), percent)
        return _joined_links(met["set_id"].to_numpy(), pairs)
    return run


def _verification(percent: int, shingle: int):
    """Links between sets whose exact intersection is large enough."""
    def run(compared: pa.Table) -> pa.Table:
        texts = tables.one_array(compared["text"])
        slices = [shingle_sets(texts.slice(first, end - first), shingle) for first, end in text_slices(texts, _SLICE)]
        items = np.concatenate([found for found, _ in slices])
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(bounds) for _, bounds in slices]))])
        cells = segments(compared["cell"].to_numpy())
        pairs = (_similar(items[bounds[low]:bounds[high]], bounds[low:high + 1] - bounds[low], percent, low)
                 for low, high in zip(cells[:-1], cells[1:]))
        return _joined_links(compared["set_id"].to_numpy(), pairs)
    return run


def _similar(items: np.ndarray, bounds: np.ndarray, percent: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same sets as all pairs of similar ones do; sets are numbered from ``first``.

    A set is compared with all others by walking through the holders of its items.
    Two sets that are joined already need no comparison, so once a set has found its
    many near copies, only those outside the largest group are left to look at.
    """
    rows = len(bounds) - 1
    sizes = np.diff(bounds)
    _, item, held = np.unique(items, return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(rows), sizes)[np.argsort(item, kind="stable")]
    ends = np.cumsum(held)
    cost = np.add.reduceat(held[item], bounds[:-1])  # sets are never empty here
    every, labels = np.arange(rows), np.arange(rows)
    waiting = cost > sizes  # the others share nothing
    looked = np.flatnonzero(waiting)[:1]
    while len(looked):
        waiting[looked] = False
        own = np.concatenate([item[bounds[row]:bounds[row + 1]] for row in looked])
        lengths = held[own]
        walk = np.arange(lengths.sum()) + np.repeat(ends[own] - np.cumsum(lengths), lengths)
        asking = np.repeat(np.repeat(np.arange(len(looked)), sizes[looked]), lengths)
        common = np.bincount(asking * rows + holders[walk], minlength=len(looked) * rows).reshape(-1, rows)
        a, b = np.nonzero((100 + percent) * common >= percent * (sizes[looked][:, None] + sizes))
        labels = component_labels(rows, np.concatenate([every, looked[a]]), np.concatenate([labels, b]))
        looked = np.flatnonzero(waiting & (labels != np.bincount(labels).argmax()))
        looked = looked[:max(1, np.searchsorted(np.cumsum(cost[looked]), 500_000))][:1 + 500_000 // rows]
    return first + every, first + labels


def _joined_links(set_ids: np.ndarray, pairs) -> pa.Table:
    """Each set that is linked, with the smallest set that it is connected with."""
    names, which = np.unique(set_ids, return_inverse=True)
    labels = np.arange(len(names))
    waiting, size = [], 0
    for a, b in pairs:
        waiting.append((which[a], which[b]))
        size += len(a)
        if size > 1_000_000:
            labels, waiting, size = _merged(labels, waiting), [], 0
    labels = _merged(labels, waiting)
    linked = np.flatnonzero(labels != np.arange(len(names)))
    return pa.table({"a": names[linked], "b": names[labels[linked]]})


def _merged(labels: np.ndarray, pairs: list) -> np.ndarray:
    every = np.arange(len(labels))
    return component_labels(len(labels), np.concatenate([every, *[a for a, _ in pairs]]),
                            np.concatenate([labels, *[b for _, b in pairs]]))


def similarity_report(spark, folder: str) -> DataFrame:
    """The group of near-duplicates of every document of ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return link_similar_documents(docs).select("doc_id", "n_shingles", "component_id")
