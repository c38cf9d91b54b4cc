"""Removal of passages that repeat anywhere in a corpus, found by difference-cover anchors.

A window is a fixed number of consecutive words. Every word covered by a
window that also starts at another place, in another document or in the same
one, is removed. Hashing each window of a corpus and comparing them all would
move eight bytes for every word. Instead:

1. *Anchors.* A difference cover is a small set of residues such that any two
   places in any two texts meet the set together after fewer than a period of
   steps. So short anchors hashed only where ``place % period`` is in the cover
   suffice: two equal windows always share an equal, aligned anchor.
2. *Extension.* Only windows that hold a repeated anchor are hashed in full,
   and those hashes decide.

Documents are written once with a random number that deals them into groups, as many
as their text needs. So a group fits one task at any size of the corpus, and copies of a
document spread over all groups. A group asks about its hashes, a bucket
of the hash space answers which of them occur elsewhere. A group names a hash
at most twice, so a passage held by a third of all documents costs a bucket
two entries for each group, not one for each document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.word_hashing import CHECK_BASE, SPACED, WINDOW_BASE, Windows, Words, text_slices

#: Perfect difference sets: period and residues.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
_REQUEST = "bucket int, part int, hashes binary"


@tables.beside_other_columns("doc_id", "text")
def remove_repeated_passages(docs: DataFrame, window: int = 35, part_bytes: int = 12 << 20) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    Words are separated by ASCII white space and compared unchanged. Windows
    are judged on the input, so all copies of a passage go, the first one too.
    ``kept_text`` is the text without the removed words and the white space
    after them; it equals the text where nothing repeats. A null text has no
    words and stays null; a text shorter than a window keeps all its words.
    Repeated rows are copies of each other. Other columns pass through.
    """
    period = max(p for p in COVERS if p == 1 or p <= window * 2 // 3)
    docs, schema = tables.with_result_columns(docs, "n_words long, n_removed long, kept_text string")
    placed = tables.materialize(docs.withColumn("_part", F.xxhash64(F.monotonically_increasing_id())), "dealt-documents")
    parts = -(-(placed.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes) or 1
    placed = placed.withColumn("_part", F.pmod("_part", F.lit(parts)).cast("int"))
    placed = placed.repartition(4 * parts, "_part")  # so many that few tasks get several groups
    finder = _Finder(window, period, parts, schema)
    anchors = placed.groupBy("_part").applyInArrow(tables.grouped(finder.anchors), _REQUEST)
    windows = (placed.groupBy("_part").cogroup(_repeated(anchors).groupBy("part"))
               .applyInArrow(tables.cogrouped(finder.windows), _REQUEST))
    return (placed.groupBy("_part").cogroup(_repeated(windows).groupBy("part"))
            .applyInArrow(tables.cogrouped(finder.removal), schema))


def _repeated(requests: DataFrame) -> DataFrame:
    """For each part, those of its hashes that occur more than once over all parts."""
    return requests.groupBy("bucket").applyInArrow(tables.grouped(_answer), "part int, hashes binary")


def _answer(bucket: int, requests: pa.Table) -> pa.Table:
    hashes, bounds = tables.unpacked(requests["hashes"])
    ordered = np.sort(hashes)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    hit = member(hashes, repeated)
    kept = np.concatenate([[0], np.cumsum(hit)])[bounds]
    return pa.table({"part": requests["part"], "hashes": tables.packed(hashes[hit], kept)})


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in the ordered array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


class _Finder:
    """The steps that run over one part of the documents."""

    def __init__(self, window: int, period: int, buckets: int, schema):
        self.window, self.period, self.buckets, self.schema = window, period, buckets, schema
        self.anchor = window - period + 1

    def _slices(self, docs: pa.Table):
        texts = tables.one_array(docs["text"])
        for first, end in text_slices(texts):
            yield Words(texts.slice(first, end - first), SPACED)

    def _anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        in_cover = np.zeros(self.period, bool)
        in_cover[list(COVERS[self.period])] = True
        at = np.flatnonzero(in_cover[words.place() % self.period] & (words.rest() >= self.anchor))
        return at, Windows(words.hashes, WINDOW_BASE).at(at, self.anchor)

    def _request(self, part: int, found: list[np.ndarray]) -> pa.Table:
        hashes = np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        if len(hashes) > 2:  # twice is enough to say that it repeats
            hashes = hashes[np.concatenate([[True, True], hashes[2:] != hashes[:-2]])]
        buckets = ((hashes >> np.uint64(32)) * np.uint64(self.buckets)) >> np.uint64(32)
        bounds = np.searchsorted(buckets, np.arange(self.buckets + 1))
        some = np.flatnonzero(np.diff(bounds))
        return pa.table({"bucket": pa.array(some, pa.int32()), "part": pa.array(np.full(len(some), part), pa.int32()),
                         "hashes": tables.packed(hashes, np.append(bounds[some], len(hashes)))})

    def anchors(self, part: int, docs: pa.Table) -> pa.Table:
        return self._request(part, [self._anchors(words)[1] for words in self._slices(docs)])

    def windows(self, part: int, docs: pa.Table, answers: pa.Table) -> pa.Table:
        """Full hashes of the windows that hold a repeated anchor at a place of the cover."""
        repeated = np.sort(tables.unpacked(answers["hashes"])[0])
        found = []
        for words in self._slices(docs) if len(repeated) else ():
            at, hashes = self._anchors(words)
            held = np.zeros(len(words) + self.period + 1, np.int32)
            held[at[member(hashes, repeated)] + 1] = 1
            held = np.cumsum(held)
            starts = np.flatnonzero((held[self.period:len(words) + self.period] > held[:len(words)])
                                    & (words.rest() >= self.window))
            found.append(Windows(words.hashes, CHECK_BASE).at(starts, self.window))
        return self._request(part, found)

    def removal(self, part: int, docs: pa.Table, answers: pa.Table) -> pa.Table:
        repeated = np.unique(tables.unpacked(answers["hashes"])[0])
        counts, removed, kept = [], [], []
        for words in self._slices(docs):
            starts = np.flatnonzero(words.rest() >= self.window)
            starts = starts[member(Windows(words.hashes, CHECK_BASE).at(starts, self.window), repeated)]
            change = np.zeros(len(words) + 1, np.int32)
            change[starts] += 1
            change[starts + self.window] -= 1
            gone = np.cumsum(change[:-1] if len(words) else change[:0]) > 0 if len(repeated) else np.zeros(len(words), bool)
            counts.append(words.counts)
            gone_before = np.concatenate([[0], np.cumsum(gone)])
            removed.append(np.diff(gone_before[words.first]))
            kept.extend(_cut(words, gone, removed[-1]))
        texts = tables.one_array(docs["text"])
        kept_text = pa.array([None if cut is None else cut for cut in kept], pa.string()) if kept else pa.array([], pa.string())
        kept_text = _or_original(kept_text, texts)
        rest = docs.drop_columns(["_part"])
        columns = [*rest.columns, pa.array(_joined(counts), pa.int64()), pa.array(_joined(removed), pa.int64()), kept_text]
        return pa.table(columns, names=self.schema.names)


def _joined(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, np.int64)


def _or_original(cut: pa.Array, texts: pa.Array) -> pa.Array:
    return pc.coalesce(cut, texts)


def _cut(words: Words, gone: np.ndarray, removed: np.ndarray):
    """The text of each row without the words that go, or None where all stay."""
    for row, n in enumerate(removed):
        if not n:
            yield None
            continue
        first, end = words.first[row], words.first[row + 1]
        flags = gone[first:end]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))) + first
        places = np.append(words.starts[first:end], words.offsets[row + 1])[edges - first]
        pieces, at = [], words.offsets[row]
        for low, high in zip(places[::2], places[1::2]):
            pieces.append(words.data[at:low].tobytes())
            at = high
        pieces.append(words.data[at:words.offsets[row + 1]].tobytes())
        yield b"".join(pieces).decode("utf-8")


def removal_report(spark, folder: str) -> DataFrame:
    """Words removed from each document of ``<folder>/documents.parquet``, with a digest of what is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256"))
