"""Benchmark decontamination with suffix arrays over the training documents.

Each task builds a suffix array over a shard of its documents and looks up
every benchmark suffix in it by binary search. Equal neighbours in the array are
all the places where a benchmark window occurs. Windows that follow each other in
both the document and one item join into the longest verbatim matches.

Only suffixes that can match are kept: a match consists of benchmark words, so
a suffix enters the array if a long enough run of such words starts there. The
benchmark travels to the tasks in blocks of bounded size. A benchmark larger
than one block takes one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.repeated_passages import member
from orderlens.llm.word_hashing import LETTERS_DIGITS, Words, text_slices

_MATCHES = "array<struct<start:int,length:int,item_id:string,item_start:int>>"
_RESULT = f"n_words long, n_hit long, matches {_MATCHES}, item_ids array<string>"


@tables.beside_other_columns("doc_id", "text")
def find_benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                           block_bytes: int = 4 << 20) -> DataFrame:
    """``docs`` with the benchmark passages that each text holds.

    Words are runs of ASCII letters and digits and of non-ASCII characters; A-Z
    count as a-z. A benchmark window is ``window`` consecutive words of an item;
    a shorter item, unless it has no words, is one window. Adds ``n_words``,
    ``n_hit`` (words inside any occurrence), ``matches`` (the longest stretches that
    equal a stretch of one item, with the first word in the text and in the item,
    counted from 0) and ``item_ids`` (items with an occurring window, as strings,
    ordered). Null and empty texts have no words; items without an id count as
    hits and are not in ``item_ids``; repeated items and rows change nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    docs, _ = tables.with_result_columns(docs, _RESULT)
    docs = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"),
                             "matches": F.expr(f"cast(array() as {_MATCHES})"),
                             "item_ids": F.expr("cast(array() as array<string>)")})
    for block in range(blocks):
        some = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(_TestSuffixes(some, window))
        if block:
            docs = tables.materialize(docs, "overlap")
        docs = docs.mapInArrow(_search(shared, docs.schema.names), docs.schema)
    return docs


@tables.beside_other_columns("doc_id", "text")
def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any benchmark passage, with their own columns only."""
    found = find_benchmark_overlap(docs, benchmark, window)
    return found.filter("n_hit = 0").select(*docs.columns)


class _TestSuffixes:
    """The distinct windows of some benchmark items, as strings of four-byte word numbers."""

    def __init__(self, items: list, window: int):
        self.window = window
        words = Words(pa.array([item["text"] for item in items], pa.string()), LETTERS_DIGITS)
        self.vocabulary = np.unique(words.hashes)
        numbers = np.concatenate([np.searchsorted(self.vocabulary, words.hashes) + 1, np.zeros(window, np.int64)])
        short = np.minimum(words.counts, window)[words.word_row()]
        starts = np.flatnonzero(words.rest() >= short)
        starts = starts[(short[starts] == window) | (words.place()[starts] == 0)]
        lengths = short[starts]
        texts = suffixes(numbers, starts, lengths, window)
        # Windows of different lengths never look alike: word numbers start at 1.
        self.texts, first, which = np.unique(texts, return_index=True, return_inverse=True)
        self.lengths = lengths[first]
        order = np.argsort(which, kind="stable")
        self.item_bounds = np.searchsorted(which[order], np.arange(len(self.texts) + 1))
        self.items, self.item_places = words.word_row()[starts][order], words.place()[starts][order]
        self.ids = pa.array([item["item_id"] for item in items], pa.string())
        #: The fewest words that a window has that starts with a given word.
        self.least = np.full(len(self.vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(self.least, numbers[starts], lengths)
        ends = self.texts.view(np.uint8).reshape(len(self.texts), 4 * window).copy()
        ends[np.arange(4 * window) >= 4 * self.lengths[:, None]] = 255
        self.ends = ends.reshape(-1).view(f"S{4 * window}") if len(ends) else self.texts


def suffixes(numbers: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """The first words from each start on, as byte strings that sort like the words' numbers."""
    steps = np.arange(window)
    taken = numbers[np.minimum(starts[:, None] + steps, len(numbers) - 1)]
    taken = np.where(steps < lengths[:, None], taken, 0).astype(">u4")
    return np.ascontiguousarray(taken).reshape(-1).view(f"S{4 * window}")


def _search(shared, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = shared.value
        for batch in batches:
            for first, end in text_slices(batch.column(names.index("text")), 8 << 20):
                yield _match(test, batch.slice(first, end - first), names)
    return run


def _match(test: _TestSuffixes, docs: pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    column = dict(zip(names, docs.columns))
    words = Words(column["text"], LETTERS_DIGITS)
    count = len(words)
    known = member(words.hashes, test.vocabulary)
    numbers = np.zeros(count, np.int64)
    numbers[known] = np.searchsorted(test.vocabulary, words.hashes[known]) + 1
    stops = np.where(known, count, np.arange(count))
    run = np.minimum(np.minimum.accumulate(stops[::-1])[::-1] - np.arange(count), words.rest())
    starts = np.flatnonzero(run >= np.maximum(test.least[numbers], 1))
    texts = suffixes(numbers, starts, np.minimum(run[starts], test.window), test.window)
    order = np.argsort(texts, kind="stable")
    array, places = texts[order], starts[order]
    low = np.searchsorted(array, test.texts, side="left")
    high = np.searchsorted(array, test.ends, side="right")
    found = high - low
    which = np.repeat(np.arange(len(found)), found)
    at = places[np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)]

    change = np.zeros(count + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + test.lengths[which], -1)
    rows = words.word_row()
    before = column["matches"].flatten()  # found with earlier blocks
    owner = np.repeat(np.arange(len(docs)), column["matches"].value_lengths().to_numpy())
    if len(before):
        start = words.first[owner] + before.field(0).to_numpy()
        np.add.at(change, start, 1)
        np.add.at(change, start + before.field(1).to_numpy(), -1)
    total = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])[words.first]

    start, length, item, item_start = _longest_matches(test, at, which, rows)
    matches = pa.StructArray.from_arrays(
        [pa.array(words.place()[start], pa.int32()), pa.array(length, pa.int32()), test.ids.take(pa.array(item)),
         pa.array(item_start, pa.int32())], names=["start", "length", "item_id", "item_start"])
    owner = np.concatenate([owner, rows[start]])
    matches = pa.concat_arrays([before.cast(matches.type), matches])
    order = np.lexsort((matches.field(0).to_numpy(), owner))
    bounds = np.searchsorted(owner[order], np.arange(len(docs) + 1)).astype(np.int32)

    item_ids = column["item_ids"].to_pylist()
    named: dict[int, set] = {}
    for row, number in np.unique(np.stack([rows[start], item]), axis=1).T if len(item) else ():
        named.setdefault(int(row), set(item_ids[row])).add(test.ids[number].as_py())
    for row, ids in named.items():
        item_ids[row] = sorted(ids - {None}, key=lambda value: value.encode())
    column |= {"n_words": pa.array(words.counts, pa.int64()), "n_hit": pa.array(np.diff(total), pa.int64()),
               "matches": pa.ListArray.from_arrays(pa.array(bounds), matches.take(pa.array(order))),
               "item_ids": pa.array(item_ids, pa.list_(pa.string()))}
    return pa.RecordBatch.from_arrays(list(column.values()), names=names)


def _longest_matches(test: _TestSuffixes, at: np.ndarray, which: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Joins windows that follow each other in a text and in an item: first word, number of words, item, first word there."""
    times = test.item_bounds[which + 1] - test.item_bounds[which]
    use = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - test.item_bounds[which], times)
    at, length = np.repeat(at, times), np.repeat(test.lengths[which], times)
    item, place = test.items[use], test.item_places[use]
    order = np.lexsort((at, at - place, item))
    at, length, item, place = at[order], length[order], item[order], place[order]
    joined = (np.diff(at) == 1) & (np.diff(place) == 1) & (np.diff(item) == 0) & (np.diff(rows[at]) == 0)
    opens, closes = np.append(True, ~joined)[:len(at)], np.append(~joined, True)[:len(at)]
    return at[opens], at[closes] + length[closes] - at[opens], item[opens], place[opens]


def overlap_report(spark, folder: str) -> DataFrame:
    """Benchmark words and items in each document of ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
