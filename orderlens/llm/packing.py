"""Packing of tokenized documents into training sequences of a fixed length.

Every task keeps a fixed number of partly filled windows and nothing else. A
document goes to the window that it fills best. When it fits none, the fullest
window takes what it has room for and is emitted. At the end the windows that are
still open are merged. The last sequences of a task have lengths that are
powers of two, so that they need no padding either.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.word_hashing import text_buffer

_PIECE = ("doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "token_ids binary")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, window: int = 4096, open_windows: int = 32,
                   end_id: int = 2) -> DataFrame:
    """Cut the tokens of all texts into pieces and lay these out in sequences of at most ``window`` tokens.

    One row per piece: ``start`` counts the document's tokens before it,
    ``offset`` the sequence's tokens before it, ``doc_tokens`` all tokens of the
    document with the closing ``end_id``. ``token_ids`` holds the piece as
    little-endian unsigned 32-bit integers. Null and empty texts consist of the
    closing id. Repeated rows are packed as often as they occur. The tokenizer
    defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        packer = Packer(window, open_windows, TaskContext.get().partitionId() << 32)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for row, doc_id in enumerate(batch.column(0)):
                ids = tokenizer.encode(data[offsets[row]:offsets[row + 1]].tobytes()) + end_id.to_bytes(4, "little")
                packer.add(doc_id, ids)
                if len(packer.done) >= 4096:
                    yield packer.emitted(batch.schema.field(0).type)
        packer.close()
        if packer.done:
            yield packer.emitted(batch.schema.field(0).type)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, _PIECE.format(id_type=id_type))


@functools.lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this worker process, which serves one task after the other."""
    return WordTokenizer(definition)


class WordTokenizer(dict):
    """A store of words and their ids, filled as words appear.

    This serves tokenizers whose tokens ignore case and never span white space. A
    text with all such cases tells whether that holds; if not, texts are coded whole.

    Letters and the marks that follow them are coded apart, as the tokenizer
    does, so a word is coded once for all its punctuation and in either case.
    The store is emptied when it reaches ``limit`` entries, which bounds its
    memory and changes no result.
    """

    marks = ".,;:!?#$%&*|"
    probe = "It's A Probe: two  words,\tABC abc! \n\nÉcole, école (x-y) 12 "

    def __init__(self, definition: str, limit: int = 400_000):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.limit = limit
        self.by_word = True
        self.by_word = self.encode(self.probe.encode()) == self.coded(self.probe)

    def coded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self.coded(text.decode())
        if len(self) > self.limit:
            self.clear()
        words = (text if b"<|" in text else text.lower()).split()  # special tokens are case-sensitive
        return b"".join(map(self.__getitem__, words))

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():  # lower-case ASCII letters pass normalization and splitting unchanged
            ids = [token.id for token in self.tokenizer.model.tokenize(word.decode())]
        else:
            text = word.decode()
            letters = text.rstrip(self.marks)
            if letters != text and letters.isalpha():
                size = len(letters.encode())
                self[word] = ids = self[word[:size]] + self[word[size:]]
                return ids
            self[word] = ids = self.coded(text)
            return ids
        self[word] = ids = np.array(ids, "<u4").tobytes()
        return ids


class Packer:
    """Best-fit packing with a fixed number of open windows; a window is a list of pieces and its free room."""

    def __init__(self, window: int, open_windows: int, first_sequence: int):
        self.window, self.open_windows = window, open_windows
        self.next_sequence = first_sequence
        self.open: list[list] = []  # [room, pieces]
        self.done: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        start, total = 0, len(ids) // 4
        while start < total:
            left = total - start
            fitting = [w for w in self.open if w[0] >= left]
            if left >= self.window:
                target = [self.window, []]
            elif fitting:
                target = min(fitting, key=lambda w: w[0])
            elif len(self.open) < self.open_windows:
                target = [self.window, []]
                self.open.append(target)
            else:
                target = min(self.open, key=lambda w: w[0])
            taken = min(left, target[0])
            target[1].append((doc_id, start, total, ids[4 * start:4 * (start + taken)]))
            target[0] -= taken
            start += taken
            if not target[0]:
                self._emit(target[1])
                self.open = [w for w in self.open if w is not target]

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.done.append((doc_id, start, len(ids) // 4, total, self.next_sequence, offset, ids))
            offset += len(ids) // 4
        self.next_sequence += 1

    def close(self) -> None:
        """Merge the open windows, the fullest first, into full ones and a rest of powers of two."""
        rest = [piece for _, pieces in sorted(self.open, key=lambda w: w[0]) for piece in pieces]
        left = sum(self.window - room for room, _ in self.open)
        self.open = []
        rest.reverse()
        while left:
            room = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            left -= room
            merged = []
            while room:
                doc_id, start, total, ids = rest.pop()
                taken = min(room, len(ids) // 4)
                merged.append((doc_id, start, total, ids[:4 * taken]))
                if 4 * taken < len(ids):
                    rest.append((doc_id, start + taken, total, ids[4 * taken:]))
                room -= taken
            self._emit(merged)

    def emitted(self, id_type: pa.DataType) -> pa.RecordBatch:
        """The finished pieces so far, which are forgotten here."""
        columns, self.done = list(zip(*self.done)), []
        ids = pa.array([value.as_py() for value in columns[0]], id_type)
        numbers = [pa.array(column, pa.int64()) for column in columns[1:6]]
        return pa.RecordBatch.from_arrays(
            [ids, *numbers, pa.array(columns[6], pa.binary())],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])


def packing_report(spark, folder: str) -> DataFrame:
    """Where each piece of ``<folder>/documents.parquet`` lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs).select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                                       "doc_tokens", "sequence_id", "offset")
