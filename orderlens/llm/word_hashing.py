"""Vectorised words and word windows of whole texts, used inside Arrow tasks.

A task receives texts as Arrow batches. :func:`text_slices` cuts a batch into
slices of a few megabytes, and :class:`Words` turns one slice into 64-bit word
hashes with numpy, without making a Python object per word. Byte-level
temporaries are bounded by ``_CHUNK``, whatever the length of a text, so one
very long text costs eight bytes per word and nothing per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK = 1 << 18
_MASK = (1 << 64) - 1
#: Odd multipliers of the byte, first word-window and second word-window polynomials.
BYTE_BASE, WINDOW_BASE, CHECK_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xAF251AF3B0F025B5


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (an invertible mixer)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


_powers_cache: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64."""
    known = _powers_cache.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, _CHUNK + 1), base & _MASK, dtype=np.uint64)
        factors[0] = 1
        known = _powers_cache[base] = np.multiply.accumulate(factors)
    return known[:count]


def inverse(base: int) -> int:
    """The inverse of an odd number modulo 2**64."""
    return pow(base, -1, 1 << 64)


class Alphabet:
    """Which bytes belong to words, and which are read alike."""

    def __init__(self, separators: bytes, fold_case: bool = False):
        self.is_word = np.ones(256, dtype=bool)
        self.is_word[list(separators)] = False
        folded = np.arange(256, dtype=np.uint64)
        if fold_case:
            folded[ord("A"):ord("Z") + 1] += np.uint64(32)
            self.is_word[ord("A"):ord("Z") + 1] = self.is_word[ord("a")]
        self.folded = np.where(self.is_word, folded, ord(" ")).astype(np.uint8)
        self.values = mix(folded + np.uint64(1))
        self.values[~self.is_word] = 0


#: Words separated by ASCII white space, and the same in lower case.
SPACED = Alphabet(b" \t\n\x0b\x0c\r")
SPACED_LOWER = Alphabet(b" \t\n\x0b\x0c\r", fold_case=True)
#: Runs of ASCII letters and digits and of any non-ASCII characters, in lower case.
LETTERS_DIGITS = Alphabet(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]),
                          fold_case=True)


def text_slices(texts: pa.Array, slice_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges (first, end) of about ``slice_bytes`` of text; a longer text has a range of its own."""
    _, offsets = text_buffer(texts)
    start, rows = 0, len(texts)
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + slice_bytes, side="right")) - 1
        end = min(rows, max(start + 1, end))
        yield start, end
        start = end


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes behind an Arrow string array, and the offsets of its rows in them."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), starts.astype(np.int64)


class Words:
    """The words of some consecutive texts: ``hashes``, byte ``starts`` and ``first`` word of each text.

    ``first`` has one entry more than there are texts; ``starts`` counts from
    the beginning of the whole buffer. A null text has no words, as its row
    holds no bytes.
    """

    def __init__(self, texts: pa.Array, alphabet: Alphabet):
        data, offsets = text_buffer(texts)
        self.data, self.offsets, self.alphabet = data, offsets, alphabet
        begin, end = int(offsets[0]), int(offsets[-1])
        powers_up, powers_down = powers(BYTE_BASE, _CHUNK), powers(inverse(BYTE_BASE), _CHUNK)
        starts, sums, carried = [], [], None
        text_starts = np.unique(offsets[:-1])
        for low in range(begin, end, _CHUNK):
            block = data[low:min(low + _CHUNK, end)]
            inside = alphabet.is_word[block]
            opens = inside.copy()
            opens[1:] &= ~inside[:-1]
            bounds = text_starts[np.searchsorted(text_starts, low):np.searchsorted(text_starts, low + len(block))] - low
            opens[bounds] = inside[bounds]
            continues = carried is not None and inside[0] and not (len(bounds) and bounds[0] == 0)
            if inside[0]:
                opens[0] = True
            at = np.flatnonzero(opens)
            if len(at):
                values = alphabet.values[block]
                values *= powers_up[:len(block)]
                total = np.add.reduceat(values, at)
                total *= powers_down[at]
                if continues:  # the word began in an earlier block: append its part from this one
                    length = low - carried
                    sums[-1][-1:] += total[:1] * np.uint64(pow(BYTE_BASE, length, 1 << 64))
                    at, total = at[1:], total[1:]
                if len(at):
                    starts.append(at + low)
                    sums.append(total)
            carried = int(starts[-1][-1]) if inside[-1] else None
        self.starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        self.hashes = mix(np.concatenate(sums)) if sums else np.zeros(0, np.uint64)
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.hashes)

    def spelled(self) -> pa.Array:
        """The words themselves, in the case that the alphabet reads."""
        # From one word's start to the next there are only its letters and separators, which read as blanks here.
        begin, end = int(self.offsets[0]), int(self.offsets[-1])
        bounds = np.append(self.starts, end) - begin
        pieces = pa.Array.from_buffers(pa.string(), len(self.starts), [
            None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(self.alphabet.folded[self.data[begin:end]])])
        return pc.ascii_rtrim(pieces, " ")

    def word_row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def place(self) -> np.ndarray:
        """The place of each word in its text, from 0."""
        return np.arange(len(self.hashes)) - np.repeat(self.first[:-1], self.counts)

    def rest(self) -> np.ndarray:
        """How many words its text has from each word on, that word included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))


class Windows:
    """Hashes of word windows of any length at any place, from one running sum."""

    def __init__(self, hashes: np.ndarray, base: int = WINDOW_BASE):
        self.base = base
        self.sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(hashes * powers(base, len(hashes)), out=self.sums[1:])
        self.down = powers(inverse(base), len(hashes) + 1)

    def at(self, places: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Hashes of the windows of ``length`` words that start at ``places``."""
        return mix((self.sums[places + length] - self.sums[places]) * self.down[places])
