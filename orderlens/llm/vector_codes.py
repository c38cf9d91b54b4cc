"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

All arithmetic is on whole numbers, so results are equal on every machine. To find
the nearest entry, parts and entries are padded with zeros and turned by a
Walsh-Hadamard transform, which multiplies every squared distance by the padded
length. The transform gathers most of a difference in the coefficients of few sign
changes, so differences are summed in that order, and an entry is out once its sum
exceeds the whole distance of a likely one.

Codebooks are learned by k-means. Only their sums travel: a task sends one number
for each component of an entry, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import tables

SCALE = 4096


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """The usable ``vectors`` with ``code`` and ``error``, and the codebooks (part, entry, place in the part).

    A component x counts as floor(4096 * x). ``code`` has two hexadecimal digits
    for each part; ``error`` is the squared distance to the entries it names.
    Codebooks start as the parts of the vectors with the smallest ``vec_id``;
    with fewer vectors than ``entries`` they are smaller.

    Rows whose ``embedding`` is null or holds a null or non-finite component are
    left out, and so are components too large for exact 64-bit distances (beyond
    30,000 for 64 dimensions). Shorter vectors count as if they ended in zeros.
    Repeated rows each get their code, a null ``vec_id`` comes last, and other
    columns pass through.
    """
    if entries > 256:
        raise ValueError("a code has room for 256 entries of a codebook")
    finite = vectors.filter(F.forall("embedding", lambda x: (x > float("-inf")) & (x < float("inf"))))
    width = -(-(finite.agg(F.max(F.size("embedding"))).first()[0] or 0) // parts) or 1
    limit = math.isqrt(2 ** 61 // (padded(width) * padded(width) * parts)) // SCALE
    usable = finite.filter(F.forall("embedding", lambda x: F.abs(x.cast("double")) < limit))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    codebooks = whole_parts(tables.one_array(first["embedding"]), parts, width).transpose(1, 0, 2)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = _refined(usable, codebooks)
    return _encoded(usable, codebooks), codebooks


def padded(width: int) -> int:
    """The power of two that a transform of ``width`` numbers needs."""
    return 1 << (width - 1).bit_length()


def whole_parts(embeddings: pa.Array, parts: int, width: int) -> np.ndarray:
    """The vectors as whole numbers, of shape (vector, part, width)."""
    lengths = embeddings.value_lengths().to_numpy(zero_copy_only=False)
    numbers = np.zeros((len(lengths), parts * width), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # A product with a power of two is exact, so this floor is too.
    numbers[row, place] = np.floor(embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return numbers.reshape(-1, parts, width)


def sequency_transform(numbers: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each padded row, its coefficients ordered by their sign changes."""
    size = padded(numbers.shape[-1])
    turned = np.zeros((*numbers.shape[:-1], size), np.int64)
    turned[..., :numbers.shape[-1]] = numbers
    signs = np.zeros(1, np.int64)  # sign changes of each coefficient's row of the matrix
    while len(signs) < size:
        pairs = turned.reshape(*numbers.shape[:-1], -1, 2, len(signs))
        turned = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2)
        # Doubling a row repeats it, as it is or negated; its last sign decides whether the seam is a change.
        seam = signs % 2
        signs = np.concatenate([2 * signs + seam, 2 * signs + 1 - seam])
    return turned.reshape(*numbers.shape[:-1], size)[..., np.argsort(signs)]


def nearest_entries(rows: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, the lower one of equals, and its squared distance; both are transformed."""
    size = rows.shape[1]
    sums = (rows[:, None, 0] - codebook[None, :, 0]) ** 2
    likely = sums.argmin(axis=1)
    bound = ((rows - codebook[likely]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    left, done = sums[row, entry], 1
    while done < size:
        end = min(2 * done, size)
        left = left + ((rows[row, done:end] - codebook[entry, done:end]) ** 2).sum(axis=1)
        near = left <= bound[row]
        row, entry, left, done = row[near], entry[near], left[near], end
    # The likely entry itself is always left, so each row still has one.
    order = np.lexsort((entry, left, row))
    best = order[np.searchsorted(row[order], np.arange(len(rows)))]
    return entry[best], left[best] // size


def _codes(batch: pa.RecordBatch, codebooks: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors of a batch in parts, and the nearest entry and distance of each part."""
    numbers = whole_parts(batch.column("embedding"), len(codebooks), codebooks.shape[2])
    found = [nearest_entries(rows, entries) for rows, entries in zip(sequency_transform(numbers).transpose(1, 0, 2), turned)]
    return numbers, np.stack([codes for codes, _ in found], axis=1), np.stack([distance for _, distance in found], axis=1)


def _refined(usable: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the rounded-down mean of its parts; an entry without parts stays."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned = sequency_transform(codebooks)
        sums = np.zeros((parts, entries, width + 1), np.int64)  # the last place counts the parts
        for batch in batches:
            numbers, codes, _ = _codes(batch, codebooks, turned)
            for part in range(parts):
                chosen = (codes[:, part] == np.arange(entries)[:, None]).astype(np.int64)
                sums[part, :, :width] += chosen @ numbers[:, part]
                sums[part, :, width] += chosen.sum(axis=1)
        some = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums.ravel()[some])], names=["place", "total"])

    totals = usable.select("embedding").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for place, total in totals.collect():
        sums[place] = total
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[..., width:]
    return np.where(counts > 0, sums[..., :width] // np.maximum(counts, 1), codebooks)


@tables.beside_other_columns("vec_id", "embedding")
def _encoded(usable: DataFrame, codebooks: np.ndarray) -> DataFrame:
    usable, schema = tables.with_result_columns(usable, "code string, error long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned = sequency_transform(codebooks)
        for batch in batches:
            _, codes, distances = _codes(batch, codebooks, turned)
            digits = codes.astype(np.uint8).tobytes().hex()
            size = 2 * len(codebooks)
            code = [digits[at:at + size] for at in range(0, len(digits), size)]
            yield tables.named(tables.append_columns(batch, pa.array(code, pa.string()), distances.sum(axis=1)), schema)
    return usable.mapInArrow(run, schema)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """The SHA-256 digest of all numbers of the codebooks in order, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def code_report(spark, folder: str) -> DataFrame:
    """Codes of all usable vectors of ``<folder>/embeddings.parquet``, with the summed error of each label."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    found, codebooks = compress_vectors(vectors)
    found = tables.materialize(found.drop("embedding"), "vector-codes")
    labels = found.groupBy(F.col("label").alias("named")).agg(F.sum("error").alias("label_error"))
    return found.join(labels, F.col("label").eqNullSafe(F.col("named"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
