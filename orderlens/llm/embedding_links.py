"""Near-duplicate vectors by cross-polytope hashing with several probes.

A vector is rotated by random signs and fast Hadamard transforms and hashed to
its nearest signed axis. Two or more such hashes make a bucket, and each table has its
own rotations. A vector lies in one bucket per table and looks into those where one
of the hashes takes its second-best axis. Vectors that meet are compared exactly.

The more vectors there are, the more hashes make a bucket, so buckets stay small. How
many tables this takes is measured on random pairs whose cosine is just the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.links import component_labels, connected_components, in_cells, segments
from orderlens.llm.word_hashing import mix


def link_embeddings(vectors: DataFrame, threshold: float = 0.98, missed: float = 1e-5, seed: int = 17,
                    limit: int = 2048) -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    Two vectors link if their labels are equal and not null, they have the same
    number of dimensions and their cosine in double precision is at least
    ``threshold``. A vector that is null, zero or holds null or non-finite
    numbers links with nothing. The component is named by its smallest
    ``vec_id``, the one that is kept. Rows that repeat a ``vec_id`` count as one
    vector and get the same result; a null id links with nothing. About ``missed``
    of the pairs just at the threshold never meet, and fewer of the closer ones.
    """
    parts = tables.shuffle_partitions(vectors)
    sound = "vec_id is not null and label is not null and embedding is not null"
    values = F.transform("embedding", lambda x: x.cast("double"))
    distinct = vectors.filter(sound).select("vec_id", "label", "embedding").dropDuplicates(["vec_id"])
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    rows, size = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    hashes = max(2, math.ceil(math.log(max(rows, 2), 2 * _padded(size or 1))))
    table_count = needed_tables(size or 1, hashes, threshold, missed, seed)
    hashed = tables.materialize(
        distinct.select("vec_id", F.xxhash64("label").alias("label"), values.alias("embedding"))
        .mapInArrow(_hashing(table_count, seed, hashes), f"vec_id {id_type}, label long, vector binary, codes binary, keys array<long>"),
        "vectors")
    buckets = hashed.select("vec_id", "label", F.posexplode("keys").alias("place", "key"))
    buckets = buckets.select("vec_id", "place", F.xxhash64("label", "key").alias("bucket"))
    met = in_cells(buckets, "bucket", "vec_id", limit, parts).drop("bucket")
    met = met.join(hashed.select("vec_id", "vector", "codes"), "vec_id")
    links = tables.materialize(
        met.groupBy("part").applyInArrow(tables.grouped(_comparison(threshold, table_count, hashes + 1)),
                                         f"vec_id {id_type}, n_links long, root {id_type}"), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    found = counts.join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    return (vectors.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """The vectors after one random sign flip and Hadamard transform for each row of ``signs``."""
    size = vectors.shape[1]
    for flips in signs:
        vectors = vectors * flips
        half = 1
        while half < size:
            pairs = vectors.reshape(len(vectors), -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            half *= 2
        vectors = vectors.reshape(-1, size)
    return vectors


def _padded(size: int) -> int:
    return 1 << max(1, (size - 1).bit_length())


def needed_tables(size: int, hashes: int, threshold: float, missed: float, seed: int, pairs: int = 4000) -> int:
    """How many tables leave only ``missed`` of the pairs with a cosine of ``threshold`` without a common bucket."""
    if size < 2:
        return 1
    a, b = np.random.default_rng(seed).normal(size=(2, pairs, size))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b = threshold * a + math.sqrt(1 - threshold ** 2) * b / np.linalg.norm(b, axis=1)[:, None]
    codes, others = (bucket_codes(vectors, 1, seed, hashes)[:, 0] for vectors in (a, b))
    met = (codes[:, :1] == others).any(axis=1) | (others[:, :1] == codes).any(axis=1)
    return max(1, math.ceil(math.log(missed) / math.log(max(1 - met.mean(), 1 / pairs))))


def bucket_codes(vectors: np.ndarray, table_count: int, seed: int, hashes: int) -> np.ndarray:
    """For each vector and table, its own bucket and those it looks into besides, one for each hash."""
    size = _padded(vectors.shape[1])
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    random = np.random.default_rng([seed, size])
    codes = np.empty((len(vectors), table_count, hashes + 1), np.int64)
    rows = np.arange(len(vectors))
    for table in range(table_count):
        best = []
        for _ in range(hashes):
            turned = rotated(padded, random.choice([-1.0, 1.0], size=(3, size)))
            strength = np.abs(turned)
            first = strength.argmax(axis=1)
            strength[rows, first] = -1
            best.append([2 * axis + (turned[rows, axis] > 0) for axis in (first, strength.argmax(axis=1))])
        for place in range(hashes + 1):
            code = mix(np.full(len(vectors), table + 1, np.uint64))  # far apart, so no two tables share a bucket
            for number, (axis, second) in enumerate(best, 1):
                code = mix(code + (second if number == place else axis).astype(np.uint64) + np.uint64(1))
            codes[:, table, place] = code.view(np.int64)
    return codes


def _hashing(table_count: int, seed: int, hashes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(2)
            lengths = np.diff(cells.offsets.to_numpy())
            for size in np.unique(lengths[lengths > 0]):
                rows = np.flatnonzero(lengths == size)
                numbers = cells.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                numbers = np.asarray(numbers, float)
                largest = np.abs(numbers).max(axis=1)  # dividing by it first keeps the squares finite
                sound = np.isfinite(largest) & (largest > 0)
                rows, numbers = rows[sound], numbers[sound] / largest[sound, None]
                if not len(rows):
                    continue
                numbers /= np.sqrt((numbers * numbers).sum(axis=1))[:, None]
                codes = bucket_codes(numbers, table_count, seed, hashes)
                keys = mix(codes.view(np.uint64) + (np.uint64(size) << np.uint64(44))).view(np.int64)
                bounds = np.arange(len(rows) + 1)
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [taken.column(0), taken.column(1), tables.packed(numbers.ravel(), bounds * size),
                     tables.packed(codes.ravel(), bounds * codes[0].size),
                     pa.ListArray.from_arrays(pa.array(bounds * codes[0].size, pa.int32()), pa.array(keys.ravel()))],
                    names=["vec_id", "label", "vector", "codes", "keys"])
    return run


def _comparison(threshold: float, table_count: int, probes: int):
    def run(part: int, met: pa.Table) -> pa.Table:
        met = met.sort_by("cell")
        ids, place, block = (met[name].to_numpy() for name in ("vec_id", "place", "block"))
        id_type = met.schema.field("vec_id").type
        across = met["across"].to_numpy()
        vectors, vector_bounds = tables.unpacked(met["vector"], np.float64)
        codes = tables.unpacked(met["codes"], np.int64)[0].reshape(-1, table_count, probes)
        found = []
        bounds = segments(met["cell"].to_numpy())
        for low, high in zip(bounds[:-1], bounds[1:]):
            own = low + np.flatnonzero(place[low:high] % probes == 0)
            if high - low < 2 or not len(own):
                continue
            table = place[low] // probes
            size = vector_bounds[low + 1] - vector_bounds[low]
            cell = vectors[vector_bounds[low]:vector_bounds[high]].reshape(-1, size)
            counts, labels = np.zeros(high - low, np.int64), np.arange(high - low)
            for start in range(0, len(own), 256):
                some = own[start:start + 256]
                a, b = np.nonzero(cell[some - low] @ cell.T >= threshold)
                a, b = some[a], b + low
                once = (ids[a] != ids[b]) & ((place[b] % probes > 0) | (a < b)) & (~across[a] | (block[a] != block[b]))
                a, b = a[once], b[once]
                first = _first_meeting(codes[a], codes[b], table)
                np.add.at(counts, a[first] - low, 1)
                np.add.at(counts, b[first] - low, 1)
                labels = component_labels(high - low, np.concatenate([np.arange(high - low), a - low]),
                                          np.concatenate([labels, b - low]))
            linked = np.flatnonzero((counts > 0) | (labels != np.arange(high - low)))
            found.append((ids[low + linked], counts[linked], ids[low + labels[linked]]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (id_type, pa.int64(), id_type))], names=["vec_id", "n_links", "root"])
    return run


def _first_meeting(a: np.ndarray, b: np.ndarray, table: int) -> np.ndarray:
    """Whether pairs that meet in a bucket of ``table`` meet here for the first time, so that each counts once.

    Two vectors may meet twice in one table, in the own bucket of either; the
    smaller bucket counts. ``a`` are the codes of vectors in their own bucket.
    """
    in_a = (a[:, :, :1] == b).any(axis=2)
    in_b = (b[:, :, :1] == a).any(axis=2)
    earlier = (in_a | in_b)[:, :table].any(axis=1)
    return ~earlier & ~(in_b[:, table] & (b[:, table, 0] < a[:, table, 0]))


def embedding_report(spark, folder: str) -> DataFrame:
    """Links and components of all vectors of ``<folder>/embeddings.parquet``."""
    return link_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
