"""Vector codes, source divergence and mixing against plain Python on small made-up rows."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from orderlens.llm import mixing, source_divergence, vector_codes


@pytest.mark.parametrize("size", [16, 24, 21])
def test_vector_codes_match_brute_force(spark, size):
    draw = np.random.default_rng(size)
    rows = [(None, [0.25] * size, 1), (1, None, 1), (2, [float("nan")] * size, 1), (3, [None] * size, 1), (4, [1e30] * size, 1)]
    rows += [(5 + i // 2, [float(x) for x in np.round(draw.normal(size=size), 1)], i % 3) for i in range(90)] + [(200, [0.5] * 3, 2)]
    usable = sorted([r for r in rows if r[1] and None not in r[1] and abs(r[1][0]) < 1e9], key=lambda r: (r[0] is None, r[0], r[1]))
    width = -(-size // 4)
    numbers = np.zeros((len(usable), 4 * width), np.int64)
    for row, (_, vector, _) in enumerate(usable):
        numbers[row, :len(vector)] = np.floor(4096 * np.array(vector))
    numbers = numbers.reshape(-1, 4, width)
    books = numbers[:6].transpose(1, 0, 2).copy()
    for round_number in range(4):
        distances = ((numbers[:, :, None] - books) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for part, entry in np.ndindex(4, 6) if round_number < 3 else ():
            own = numbers[codes[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)
    expected = Counter((r[0], r[2], "".join(f"{c:02x}" for c in code), int(error))
                       for r, code, error in zip(usable, codes, distances.min(axis=2).sum(axis=1)))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, `la.bel` int").repartition(3)
    found, codebooks = vector_codes.compress_vectors(vectors, parts=4, entries=6, rounds=3)
    assert np.array_equal(codebooks, books)
    assert Counter((r.vec_id, r["la.bel"], r.code, r.error) for r in found.collect()) == expected


def test_vector_codes_of_no_vectors(spark):
    vectors = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vector_codes.compress_vectors(vectors)[0].collect() == []


def share(count: int, total: int, terms: int) -> int:
    return 1 + 10 ** 9 * (count + 1) // (total + terms)


def test_source_divergence_matches_brute_force(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["en", "de", None]), draw.choice(["a", "b", "ß", None]),
             " ".join(draw.choice(["Ab", "ab", "b", "é9é", "x-y", "日本", "q" + draw.choice("abcdefgh")]) for _ in range(draw.randint(0, 9))))
            for _ in range(80)]
    rows += [("fr", "a", "once"), ("fr", "b", None), ("en", "silent", "")] + rows[:2]
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    expected = set()
    for lang, own in documents.items():
        kept = [t for t, n in own.items() if n >= 3]
        sources = [s for l, s in counts if l == lang]
        used = {s: {t: counts[lang, s][t] for t in kept} for s in sources}
        shares = {s: {t: share(n, sum(u.values()), len(kept)) for t, n in u.items()} for s, u in used.items()}
        total = sum(sum(u.values()) for u in used.values())
        overall = {t: share(sum(u[t] for u in used.values()), total, len(kept)) for t in kept}
        for source in sources:
            pairs = {o: sum((shares[source][t] - q) ** 2 // q for t, q in shares[o].items()) for o in sources if o != source}
            terms = {t: (shares[source][t] - q) ** 2 // q for t, q in overall.items() if used[source][t] and shares[source][t] > q}
            for part, values, limit in (("pair", pairs, None), ("term", terms, 4)):
                ranked = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))[:limit]
                expected |= {(lang, source, part, item, value, rank + 1) for rank, (item, value) in enumerate(ranked)}
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(3)
    found = source_divergence.source_divergence(docs, top_terms=4).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_source_divergence_of_no_documents(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


@pytest.mark.parametrize("run_rows", [20_000, 40])
def test_mix_meets_its_targets(spark, run_rows):
    draw = random.Random(8)
    rows = [(i, draw.choice(["a", "a", "a", "b", "c", "B", None]), draw.choice([0, 1, 3, 3, 40, 900, None]), i) for i in range(900)]
    rows += [(None, "a", 5, 1), (None, None, 5, 2), (7, "tiny", 2, 3), (7, "tiny", 2, 3), (8, "wordless", 0, 4)]
    sizes = Counter()
    for _, source, size, _ in rows:
        sizes[source] += size or 0
    order = sorted(sizes.keys() | {"wordless"}, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    open_sources, rest, targets = set(order), Fraction(sum(sizes.values())), {}
    while True:
        each = rest / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if each * weight[s] > 3 * sizes[s]}
        if not full:
            break
        targets |= {s: 3 * sizes[s] for s in full}
        rest, open_sources = rest - sum(3 * sizes[s] for s in full), open_sources - full
    targets |= {s: each * weight[s] for s in open_sources}

    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, `TAKEN` long")
    found = mixing.mix_sources(docs.repartition(3), run_rows=run_rows).collect()
    assert Counter(found) == Counter(mixing.mix_sources(docs.repartition(7), run_rows=run_rows).collect())
    assert Counter((r.doc_id, r.source, r.size) for r in found) == Counter((i, s, n or 0) for i, s, n, _ in rows)
    taken, partly = Counter(), Counter()
    for row in found:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(float(targets[row.source]))
        assert 0 <= row.taken <= 3 * row.size
        taken[row.source] += row.taken
        partly[row.source] += bool(row.size and row.taken % row.size)
    assert all(abs(taken[s] - targets[s]) <= 2 and partly[s] <= 2 for s in order)


def test_mix_keeps_chances_fair():
    # Over many draws, each document is chosen about as often as its chance says.
    draw, sizes, total = random.Random(5), [1, 2, 4, 8, 500, 3, 3], np.zeros(7)
    for _ in range(4000):
        chances = [0.3] * 7
        mixing.fly(sizes, chances, [draw.random() for _ in sizes], 0, 7)
        total += chances
    assert np.allclose(total / 4000, 0.3, atol=0.03)


def test_mix_of_no_documents(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, size long")).collect() == []


def test_word_counts_of_a_large_batch_need_little_memory():
    text = " ".join(f"word{i % 5000:04d}" for i in range(20_000))
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 120, "source": ["web"] * 120, "text": [text] * 120})
    tracemalloc.start()
    counted = sum(pc.sum(part["count"]).as_py() for part in source_divergence._summed_vectors(iter([batch])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 120 * 20_000
    assert most < 4 * batch.nbytes
