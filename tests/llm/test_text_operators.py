"""Text operators against brute force on small made-up texts with nulls, empty texts, ties and repeated rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.llm import benchmark_overlap, links, packing, repeated_passages, shingle_links

DOCS = "doc_id long, text string, N_WORDS int"
SPACED = r"[^\x20\x09-\x0D]+"


def made_up_texts(seed: int, passages: int = 4) -> list[tuple]:
    """Random words; some texts share passages or are near copies of the text before."""
    draw = random.Random(seed)
    shared = [" ".join(draw.choice("abcdefgh") for _ in range(draw.randint(6, 40))) for _ in range(passages)]
    rows = [(None, None, 1), (1, "", 1), (2, " \n ", 1), (3, "a b", 1), (4, "A  b", 1)]
    for number in range(60):
        words = [draw.choice("abcdé") + str(draw.randint(0, 30)) for _ in range(draw.randint(0, 60))]
        if draw.random() < 0.5 and rows[-1][1]:
            words = rows[-1][1].split()
            words[draw.randrange(len(words))] = "new"
        text = "  ".join(words) + ("\t" + draw.choice(shared) if draw.random() < 0.4 else "")
        rows.append((10 + number, text, 1))
    return rows + rows[8:11]


@pytest.mark.parametrize("window", [5, 12, 35])
def test_repeated_passages_match_brute_force(spark, window):
    rows = made_up_texts(window)
    texts = [re.findall(SPACED, text or "") for _, text, _ in rows]
    counts = Counter(tuple(w[i:i + window]) for w in texts for i in range(len(w) - window + 1))
    expected = Counter()
    for (doc_id, *_), words in zip(rows, texts):
        gone = {j for i in range(len(words) - window + 1) if counts[tuple(words[i:i + window])] > 1
                for j in range(i, i + window)}
        expected[doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, DOCS).repartition(3), window)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed", "kept_text"]
    assert expected == Counter((r.doc_id, r.n_words, r.n_removed, " ".join(re.findall(SPACED, r.kept_text or "")))
                               for r in found.collect())


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_overlap_matches_brute_force(spark, block_bytes):
    rows = made_up_texts(3)
    items = [(i, rows[10 + i][1][:40] if i % 2 else "b c") for i in range(20)] + [(None, "a1 a2"), (7, None)]
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    read = lambda text: re.findall(word, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {(item, tuple(w[i:i + 4])) for item, text in items for w in [read(text)] if w
               for i in range(max(1, len(w) - 3))}
    texts = {(item, tuple(w)) for item, text in items for w in [read(text)] if w}

    def longest(words):
        """Every stretch equal to one of an item that is a whole window and cannot grow at either end."""
        for item, other in texts:
            for i in range(len(words)):
                for j in range(len(other)):
                    if words[i] == other[j] and (not i or not j or words[i - 1] != other[j - 1]):
                        size = next((k for k, (a, b) in enumerate(zip(words[i:], other[j:])) if a != b),
                                    min(len(words) - i, len(other) - j))
                        if size >= min(4, len(other)):
                            yield i, size, None if item is None else str(item), j

    expected = Counter()
    for doc_id, text, _ in rows:
        words, hit, named = read(text), set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    named.add(item)
        expected[doc_id, len(words), len(hit), tuple(sorted(str(i) for i in named - {None})),
                 frozenset(longest(words))] += 1
    found = benchmark_overlap.find_benchmark_overlap(
        spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(items, "item_id long, text string"),
        window=4, block_bytes=block_bytes)
    assert expected == Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), frozenset(map(tuple, r.matches)))
                               for r in found.collect())


@pytest.mark.parametrize("limit", [2048, 3])
def test_similar_documents_match_brute_force(spark, limit):
    rows = made_up_texts(9)
    sets = []
    for _, text, _ in rows:
        words = re.findall(SPACED, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for _ in rows:  # spread the smallest number along links until all members have it
        for a, first in enumerate(sets):
            for b, second in enumerate(sets):
                if first and second and 100 * len(first & second) >= 80 * len(first | second):
                    group[a] = group[b] = min(group[a], group[b])
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], len(s), smallest[g] if s else r[0]) for r, s, g in zip(rows, sets, group))
    found = shingle_links.link_similar_documents(spark.createDataFrame(rows, DOCS).repartition(3), limit=limit)
    assert expected == Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect())


@pytest.mark.parametrize("percent", [50, 80])
def test_no_borderline_pair_is_missed(spark, percent):
    # Made-up texts: 1,000 pairs exactly at the limit, of words that no other pair has.
    own = 10 if percent == 50 else 4
    shared = 20 if percent == 50 else 32
    rows = []
    for pair in range(1000):
        words = [f"p{pair}w{i}" for i in range(shared + 2 * own)]
        rows += [(2 * pair, " ".join(words[:shared + own]), 1), (2 * pair + 1, " ".join(words[:shared] + words[shared + own:]), 1)]
    found = shingle_links.link_similar_documents(spark.createDataFrame(rows, DOCS).repartition(3), percent, shingle=1)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(2000)}


def test_one_of_each_group_stays_whatever_the_ids(spark):
    # Made-up texts: ids are missing, or one id stands on two different texts.
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(None, "one text", 1), (None, "another text", 1), (None, "a third text", 1), (None, "one text", 1),
            (7, "first use of seven", 1), (7, "second use of seven", 1), (9, long, 1), (8, long + " end", 1), (None, long, 1),
            (None, None, 1), (None, None, 2), (None, "", 1), (5, None, 1), (5, None, 1)]
    kept = shingle_links.keep_one_of_each_group(spark.createDataFrame(rows, DOCS).repartition(3))
    gone = [(None, "one text", 1), (9, long, 1), (None, long, 1), (5, None, 1)]
    assert Counter(tuple(r) for r in kept.collect()) == Counter(rows) - Counter(gone)


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [r for r in made_up_texts(5) if r[0] != 18] + [(500, "I'll <|endoftext|> CAFÉ, café! İ \x1c", 1), (501, "x y " * 5000, 1)]
    unique = {doc_id: text for doc_id, text, _ in rows if [r[0] for r in rows].count(doc_id) == 1}
    pieces = packing.pack_documents(spark.createDataFrame(rows, DOCS).repartition(2)).collect()
    for doc_id, text in unique.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert b"".join(bytes(p.token_ids) for p in own) == b"".join(i.to_bytes(4, "little") for i in ids)
    sequences: dict[int, list] = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append(piece)
    for own in sequences.values():
        end = 0
        for piece in sorted(own, key=lambda p: p.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= 4096 and end & (end - 1) == 0  # full or a smaller power of two: nothing to pad


def test_packing_with_a_tokenizer_that_keeps_case_and_spaces(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Two  Words, and\n\nmore", "", "ÉCOLE école"]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    for number, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == number), key=lambda p: p.start)
        ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [2]
        assert b"".join(bytes(p.token_ids) for p in own) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert repeated_passages.remove_repeated_passages(empty).count() == 0
    assert benchmark_overlap.find_benchmark_overlap(empty, items).count() == 0
    assert shingle_links.link_similar_documents(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0


def test_one_of_each_group_moves_the_texts_only_once(spark):
    docs = spark.createDataFrame(made_up_texts(5), DOCS)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = shingle_links.keep_one_of_each_group(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning(_row" in plan
    assert not re.search(r"hashpartitioning\([^\n]*_group", plan)


def test_keys_of_single_rows_are_dropped_before_the_shuffle(spark):
    rows = spark.range(50_000).select(F.col("id").alias("key"), F.lit(1).alias("member"))
    again = rows.filter("key % 1000 = 3")
    found = links._mostly_among(rows.union(again), again, "key")
    assert found.columns == ["key", "member"]
    assert found.filter("key % 1000 = 3").count() == 100
    assert found.count() < 150
    cells = links.in_cells(rows.union(again.withColumn("member", F.lit(2))), "key", "member", 10, 4, once=True)
    assert {row.key for row in cells.collect()} == {3}


@pytest.mark.parametrize("seed", range(3))
def test_components_match_a_plain_search(spark, seed):
    draw = random.Random(seed)
    pairs = [(draw.randrange(90), draw.randrange(90)) for _ in range(50)] + [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(195, 220)]
    smallest = {node: node for pair in pairs for node in pair}
    for _ in smallest:
        for a, b in pairs:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = links.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    linked = {node for a, b in pairs if a != b for node in (a, b)}
    assert sorted((r.node, r.component) for r in found) == sorted((node, smallest[node]) for node in linked)
