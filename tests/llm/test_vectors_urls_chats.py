"""Vectors, URLs and chats: brute force and exact round trips on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from orderlens.llm import chat_format, embedding_links, url_rules


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(4)
    rows = [(0, None, 1), (1, [0.0] * 16, 1), (2, [float("nan")] * 16, 1), (3, [None] * 16, 1), (4, [1.0] * 16, None)]
    for number in range(40):
        base = draw.normal(size=16)
        rows += [(10 + 5 * number + k, [float(x) for x in base + draw.normal(size=16) * 0.03 * k], number % 3) for k in range(5)]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows if i >= 10}
    label = {i: lab for i, _, lab in rows}
    linked = {i: [j for j in usable if j != i and label[i] == label[j] and v @ usable[j] >= 0.98] for i, v in usable.items()}
    component = {i: i for i, *_ in rows}
    for _ in rows:
        for i, others in linked.items():
            component[i] = min([component[i], *[component[j] for j in others]])
    found = embedding_links.link_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3), limit=20).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (len(linked.get(i, [])), component[i], component[i] == i) for i in component}


def test_url_verdicts_match_the_rules_read_one_by_one(spark):
    draw = random.Random(2)
    urls = [None, "", "x", "http://", "http://COM", "://a.com/b.com/x", "http://evil.org/x.com/", "http://a.www.example.com/en/" + "y" * 3000]
    urls += ["https://" + draw.choice(["", "www.", "a.B.", "xcom."]) + draw.choice(["example.com", "net", "com", "spam.org", "org"])
             + draw.choice(["", "/", "/en/", "/es/1", "/fr", "/fr/x?y", "?/en/", "#a", "/en//com/", "/\n/é"]) for _ in range(200)]

    def verdict(url):
        parts = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]) if url and "://" in url else None
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [r for r in url_rules.SITE_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        if fits:
            best = max(fits, key=lambda r: len(r.name))
            return host, path, best.name, best.verdict
        return host, path, None, "block" if any(w.strip("*") in host for w in url_rules.BLOCKED_HOSTS) else "allow"

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.filter_urls(pages).collect()}
    assert found == {i: verdict(url) for i, url in enumerate(urls)}


def test_chats_are_read_back_exactly(spark):
    draw = random.Random(7)
    pieces = ["<", "|", "\\", "<|", "<\\|", "<|end|>", "<|next|>", "é", "x", "\n", "|>", "$1"]  # made up to look like markers
    rows = [(chat, turn, draw.choice(["user", "assistant", None, "a<|b"]),
             draw.choice([None, "", "".join(draw.choice(pieces) for _ in range(draw.randint(0, 12)))]))
            for chat in range(60) for turn in range(draw.randint(1, 7))]
    found = {r.conv_id: r for r in chat_format.chat_report(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for chat in range(60):
        own = [row for row in rows if row[0] == chat]
        answers = "".join(row[3] or "" for row in own if row[2] == "assistant")
        result = found[chat]
        assert result.n_turns == len(own) and result.loss_chars == len(answers) and result.loss_sha256 == digest(answers)
        assert result.turns_sha256 == digest("".join(f"{row[2] or ''}\n{row[3] or ''}\n" for row in own))
