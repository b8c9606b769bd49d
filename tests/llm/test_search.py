"""Ranked search against scoring every document in plain Python, over small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerwise.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, m string, query string"


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    counted = [(key, Counter(terms(text))) for key, text in docs]
    n, length = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    wanted: dict = {}
    for item, text in queries:
        if item is not None:
            wanted.setdefault(item, set()).update(terms(text))
    out = set()
    for item, own in wanted.items():
        scored = []
        for key, c in counted:
            m = 50 + (50 * sum(c.values()) * n) // length
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in own if t in c)
            if score > 0 and key is not None:
                scored.append((-score, key))
        out |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def corpus():
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcé1") for _ in range(rnd.randint(1, 3))) for _ in range(150)]
    text = lambda n: " ".join(rnd.choices(words, range(len(words), 0, -1), k=n))
    docs = [(i, text(rnd.choice([3, 12, 12, 12, rnd.randint(1, 90)]))) for i in range(400)]
    docs += [(400 + i, "same words, AGAIN") for i in range(80)]
    docs += [(500, None), (501, ""), (502, "!? _"), (503, text(20_000)), (None, text(9)), (7, "repeated key a"), (7, "repeated key a")]
    queries = [(i, text(rnd.randint(1, 30))) for i in range(25)]
    queries += [(30, "Same again"), (31, None), (32, "..."), (33, "never-seen zzz"), (None, "a b"), (30, "words"), (1, text(5)), (34, docs[3][1])]
    return docs, queries


@pytest.mark.parametrize("k, block", [(50, 1_000_000), (3, 1_000_000), (7, 90)])
def test_ranks_equal_a_full_scoring(spark, corpus, monkeypatch, k, block):
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    docs, queries = corpus
    table = spark.createDataFrame([(*d, "clash", "clash", "clash") for d in docs], SCHEMA).repartition(5)
    items = spark.createDataFrame(queries, "item_id int, text string")
    found = search.search(table, items, k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len({r[:2] for r in got}) and set(got) == expected(docs, queries, k)


def test_text_keys_and_empty_tables(spark, corpus):
    docs = [(f"d{i:03}", text) for i, (_, text) in enumerate(corpus[0])]
    queries = [(f"q{i}", text) for i, (_, text) in enumerate(corpus[1][:5])]
    table = spark.createDataFrame(docs, "doc_id string, text string")
    items = spark.createDataFrame(queries, "item_id string, text string")
    assert {tuple(r) for r in search.search(table, items, 9).collect()} == expected(docs, queries, 9)
    assert search.search(table.limit(0), items).count() == search.search(table, items.limit(0)).count() == 0


def test_long_queries_are_added_up_in_parts(monkeypatch):
    rng = np.random.default_rng(1)
    m, (doc, term) = rng.integers(50, 60, 200), np.divmod(np.flatnonzero(rng.random(200 * 30) < 0.2), 30)
    index = search.StratifiedIndex(m, doc, term, rng.integers(1, 5, len(doc)), 30)
    ask = lambda: [x.tolist() for x in index.search(np.arange(0, 30, 2), np.arange(1, 16), 20, 1)]
    whole = ask()
    monkeypatch.setattr(search, "EXACT_TERMS", 4)
    assert ask() == whole and len(whole[0]) >= 20


def test_visits_stop_below_the_kth_score():
    # One document per length, each with term 0 once: shorter documents score higher.
    m, doc = np.arange(50, 1050), np.arange(1000)
    index = search.StratifiedIndex(m, doc, np.zeros(1000, np.int64), np.ones(1000, np.int64), 1)
    visited = []
    index._sum = lambda lists, weight, postings, f=index._sum: (visited.append(len(lists)) if postings else None, f(lists, weight, postings))[1]
    found, scores = index.search(np.array([0]), np.array([1]), 10, 1)
    assert sorted(found) == list(range(10)) and sum(visited) < 40
