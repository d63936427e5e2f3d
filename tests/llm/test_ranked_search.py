"""Ranked search equals a plain version that scores every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np

from eventide.llm.ranked_search import rank_documents, weight_slices


def terms_of(text):
    found = re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def plain_ranks(docs, items, top=20):
    tables = [(i, Counter(terms_of(t))) for i, t in docs]
    sizes = [sum(t.values()) for _, t in tables]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(term for _, table in tables for term in table)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in holding.items()}
    rows = []
    for item, text in items:
        scored = []
        for (i, table), size in zip(tables, sizes):
            m = 100 - 25 + 25 * size * n // max(1, total)
            score = sum(weight[t] * (10**9 * table[t] // (1000 * table[t] + 12 * m)) for t in terms_of(text) if table[t])
            if score > 0:
                scored.append((-score, i is None, i))
        rows += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows, key=str)


def test_ranks_equal_a_plain_search(spark, make_docs, odd_docs):
    rng = random.Random(3)
    words = ["one", "Two", "three", "ÉTÉ", "été", "x1", "漢字", "rare", "a-b", "don't"]
    texts = [" ".join(rng.choices(words, range(10, 0, -1), k=rng.randrange(1, 40))) for _ in range(300)]
    docs = odd_docs.union(make_docs(list(enumerate(texts + texts[:60], 100))))  # copies tie
    items = [(1, "one two two RARE"), (2, None), (3, ""), (4, "?!"), (5, "漢字 été unknown"), (6, "A a a"), (6, "row x")]
    table = spark.createDataFrame(items + items[:1], "item_id int, text string")
    want = plain_ranks([(r["doc_id"], r["text"]) for r in docs.collect()], items)
    for block_words in (500_000, 4):
        got = rank_documents(docs, table, block_words=block_words)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=str) == want


def test_weights_beyond_exact_sums_are_sliced():
    weights = np.random.default_rng(1).integers(0, 900, (50, 4))
    parts = weight_slices(weights, 1000)
    assert len(parts) > 1 and (sum(parts) == weights).all()
    assert all((p >= 0).all() and (p.sum(axis=0) <= 1000).all() for p in parts)


def test_nothing_to_rank(spark, make_docs, no_docs):
    items = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert rank_documents(no_docs, items).count() == 0
    assert rank_documents(make_docs([(1, "word")]), items.limit(0)).count() == 0
    assert [tuple(r) for r in rank_documents(make_docs([(1, "word"), (2, "other")]), items).collect()][0][:3] == ("a", 1, 1)
