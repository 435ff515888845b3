"""Ranked search against scoring every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest
from ripplekit.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _split(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, k):
    held = [(d, Counter(_split(t))) for d, t in docs]
    count = sum(bool(c) for _, c in held)
    total = sum(c.total() for _, c in held)
    df = Counter(term for _, c in held for term in c)
    found = []
    for item, text in items:
        scores = []
        for d, c in held:
            m = 75 + (25 * c.total() * count) // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _split(text))
            if d is not None:
                scores.append((-score, d))
        found += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(found)


@pytest.mark.parametrize("bucket", [8, 1024])
def test_ranks_equal_full_scoring(spark, monkeypatch, bucket):
    monkeypatch.setattr(ranked_search, "BUCKET", bucket)
    monkeypatch.setattr(ranked_search, "FOCUS", 2)
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", 500 * bucket)
    rng = random.Random(bucket)
    word = lambda: rng.choice(["été", "漢字", "Ab", "É", "x1"]) if rng.random() < 0.1 else f"w{int(rng.paretovariate(0.7))}"
    text = lambda most: rng.choice([" ", "-", "\n\x01", "_"]).join(word() for _ in range(rng.randint(1, most)))
    docs = [(d, text(rng.choice([5, 60, 900]))) for d in range(400)]
    docs += [(1000 + d, t) for d, t in docs[:50]] + [(2000, None), (2001, ""), (2002, "?! ~"), (None, docs[7][1])]
    items = [(k, text(40)) for k in range(30)] + [(50, None), (51, "neverseen"), (52, docs[7][1])]
    got = ranked_search.ranked_documents(
        spark.createDataFrame([(*row, 1, "q") for row in docs], "doc_id bigint, text string, n int, query string").repartition(3),
        spark.createDataFrame([(*row, 1) for row in items], "item_id bigint, text string, doc_id int"),
        k=7,
    )
    assert sorted(map(tuple, got.collect())) == _expected(docs, items, 7)


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert ranked_search.ranked_documents(none, items).count() == 0
    assert ranked_search.ranked_documents(none, items.limit(0)).count() == 0
