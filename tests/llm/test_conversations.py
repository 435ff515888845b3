"""The trie of conversation openings against a plain one, on made-up conversations."""

import hashlib
import random

import pytest
from ripplekit.llm import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string, a string"


def _expected(talks):
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    found = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        found.append((min(own), len(node), parent, len(own), children(node), sum(not children(n) for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def _made_up_talks(rng, count):
    said = [("user", "hi"), ("user", ""), ("bot", "hi"), ("bot", "é漢🎉 yes"), ("user", "x" * 50)]
    talks = {}
    for c in rng.sample(range(10_000), count):
        start = talks[rng.choice(list(talks))] if talks and rng.random() < 0.7 else []
        talks[c] = start[: rng.randint(0, len(start))] + [rng.choice(said) for _ in range(rng.randint(0, 4))]
    return talks


@pytest.mark.parametrize(("segment", "counters"), [(4096, 1 << 21), (2, 16)])
def test_trie_equals_a_plain_one(spark, monkeypatch, segment, counters):
    # A tiny sketch takes most openings for shared; short segments carry digests on.
    monkeypatch.setattr(prefix_trie, "SEGMENT", segment)
    monkeypatch.setattr(prefix_trie, "MOST_COUNTERS", counters)
    monkeypatch.setattr(prefix_trie, "_IDS_AT_ONCE", 3)
    talks = _made_up_talks(random.Random(segment), 70)
    rows = [(c, k or None, role, text or None, "clash", "clash") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "hi", "clash", "clash"))
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == _expected(talks)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_repeated_turns_are_turns(spark):
    rows = [(1, 0, "user", "a", "", ""), (1, 0, "user", "a", "", ""), (2, 0, "user", "a", "", "")]
    got = sorted((r.depth, r.conv_id, r.n_convs) for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect())
    assert got == [(0, 1, 2), (1, 1, 2), (2, 1, 1)]
