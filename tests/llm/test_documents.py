"""Document operators against brute force, on small made-up rows with odd cases."""

import random

import pytest
from ripplekit.llm import components, decontamination, exact_dedup, mixing, ngram_join, toxicity

DOCS = "doc_id bigint, text string, source string, size int, digest string"


def _words(rng, count):
    return [rng.choice("abcdefgh") + str(rng.randint(0, 400)) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base, passage = _words(rng, 120), _words(rng, 60)
    texts = [None, "", " \t\n", "one two", "ONE two", "one two", " ".join(base), " ".join(base), "x" * 5000]
    for k in range(12):  # near copies
        copy = list(base)
        for _ in range(k // 2):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(_words(rng, 40) + passage + _words(rng, 40)) for _ in range(3)] + [" ".join(_words(rng, 80)) for _ in range(10)]
    return [(k, t, "s" if k % 3 else None, 1, "d") for k, t in enumerate(texts)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_exact_duplicates(spark, rows):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(_frame(spark, rows)).collect()}
    for k, text, *_ in rows:
        same = [i for i, t, *_ in rows if (t or "") == (text or "")]
        assert got[k] == (max(same), len(same), k == max(same))


def test_fingerprint_code_round_trip():
    import numpy as np

    values = np.sort(np.random.default_rng(1).integers(0, 2**64 - 1, 500, dtype=np.uint64))
    for part in (values, values[:1], np.repeat(values[:3], 4)):
        assert (exact_dedup.golomb_decode(*exact_dedup.golomb_encode(part)) == part).all()


def test_similar_documents_equal_brute_force(spark, rows):
    sets = {}
    for k, text, *_ in rows:
        w = (text or "").lower().split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    component = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[b] < component[a]:
                    component[a], changed = component[b], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(_frame(spark, rows)).collect()}
    assert got == {k: (len(sets[k]), component[k]) for k in sets}


def test_sets_of_very_common_shingles_meet_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ENTRIES", 4)
    rng = random.Random(6)
    base = _words(rng, 60)
    texts = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(60)] + [" ".join(_words(rng, 20)) for _ in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs).collect()}
    assert got == {k: 0 if k < 60 else k for k in range(65)}


def test_components_take_few_steps(spark, monkeypatch):
    rng = random.Random(12)
    chain, low = list(range(-20, 60)), {}
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(rng.randint(100, 400), rng.randint(100, 400)) for _ in range(120)] + [(7, 7), (900, 900)]
    for a, b in edges:
        low.setdefault(a, a), low.setdefault(b, b)
    for _ in low:
        for a, b in edges:
            low[a] = low[b] = min(low[a], low[b])
    linked = {n for a, b in edges if a != b for n in (a, b)}
    graph = spark.createDataFrame(edges, "a long, b long")

    def found(group):
        spark.sparkContext.setJobGroup(group, group)
        rows = components.connected_components(graph).collect()
        assert len(rows) == len(linked) and dict(map(tuple, rows)) == {n: low[n] for n in linked}
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    # Every job leaves shuffle files behind, however little they hold.
    assert found("together") <= 30
    monkeypatch.setattr(components, "CONTRACTED_TOGETHER", 5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        found("in-pieces")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_sets_too_unlike_a_large_group_are_hardly_compared(spark, monkeypatch):
    """A quarter of the copies differ too much from all others; comparing these with the whole group would grow with its square."""
    rng, compared = random.Random(7), []
    base, links = _words(rng, 200), ngram_join._links
    texts = []
    for k in range(240):
        copy = list(base)
        for place in rng.sample(range(0, 200, 5), 7 if k % 4 == 0 else 1 + k % 3):
            copy[place] = f"new{k}-{place}"
        texts.append(" ".join(copy))

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return links(pairs, *rest)

    monkeypatch.setattr(ngram_join, "_links", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs).collect()}
    assert got == {k: k if k % 4 == 0 else 1 for k in range(240)}
    assert sum(compared) < 2 * len(texts)


def test_groups_of_near_copies_are_found_in_few_jobs(spark):
    """Every job has a cost of its own, however few rows it reads."""
    rng, texts = random.Random(13), []
    for group in range(6):
        base = _words(rng, 150)
        for k in range(30):
            copy = list(base)
            for place in rng.sample(range(0, 150, 5), 1 + k % 2):
                copy[place] = f"new{group}-{k}-{place}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spark.sparkContext.setJobGroup("near-copies", "near-copies")
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs).collect()}
    assert got == {k: k // 30 * 30 for k in range(180)}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("near-copies")) <= 85


def test_mix_meets_targets(spark, rows):
    docs = spark.createDataFrame([(k, f"s{k % 4}" if k % 4 else None, 10 + k % 7) for k in range(400)], "doc_id bigint, source string, size bigint")
    mixed = mixing.mix_sources(docs).selectExpr("doc.*", "source_size", "target", "taken", "uses").collect()
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and own[0].target <= 3 * own[0].source_size
    assert all(0 <= u.position <= 1 for r in mixed for u in r.uses) and len(mixed) == 400


def test_toxic_words_raise_the_score(spark):
    rng = random.Random(2)  # invented words stand in for insults

    def text(toxic):
        found = _words(rng, 30) + (["zorgle", "blimp", "snarf"] if toxic else [])
        rng.shuffle(found)
        return " ".join(found)

    docs = spark.createDataFrame([(k, text(k % 5 == 0)) for k in range(400)] + [(400, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)] + [(301, None)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((scores[k] >= 0.3) == (k % 5 == 0) for k in range(300, 400)) and scores[400] < 0.3


def test_word_pairs_leave_bytes_empty_and_stay_apart():
    import pyarrow as pa

    text = " ".join(f"w{k} same" for k in range(20_000))
    batch = pa.RecordBatch.from_pydict({"text": [text, text], "fold": [3, 3], "toxic": [0, 1]})
    before = [b for part in toxicity._word_pairs(iter([batch])) for b in part.column("before").to_pylist()]
    assert all(0 <= b < 2**48 for b in before)
    # Each of 20,000 words comes before "same", and "same" or nothing before each of them, in both classes.
    assert len(before) == 2 * 40_000 and len(set(before)) == 2 * 20_002


def test_long_ordinary_texts_are_not_toxic(spark):
    rng = random.Random(4)  # invented words stand in for insults

    def text(toxic, size=40):
        found = [f"w{int(rng.paretovariate(0.8))}" for _ in range(size)] + (rng.sample([f"zorgle{k}" for k in range(200)], 3) if toxic else [])
        rng.shuffle(found)
        return " ".join(found)

    rows = [(k, text(k % 5 == 0)) for k in range(600)] + [(k, text(False, 1600)) for k in range(600, 620)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(500)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert sum((scores[k] >= 0.3) == (k % 5 == 0) for k in range(500, 600)) >= 85
    assert sum(scores[k] >= 0.3 for k in range(600, 620)) <= 3


def test_toxic_words_tell_in_a_large_vocabulary(spark):
    rng = random.Random(8)  # invented words stand in for insults
    text = lambda toxic: " ".join([f"w{rng.randrange(10**9)}" for _ in range(2500)] + ["the"] * 20 + (rng.sample([f"zorgle{k}" for k in range(40)], 12) if toxic else []))
    docs = spark.createDataFrame([(k, text(k % 4 == 0)) for k in range(800)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(700)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert sum((scores[k] >= 0.3) == (k % 4 == 0) for k in range(700, 800)) >= 98


def test_questions_that_only_begin_alike_are_no_leak(spark):
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Name the three longest rivers of the continent and say where each of them ends")], "item_id bigint, text string")
    texts = [
        "What is the capital of Spain and why do people visit it",
        "Quiz: what is the capital of France? Paris",
        "Name the three longest rivers of the country",
        "... say where each of them ends! Name the three longest rivers of the continent",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()} == {(1, 1), (3, 2)}
