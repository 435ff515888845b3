"""The stages that turn documents into a training set, on small made-up tables."""

import random

import corpus_pipeline
import pytest
from conftest import write_table

DOCS = "doc_id bigint, text string, source string, position string, Words int"


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """A folder of tables: ids below 200 train the toxicity models, the others hold one case each."""
    rng = random.Random(11)
    prose = lambda count: [rng.choice("abcdefgh") + str(rng.randint(0, 300)) for _ in range(count)]
    item, near = prose(30), prose(80)
    # Invented insults, not real words.
    texts = {k: " ".join(prose(60) + (["zlorg", "vrakk", "zlorg", "grubbnik"] * 4 if k % 2 else [])) for k in range(200)}
    texts |= {300: "same text", 301: "same text", 302: None, 303: "", 310: " ".join(near), 311: " ".join([*near[:-1], "other"]), 320: " ".join(prose(20) + item + prose(20)), 330: " ".join(prose(50))}
    folder = str(tmp_path_factory.mktemp("pipeline"))
    write_table(spark, folder, "documents", [(k, t, "ab"[k % 2] if k != 330 else None, "p", k) for k, t in texts.items()], DOCS)
    write_table(spark, folder, "labels", [(k, k % 2) for k in range(200)], "doc_id bigint, toxic int")
    write_table(spark, folder, "benchmark", [(1, " ".join(item)), (2, None)], "item_id bigint, text string")
    return folder


@pytest.mark.parametrize(("stage", "dropped"), [("drop_copies", {300, 302}), ("drop_near_copies", {301, 311}), ("drop_benchmark_leaks", {320}), ("reject_toxic", set(range(1, 200, 2)))])
def test_each_stage_drops_its_cases(spark, made, stage, dropped):
    docs = spark.read.parquet(f"{made}/documents.parquet")
    left = getattr(corpus_pipeline, stage)(spark, docs, made)
    assert left.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in left.collect()} == dropped


def test_whole_pipeline_keeps_columns_of_the_same_name(spark, made):
    result = corpus_pipeline.run(spark, made)
    assert result.columns == ["doc_id", "text", "source", "position", "Words", "position_", "words_"]
    rows = result.collect()
    assert {r.position for r in rows} == {"p"} and [r.position_ for r in rows] == sorted(r.position_ for r in rows)
    assert {r.doc_id for r in rows} <= {*range(0, 200, 2), *range(1, 200, 2), 301, 303, 310, 330} and {301, 310} & {r.doc_id for r in rows}
