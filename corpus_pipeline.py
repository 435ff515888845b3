"""Turn the raw ``documents`` table into a training set, in five stages.

Each stage takes ``(spark, docs, data_dir)``, with ``docs`` being what the stage
before it kept, and returns the documents it keeps. The last one returns them
in training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.llm.decontamination import contaminated
from ripplekit.llm.exact_dedup import exact_duplicates
from ripplekit.llm.mixing import WORD, mix_sources, training_order
from ripplekit.llm.ngram_join import similar_documents
from ripplekit.llm.shared import stored
from ripplekit.llm.toxicity import held_out, score_toxicity
from ripplekit.session import table

#: Documents with at least this probability of being toxic are rejected.
MAX_TOXICITY = 0.3


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose id is in ``dropped``; rows without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the models learnt from ``labels`` take for toxic."""
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return _without(docs, score_toxicity(docs, labels).where(F.col("score") >= MAX_TOXICITY))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all documents with the same text, the one with the largest id."""
    return _without(docs, exact_duplicates(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar wording, the one with the smallest id."""
    return _without(docs, similar_documents(docs).where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain items of ``benchmark``."""
    return _without(docs, contaminated(docs, table(spark, data_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their weights: one row per use of a document, sorted by ``position`` in training.

    ``words`` says how many leading words of the text count. Where the documents
    have a column of either name, it stays and the new one gets an underscore.
    """
    names = {c.lower() for c in docs.columns}
    new = {c: next(c + "_" * k for k in range(len(names) + 1) if c + "_" * k not in names) for c in ("position", "words")}
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", size.alias("size"))
    ordered = training_order(mix_sources(rows))
    return ordered.select("doc.row.*", *[F.col(c).alias(name) for c, name in new.items()])


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one keeps for the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
