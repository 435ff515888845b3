"""Word counts over text lines, in batch and as streams.

Lines are split on single spaces with empty tokens dropped; tabs and
punctuation stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplekit.functions.text import tokens
from ripplekit.session import table


def words_of(lines: DataFrame, lower: bool = False, extra: list[str] | None = None) -> DataFrame:
    """One row per token (column ``word``), keeping ``extra`` columns."""
    return lines.select(*(extra or []), F.explode(tokens("line", lower=lower)).alias("word"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over all lines, lower-cased (full Unicode)."""
    words = words_of(table(spark, data_dir, "word_lines"), lower=True)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_prefix_filter(spark: SparkSession, data_dir: str, prefix: str = "h") -> DataFrame:
    """Occurrences of the words starting with ``prefix`` (case-sensitive)."""
    words = words_of(table(spark, data_dir, "word_lines"))
    return words.where(F.col("word").startswith(prefix)).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def next_word_suggestions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` words that most often follow each word in a line, for completing input.

    A word is a run of letters, marks, digits (of any script) and underscores,
    lower-cased. Only counted pairs are ranked, and each task first drops those
    that cannot be among the best.
    """
    found = F.transform(F.regexp_extract_all("line", F.lit(r"[\p{L}\p{M}\p{Nd}_]+"), F.lit(0)), F.lower)
    lines = table(spark, data_dir, "word_lines").select(found.alias("w")).where(F.size("w") > 1)
    steps = F.arrays_zip(F.slice("w", 1, F.size("w") - 1).alias("word"), F.slice("w", 2, F.size("w") - 1).alias("next_word"))
    pairs = lines.select(F.inline(steps)).toDF("word", "next_word").groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("count"))
    best = Window.partitionBy("word").orderBy(F.col("count").desc(), "next_word")
    top = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    totals = pairs.groupBy("word").agg(F.sum("count").alias("total"))
    return top.join(totals, "word").select("word", "rank", "next_word", "count", (F.col("count") / F.col("total")).alias("share"))


# Expected-result SQL (DuckDB dialect) for the batch word counts, used by the tests.
LOWER_WORD_COUNTS_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(string_split(lower(line), ' ')) AS word FROM word_lines) WHERE word <> '' GROUP BY word
"""

PREFIX_WORD_COUNTS_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM word_lines)
WHERE word <> '' AND starts_with(word, 'h') GROUP BY word
"""

NEXT_WORDS_SQL = r"""
WITH l AS (SELECT list_transform(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}_]+'), lambda x: lower(x)) AS w FROM word_lines),
p AS (SELECT unnest(w[:-2]) AS word, unnest(w[2:]) AS next_word FROM l WHERE len(w) > 1),
c AS (SELECT word, next_word, count(*) AS n FROM p GROUP BY ALL),
r AS (SELECT word, row_number() OVER (PARTITION BY word ORDER BY n DESC, next_word) AS rank, next_word, n, n / sum(n) OVER (PARTITION BY word) AS share FROM c)
SELECT * FROM r WHERE rank <= 3
"""
