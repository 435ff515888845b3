"""Course-page visit rankings: subjects, teachers and URL tails.

A URL ``http://<subject>.<domain>/<teacher>`` is split on ``/``: the subject is
the third piece up to its first ``.``, the teacher the fourth piece. Rows with
an empty or missing subject or teacher are skipped; text is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplekit.functions.text import url_subject, url_teacher
from ripplekit.operators.scan import global_rank
from ripplekit.session import table, work_path


def subject_teacher(visits: DataFrame) -> DataFrame:
    """``url, subject, teacher`` for visits with both parts present."""
    parts = visits.select(
        "url",
        F.coalesce(url_subject("url"), F.lit("")).alias("subject"),
        F.coalesce(url_teacher("url"), F.lit("")).alias("teacher"),
    )
    return parts.where((F.col("subject") != "") & (F.col("teacher") != ""))


def teacher_visits(visits: DataFrame) -> DataFrame:
    return subject_teacher(visits).groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("visits"))


def _by_visits(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(F.col("visits").desc(), F.col("teacher").asc())


def teacher_rank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (subject, teacher) with its visits and its rank in the subject.

    Ranks come from a range-partitioned scan, so a subject with very many
    teachers is spread over many tasks.
    """
    counts = teacher_visits(table(spark, data_dir, "visit_urls"))
    ranked = global_rank(counts, [F.col("visits").desc(), F.col("teacher").asc()], keys=["subject"])
    return ranked.select("subject", "teacher", "visits", F.col("rank").cast("int"))


def teacher_ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per subject with all its (teacher, visits), most visited first."""
    counts = teacher_visits(table(spark, data_dir, "visit_urls"))
    grouped = counts.groupBy("subject").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("visits")).alias("neg"), "teacher"))).alias("l"),
        F.sum("visits").cast("bigint").alias("total_visits"),
    )
    teachers = F.transform(
        "l", lambda e: F.struct(e["teacher"].alias("teacher"), (-e["neg"]).cast("bigint").alias("visits"))
    )
    return grouped.select("subject", teachers.alias("teachers"), "total_visits")


def best_teacher_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most visited teacher of each subject; ties to the smaller name."""
    counts = teacher_visits(table(spark, data_dir, "visit_urls"))
    best = counts.groupBy("subject").agg(F.min(F.struct((-F.col("visits")).alias("neg"), "teacher")).alias("b"))
    return best.select("subject", F.col("b.teacher").alias("teacher"), (-F.col("b.neg")).cast("bigint").alias("visits"))


def subject_partitioned_visits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write visits into one folder partition per subject and read them back.

    ``partitionBy`` gives each subject its own folder, so no partition holds
    two subjects. Rows are not funnelled through one task per subject (a hot
    subject would make one huge task); each task sorts by subject and writes
    its share of every subject it holds.
    """
    out_dir = out_dir or work_path(spark, "subject_visits")
    rows = subject_teacher(table(spark, data_dir, "visit_urls"))
    rows.sortWithinPartitions("subject").write.mode("overwrite").partitionBy("subject").parquet(out_dir)
    back = spark.read.option("basePath", out_dir).schema("url string, teacher string, subject string").parquet(out_dir)
    return back.select("url", "subject", "teacher")


def first_n_visits(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Any ``n`` visit rows."""
    return table(spark, data_dir, "visit_urls").select("url").limit(n)


def first_n_per_subject(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Any ``n`` visit rows of each subject.

    Per-subject limits run as a window with a group limit: each task keeps at
    most ``n`` rows per subject before the shuffle, so a hot subject costs no
    more than a cold one.
    """
    visits = table(spark, data_dir, "visit_urls")
    subj = visits.select(F.coalesce(url_subject("url"), F.lit("")).alias("subject"), "url").where(F.col("subject") != "")
    w = Window.partitionBy("subject").orderBy("url")
    return subj.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= n).select("subject", "url")


def text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write visit URLs as text lines, replacing the folder; read them back."""
    from ripplekit.sources.files import read_lines, write_lines

    out_dir = out_dir or work_path(spark, "text_export")
    write_lines(table(spark, data_dir, "visit_urls").select(F.coalesce("url", F.lit("")).alias("line")), out_dir, mode="overwrite")
    return read_lines(spark, out_dir)


# Expected-result SQL (DuckDB dialect) for the visit rankings, used by the tests.
_TEACHER_VISITS_SQL = """
WITH p AS (SELECT split_part(split_part(url, '/', 3), '.', 1) AS subject, split_part(url, '/', 4) AS teacher
           FROM visit_urls),
c AS (SELECT subject, teacher, CAST(count(*) AS BIGINT) AS visits FROM p
      WHERE subject <> '' AND teacher <> '' GROUP BY subject, teacher)
"""

TEACHER_RANKS_SQL = _TEACHER_VISITS_SQL + """
SELECT subject, teacher, visits,
       CAST(row_number() OVER (PARTITION BY subject ORDER BY visits DESC, teacher) AS INTEGER) AS rank
FROM c
"""

BEST_TEACHER_SQL = _TEACHER_VISITS_SQL + """
SELECT subject, teacher, visits FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY visits DESC, teacher) AS rn FROM c
) WHERE rn = 1
"""

URL_LINES_SQL = "SELECT url AS line FROM visit_urls"
