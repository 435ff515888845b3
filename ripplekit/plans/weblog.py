"""Web-log metrics over raw access-log lines.

Fields are split on single spaces (empty fields at the end of a line are
dropped, doubled spaces give empty inner fields). Field 0 is the client,
field 3 the ``[dd/Mon/yyyy:HH:mm:ss`` time and field 10 the quoted referrer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplekit.functions.text import at, fields, first_token
from ripplekit.operators.scan import global_rank, ordered_scan
from ripplekit.session import table, work_path


def access_fields(lines: DataFrame) -> DataFrame:
    return lines.select("line", fields("line", " ", drop_trailing_empty=True).alias("f"))


def web_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views (every line) and unique visitors (distinct client text)
    computed in one scan and one aggregation."""
    log = table(spark, data_dir, "access_log")
    return log.agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count_distinct(first_token("line")).alias("unique_visitors"),
    )


def referrer_counts(lines: DataFrame) -> DataFrame:
    """Lines per referrer (field 10, quotes kept) among lines of at least 11 fields."""
    f = access_fields(lines)
    return (
        f.where(F.size("f") >= 11)
        .groupBy(at("f", 10).alias("referrer"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def top_referrers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent referrers, ties by referrer text."""
    counts = referrer_counts(table(spark, data_dir, "access_log"))
    top = counts.orderBy(F.col("hits").desc(), F.col("referrer").asc()).limit(k)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "referrer", "hits"
    )


def _rank_window():
    # ranks the at most k rows left after the limit
    return Window.orderBy(F.col("hits").desc(), F.col("referrer").asc())


def dated_views(lines: DataFrame) -> DataFrame:
    """Lines with a valid time, counted per ``day`` (UTC), ``client`` text and
    ``referrer`` (null where the line has none): few rows for many lines."""
    f = access_fields(lines)
    stamp = at("f", 3)
    ts = F.when(stamp.startswith("["), F.try_to_timestamp(F.substring(stamp, 2, 1 << 20), F.lit("dd/MMM/yyyy:HH:mm:ss")))
    dated = f.select(F.to_date(ts).alias("day"), at("f", 0).alias("client"), F.when(F.size("f") >= 11, at("f", 10)).alias("referrer"))
    return dated.where(F.col("day").isNotNull()).groupBy("day", "client", "referrer").agg(F.count(F.lit(1)).alias("views"))


def daily_web_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day: page views, unique visitors and the top referrer."""
    views = dated_views(table(spark, data_dir, "access_log"))
    daily = views.groupBy("day", "client").agg(F.sum("views").alias("views")).groupBy("day").agg(
        F.sum("views").alias("page_views"), F.count(F.lit(1)).alias("unique_visitors")
    )
    # No filter here: it would sink below the counting, which could then not be shared with the figures above.
    refs = views.groupBy("day", "referrer").agg(F.sum("views").alias("n"))
    named = F.when(F.col("referrer").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("referrer")))
    best = refs.groupBy("day").agg(F.min(named).alias("b"))
    return daily.join(best, "day", "left").select(
        "day", "page_views", "unique_visitors",
        F.col("b.referrer").alias("top_referrer"), F.coalesce(-F.col("b.neg"), F.lit(0)).cast("bigint").alias("top_referrer_hits"),
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the visitors first seen on a day come back on each later day."""
    seen = dated_views(table(spark, data_dir, "access_log")).groupBy("client").agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days"))
    later = seen.select("first_day", F.explode("days").alias("day")).groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
    # One row per pair of days: the cohort's own day comes first.
    cohort = F.first("visitors").over(Window.partitionBy("first_day").orderBy("days_later"))
    counts = later.agg(F.count(F.lit(1)).alias("visitors")).withColumn("cohort_size", cohort)
    return counts.withColumn("retention", F.col("visitors") / F.col("cohort_size"))


#: The parts of a whole access-log line, in order.
_LINE = (
    r'^([^ ]+) +[^ ]+ +[^ ]+ +\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]'
    r' +"([^ "]+) ([^ "]+) ([^ "]+)" +([0-9]{3}) +([0-9]{1,18}|-) +"([^"]*)" +"([^"]*)" *\z'
)


def page_transitions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """How often each page led straight to another, began a visit (from null) or ended one (to null).

    A visitor's requests are numbered by an ordered scan, and each is joined to
    the one before it by that number, so a busy visitor is spread over many tasks.
    """
    f = access_fields(table(spark, data_dir, "access_log").distinct())
    at_time = F.when(at("f", 3).startswith("["), F.try_to_timestamp(F.substring(at("f", 3), 2, 1 << 20), F.lit("dd/MMM/yyyy:HH:mm:ss")))
    requests = f.select(at("f", 0).alias("visitor"), F.unix_seconds(at_time).alias("time"), at("f", 6).alias("path")).where("time IS NOT NULL AND path <> ''")
    numbered = ordered_scan(requests, ["visitor"], [F.col("time").asc(), F.col("path").asc()])
    before = numbered.select("visitor", (F.col("seq") + 1).alias("seq"), F.col("time").alias("time_before"), F.col("path").alias("path_before"))
    steps = numbered.join(before, ["visitor", "seq"], "full")
    step = lambda origin, target: F.struct(origin.alias("from_path"), target.alias("to_path"))
    no_page, one, other = F.lit(None).cast("string"), F.col("path_before"), F.col("path")
    apart = F.col("time") - F.col("time_before") > gap_minutes * 60
    moves = F.when(one.isNull() | other.isNull(), F.array(step(one, other))).when(apart, F.array(step(one, no_page), step(no_page, other))).otherwise(F.array(step(one, other)))
    each = steps.select("visitor", F.inline(moves)).groupBy("from_path", "to_path", "visitor").agg(F.count(F.lit(1)).alias("times"))
    return each.groupBy("from_path", "to_path").agg(F.sum("times").alias("transitions"), F.count(F.lit(1)).alias("visitors"))


def load_access_log(lines: DataFrame, log_name: str, table_dir: str, quarantine_dir: str) -> None:
    """Add a log to the typed table in ``table_dir``, split by day.

    Lines that cannot be read go unchanged to ``quarantine_dir``. Both keep what
    came from ``log_name`` (letters, digits, ``_``, ``-`` and ``.``) apart, so
    loading a log again replaces its own rows.
    """
    part = lambda i: F.regexp_extract("line", _LINE, i)
    given = lambda i: F.nullif(part(i), F.lit("-"))
    time = F.try_to_timestamp(part(2), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    rows = lines.select(
        "line", F.to_date(time).alias("day"), time.alias("request_time"), part(1).alias("client"), part(3).alias("method"), part(4).alias("path"),
        part(5).alias("protocol"), part(6).try_cast("int").alias("status"), given(7).try_cast("bigint").alias("bytes"), given(8).alias("referrer"), given(9).alias("user_agent"),
    )
    # A log has a folder of its own, so that days it no longer holds go as well.
    folder = f"log={log_name}"
    rows.where("request_time IS NOT NULL").drop("line").write.mode("overwrite").partitionBy("day").parquet(f"{table_dir}/{folder}")
    rows.where("request_time IS NULL").select("line").write.mode("overwrite").parquet(f"{quarantine_dir}/{folder}")


def access_log_table(spark: SparkSession, data_dir: str, table_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Load the access log into a typed table split by day, and return the table."""
    base = work_path(spark, "access_log")
    table_dir = table_dir or f"{base}/table"
    load_access_log(table(spark, data_dir, "access_log"), "access_log", table_dir, quarantine_dir or f"{base}/quarantine")
    columns = "request_time timestamp, client string, method string, path string, protocol string, status int, bytes bigint, referrer string, user_agent string"
    return spark.read.schema(f"{columns}, day date, log string").parquet(table_dir).select("day", *[c.split()[0] for c in columns.split(", ")])


def client_ip_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per client text over both request logs, every line kept."""
    access = table(spark, data_dir, "access_log").select(
        first_token("line").alias("client"), F.lit(1).alias("a"), F.lit(0).alias("h")
    )
    hf = fields("line", "|")
    http = (
        table(spark, data_dir, "http_log")
        .where(F.size(hf) >= 2)
        .select(at(hf, 1).alias("client"), F.lit(0).alias("a"), F.lit(1).alias("h"))
    )
    both = access.unionByName(http).where(F.col("client") != "")
    return both.groupBy("client").agg(
        F.sum("a").cast("bigint").alias("access_hits"),
        F.sum("h").cast("bigint").alias("http_hits"),
        F.count(F.lit(1)).alias("hits"),
    )


def popular_url_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per last URL segment, ranked by visits descending then tail."""
    from ripplekit.functions.text import url_tail

    counts = (
        table(spark, data_dir, "visit_urls")
        .groupBy(F.coalesce(url_tail("url"), F.lit("")).alias("tail"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    ranked = global_rank(counts, [F.col("visits").desc(), F.col("tail").asc()])
    return ranked.select(F.col("rank").cast("int"), "tail", "visits")


# Expected-result SQL (DuckDB dialect) for the web-log jobs, used by the tests.
VIEWS_AND_VISITORS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS page_views,
       CAST(count(DISTINCT split_part(line, ' ', 1)) AS BIGINT) AS unique_visitors
FROM access_log
"""

TOP_REFERRERS_SQL = """
WITH f AS (SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM access_log),
r AS (SELECT f[11] AS referrer, CAST(count(*) AS BIGINT) AS hits FROM f WHERE len(f) >= 11 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, referrer) AS INTEGER) AS rank, referrer, hits
FROM r ORDER BY hits DESC, referrer LIMIT 5
"""

HITS_PER_CLIENT_SQL = """
WITH u AS (
  SELECT split_part(line, ' ', 1) AS client, 1 AS a, 0 AS h FROM access_log
  UNION ALL
  SELECT string_split(line, '|')[2], 0, 1 FROM http_log WHERE len(string_split(line, '|')) >= 2
)
SELECT client, CAST(sum(a) AS BIGINT) AS access_hits, CAST(sum(h) AS BIGINT) AS http_hits,
       CAST(count(*) AS BIGINT) AS hits
FROM u WHERE client <> '' GROUP BY client
"""

VISITS_PER_URL_TAIL_SQL = """
WITH c AS (SELECT regexp_extract(url, '[^/]*$') AS tail, CAST(count(*) AS BIGINT) AS visits
           FROM visit_urls GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY visits DESC, tail) AS INTEGER) AS rank, tail, visits FROM c
"""

_DATED_SQL = """
WITH f AS (SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM access_log),
dated AS (SELECT f[1] AS client, f[11] AS referrer, try_strptime(f[4], '[%d/%b/%Y:%H:%M:%S')::DATE AS day FROM f WHERE f[4][1] = '[')
"""

DAILY_METRICS_SQL = _DATED_SQL + """
, r AS (SELECT day, referrer, count(*) AS n, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, referrer) AS k
        FROM dated WHERE referrer IS NOT NULL GROUP BY day, referrer),
d AS (SELECT day, count(*) AS page_views, count(DISTINCT client) AS unique_visitors FROM dated WHERE day IS NOT NULL GROUP BY day)
SELECT d.*, referrer AS top_referrer, coalesce(n, 0) AS top_referrer_hits FROM d LEFT JOIN r ON r.day = d.day AND k = 1
"""

RETENTION_SQL = _DATED_SQL + """
, v AS (SELECT DISTINCT client, day, min(day) OVER (PARTITION BY client) AS first_day FROM dated WHERE day IS NOT NULL),
c AS (SELECT first_day, count(DISTINCT client) AS cohort_size FROM v GROUP BY first_day)
SELECT first_day, (day - first_day)::INT AS days_later, count(*) AS visitors, cohort_size, count(*) / cohort_size AS retention
FROM v JOIN c USING (first_day) GROUP BY first_day, day, cohort_size
"""

ACCESS_TABLE_SQL = r"""
WITH m AS (SELECT regexp_extract(line, '^([^ ]+) +[^ ]+ +[^ ]+ +\[([^\]]+)\] +"([^ "]+) ([^ "]+) ([^ "]+)" +([0-9]{3}) +([0-9]{1,18}|-) +"([^"]*)" +"([^"]*)" *$',
                                 ['client', 'time', 'method', 'path', 'protocol', 'status', 'bytes', 'referrer', 'agent']) AS m FROM access_log),
t AS (SELECT try_strptime(m.time, '%d/%b/%Y:%H:%M:%S %z')::TIMESTAMP AS moment, m FROM m)
SELECT moment::DATE AS day, moment AS request_time, m.client, m.method, m.path, m.protocol, m.status::INT AS status, nullif(m.bytes, '-')::BIGINT AS bytes,
       nullif(m.referrer, '-') AS referrer, nullif(m.agent, '-') AS user_agent
FROM t WHERE moment IS NOT NULL
"""

PAGE_TRANSITIONS_SQL = """
WITH f AS (SELECT string_split(line, ' ') AS f FROM (SELECT DISTINCT line FROM access_log)),
q AS (SELECT f[1] AS visitor, try_strptime(f[4], '[%d/%b/%Y:%H:%M:%S') AS t, f[7] AS path FROM f WHERE f[7] <> ''),
n AS (SELECT *, lag(t) OVER w AS t0, lag(path) OVER w AS p0, lead(t) OVER w AS t1 FROM q WHERE t IS NOT NULL WINDOW w AS (PARTITION BY visitor ORDER BY t, path)),
m AS (SELECT visitor, CASE WHEN t - t0 <= INTERVAL 30 MINUTE THEN p0 END AS from_path, path AS to_path FROM n
      UNION ALL SELECT visitor, path, NULL FROM n WHERE t1 IS NULL OR t1 - t > INTERVAL 30 MINUTE)
SELECT from_path, to_path, count(*) AS transitions, count(DISTINCT visitor) AS visitors FROM m GROUP BY ALL
"""
