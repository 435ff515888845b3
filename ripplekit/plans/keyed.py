"""Keyed socket-line jobs: validation, event-time windows, count windows,
sessions, routes and the watermark / allowed-lateness model.

A line ``<key> <epoch ms> <value>`` is valid when a split on single spaces
gives exactly three fields: a non-empty key, unsigned decimal digits and an
optionally negative decimal integer. Event time is epoch milliseconds (UTC);
windows are epoch-aligned and half-open ``[start, end)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplekit.functions.text import at
from ripplekit.operators.scan import Running, ordered_scan
from ripplekit.operators.sessions import sessions
from ripplekit.session import table, work_path
from ripplekit.sources.files import write_split

WINDOW_MS = 5000
DELAY_MS = 3000
LATENESS_MS = 2000


def parse_keyed_lines(lines: DataFrame) -> DataFrame:
    """``seq, valid, key, event_ms, value, value_text`` for every line."""
    f = F.split(F.col("line"), " ", -1)
    key, ms, val = at(f, 0), at(f, 1), at(f, 2)
    valid = (
        (F.size(f) == 3)
        & (key != "")
        & ms.rlike(r"^[0-9]+\z")
        & val.rlike(r"^-?[0-9]+\z")
        & ms.try_cast("bigint").isNotNull()
        & val.try_cast("bigint").isNotNull()
    )
    valid = F.coalesce(valid, F.lit(False))
    return lines.select(
        "seq",
        valid.alias("valid"),
        F.when(valid, key).alias("key"),
        F.when(valid, ms.try_cast("bigint")).alias("event_ms"),
        F.when(valid, val.try_cast("bigint")).alias("value"),
        F.when(valid, val).alias("value_text"),
    )


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_keyed_lines(table(spark, data_dir, "keyed_lines")).where("valid").drop("valid")


def keyed_line_validation(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse every line. Valid rows go to ``<out>/valid=true``, rejected lines,
    with null fields, to ``<out>/valid=false``; their number is logged."""
    out = out or work_path(spark, "validated_lines")
    parsed = parse_keyed_lines(table(spark, data_dir, "keyed_lines")).drop("value_text")
    write_split(parsed, "valid", out, rejected=F.count_if(~F.col("valid")))
    return spark.read.schema(parsed.schema).parquet(out).select(*parsed.columns)


def _ts(col: str = "event_ms") -> Column:
    return F.timestamp_millis(F.col(col))


def _window_cols(w: str = "w") -> list[Column]:
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def tumbling_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per key in 5 s tumbling event-time windows."""
    rows = valid_rows(spark, data_dir)
    agg = rows.groupBy("key", F.window(_ts(), "5 seconds").alias("w")).agg(F.count(F.lit(1)).alias("count"))
    return agg.select("key", *_window_cols(), "count")


def sliding_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per key over 10 s windows sliding every 5 s."""
    rows = valid_rows(spark, data_dir)
    agg = rows.groupBy("key", F.window(_ts(), "10 seconds", "5 seconds").alias("w")).agg(F.count(F.lit(1)).alias("count"))
    return agg.select("key", *_window_cols(), "count")


def sliding_key_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of values per key over 5 s windows sliding every 2 s."""
    rows = valid_rows(spark, data_dir)
    agg = rows.groupBy("key", F.window(_ts(), "5 seconds", "2 seconds").alias("w")).agg(
        F.sum("value").cast("bigint").alias("total")
    )
    return agg.select("key", *_window_cols(), "total")


def unkeyed_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of all values per 2 s tumbling window, across keys."""
    rows = valid_rows(spark, data_dir)
    agg = rows.groupBy(F.window(_ts(), "2 seconds").alias("w")).agg(
        F.sum("value").cast("bigint").alias("total"), F.count(F.lit(1)).alias("rows")
    )
    return agg.select(*_window_cols(), "total", "rows")


def window_max_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest value per key and 5 s window, compared as text."""
    rows = valid_rows(spark, data_dir)
    agg = rows.groupBy("key", F.window(_ts(), "5 seconds").alias("w")).agg(F.max("value_text").alias("max_value"))
    return agg.select("key", *_window_cols(), "max_value")


def window_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's 5 s window as a whole: event times ascending and the values
    in the same order (equal times by arrival)."""
    rows = valid_rows(spark, data_dir)
    agg = rows.groupBy("key", F.window(_ts(), "5 seconds").alias("w")).agg(
        F.sort_array(F.collect_list(F.struct("event_ms", "seq", "value"))).alias("l")
    )
    return agg.select(
        "key", *_window_cols(),
        F.transform("l", lambda e: e["event_ms"]).alias("event_times"),
        F.transform("l", lambda e: e["value"]).alias("values"),
    )


def window_fold_seeded(spark: SparkSession, data_dir: str, seed: int = 100) -> DataFrame:
    """Rows per key and 5 s window folded from ``seed`` (added once)."""
    rows = valid_rows(spark, data_dir)
    agg = rows.groupBy("key", F.window(_ts(), "5 seconds").alias("w")).agg(
        (F.lit(seed) + F.count(F.lit(1))).cast("bigint").alias("folded")
    )
    return agg.select("key", *_window_cols(), "folded")


def key_sessions(spark: SparkSession, data_dir: str, gap_ms: int = 5000) -> DataFrame:
    """Sessions per key: runs whose consecutive event times are at most ``gap_ms`` apart."""
    found = sessions(valid_rows(spark, data_dir), "key", "event_ms", gap_ms, ["value"])
    return found.select(
        "key", F.timestamp_millis("first").alias("session_start"), F.timestamp_millis(F.col("last") + gap_ms).alias("session_end"),
        "rows", F.col("value").alias("total"),
    )


def sensor_minute_series(spark: SparkSession, data_dir: str, first: str = "2025-06-03 09:00:00+00:00", minutes: int = 120) -> DataFrame:
    """An even series per key: one row a minute from ``first`` on, in which silent
    minutes carry the last known value.

    Readings are summed up per key and minute first, those before the series
    together; the window that carries values on sees only these few rows.
    """
    start = F.lit(first).cast("timestamp")
    minute = F.floor((F.col("event_ms") - F.unix_millis(start)) / 60_000).cast("int")
    rows = valid_rows(spark, data_dir).withColumn("minute", F.greatest(minute, F.lit(-1))).where(F.col("minute") < minutes)
    known = rows.groupBy("key", "minute").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_value"), F.max_by("value", F.struct("event_ms", "seq")).alias("latest")
    )
    grid = known.select("key").distinct().select("key", F.explode(F.sequence(F.lit(-1), F.lit(minutes - 1))).alias("minute"))
    so_far = Window.partitionBy("key").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    series = grid.join(known, ["key", "minute"], "left").withColumn("last_value", F.last("latest", ignorenulls=True).over(so_far))
    return series.where("minute >= 0").select(
        "key", F.timestamp_millis(F.unix_millis(start) + F.col("minute") * 60_000).alias("minute_start"),
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"), "mean_value", "last_value",
    )


def _arrival_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = valid_rows(spark, data_dir).select(F.col("seq").alias("arrival"), "key", "value")
    return ordered_scan(rows, ["key"], [F.col("arrival").asc()])


def count_window_sliding(spark: SparkSession, data_dir: str, size: int = 5, slide: int = 2) -> DataFrame:
    """At every ``slide``-th row of a key, the sum of its last ``size`` rows.

    Each row is sent to the (at most ``size // slide + 1``) firing rows whose
    window covers it; a firing exists only if its own row exists.
    """
    s = _arrival_positions(spark, data_dir)
    firing = F.explode(
        F.filter(F.sequence(F.col("seq"), F.col("seq") + size - 1), lambda n: n % slide == 0)
    )
    contrib = s.select("key", "seq", "value", firing.alias("row_no"))
    agg = contrib.groupBy("key", "row_no").agg(
        F.sum("value").cast("bigint").alias("total"), F.max(F.col("seq") == F.col("row_no")).alias("exists")
    )
    return agg.where("exists").select("key", F.col("row_no").cast("bigint").alias("row_no"), "total")


def count_window_tumbling(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Sum of each complete group of ``size`` consecutive rows of a key."""
    s = _arrival_positions(spark, data_dir)
    g = s.groupBy("key", (F.floor((F.col("seq") - 1) / size) + 1).cast("bigint").alias("group_no")).agg(
        F.sum("value").cast("bigint").alias("total"), F.count(F.lit(1)).alias("n")
    )
    return g.where(F.col("n") == size).select("key", "group_no", "total")


def parity_routes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Deliver even and odd values each to an output of their own, ``<out>/route=even``
    and ``<out>/route=odd``, and return both. No row is left for a main output."""
    out = out or work_path(spark, "parity_routes")
    routed = route_by_parity(valid_rows(spark, data_dir)).select("seq", "route", "tagged")
    write_split(routed, "route", out)
    return spark.read.schema(routed.schema).parquet(out).select(*routed.columns)


def route_by_parity(rows: DataFrame) -> DataFrame:
    """``route`` = 'even' / 'odd' by the value's parity, ``tagged`` = route
    followed by the value."""
    route = F.when(F.col("value") % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))
    return rows.withColumn("route", route).withColumn("tagged", F.concat(F.col("route"), F.col("value").cast("string")))


def range_partitioned_export(spark: SparkSession, data_dir: str, n: int = 8, out_dir: str | None = None) -> DataFrame:
    """Write the lines as ``n`` files with non-overlapping seq ranges and read
    them back with each file's rank by range."""
    out_dir = out_dir or work_path(spark, "range_export")
    lines = table(spark, data_dir, "keyed_lines")
    lines.repartitionByRange(n, "seq").write.mode("overwrite").parquet(out_dir)
    back = spark.read.parquet(out_dir).withColumn("_file", F.col("_metadata.file_path"))
    firsts = back.groupBy("_file").agg(F.min("seq").alias("_lo"))
    ranks = firsts.select("_file", F.dense_rank().over(_file_order()).cast("int").alias("file_rank"))
    return back.join(F.broadcast(ranks), "_file").select("seq", "line", "file_rank")


def _file_order():
    from pyspark.sql import Window

    # at most n rows: one per written file
    return Window.orderBy("_lo")


def kv_text_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``seq<TAB>line`` text and read it back as key and value."""
    from ripplekit.sources.files import read_kv_text, write_kv_text

    out_dir = out_dir or work_path(spark, "kv_text")
    write_kv_text(table(spark, data_dir, "keyed_lines"), "seq", "line", out_dir)
    return read_kv_text(spark, out_dir)


def sequence_file_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save (seq, line) pairs as a SequenceFile and load them back typed."""
    from ripplekit.sources.files import read_sequence_file, write_sequence_file

    out_dir = out_dir or work_path(spark, "seqfile")
    write_sequence_file(table(spark, data_dir, "keyed_lines"), "seq", "line", out_dir)
    return read_sequence_file(spark, out_dir, "seq", "line")


# ---------------------------------------------------------------- lateness


def with_watermark_routes(rows: DataFrame, delay_ms: int = DELAY_MS, lateness_ms: int = LATENESS_MS,
                          window_ms: int = WINDOW_MS, carried_max: int | None = None) -> DataFrame:
    """Route every valid row in arrival (seq) order.

    The watermark seen by a row is the largest event time of all earlier rows
    minus ``delay_ms`` (shared by all keys; none for the first row). With the
    window ``[start, end)`` of the row: ``on_time`` when watermark < end - 1,
    ``refire`` when end - 1 <= watermark < end - 1 + lateness, else
    ``too_late``. ``carried_max`` is the largest event time of rows before
    this frame (a previous micro-batch).
    """
    s = ordered_scan(rows, [], [F.col("seq").asc()], [Running("max_ms", "max", "event_ms")], before=True, position="_arrival")
    prev = F.col("max_ms_before")
    if carried_max is not None:
        prev = F.greatest(prev, F.lit(carried_max))
    wm = prev - delay_ms
    start = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(window_ms))
    end = start + window_ms
    route = (
        F.when(wm.isNull() | (wm < end - 1), F.lit("on_time"))
        .when(wm < end - 1 + lateness_ms, F.lit("refire"))
        .otherwise(F.lit("too_late"))
    )
    return s.select(*rows.columns, wm.alias("watermark"), start.alias("w_start"), end.alias("w_end"), route.alias("route"))


def late_window_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window firings with allowed lateness: one firing with the on-time rows,
    then one more per late-but-allowed row with all rows so far."""
    routed = with_watermark_routes(valid_rows(spark, data_dir).select("seq", "key", "event_ms", "value"))
    return firings_from_routes(routed)


def firings_from_routes(routed: DataFrame) -> DataFrame:
    kept = routed.where(F.col("route") != "too_late")
    per_window = kept.groupBy("key", "w_start", "w_end").agg(
        F.sort_array(F.collect_list(F.when(F.col("route") == "on_time", F.col("event_ms")))).alias("on_time"),
        F.sort_array(
            F.collect_list(F.when(F.col("route") == "refire", F.struct("seq", "event_ms")))
        ).alias("late"),
    )
    has_first = F.size("on_time") > 0
    late_firings = F.transform(
        F.sequence(F.lit(1), F.size("late")),
        lambda i: F.struct(
            i.alias("k"),
            F.array_sort(F.concat(F.col("on_time"), F.transform(F.slice("late", 1, i), lambda e: e["event_ms"]))).alias("times"),
        ),
    )
    firings = F.concat(
        F.when(has_first, F.array(F.struct(F.lit(0).alias("k"), F.col("on_time").alias("times")))).otherwise(
            F.array().cast("array<struct<k:int,times:array<bigint>>>")
        ),
        F.when(F.size("late") > 0, late_firings).otherwise(F.array().cast("array<struct<k:int,times:array<bigint>>>")),
    )
    exploded = per_window.select("key", "w_start", "w_end", F.posexplode(firings).alias("pos", "f"))
    return exploded.select(
        "key",
        F.timestamp_millis("w_start").alias("window_start"),
        F.timestamp_millis("w_end").alias("window_end"),
        (F.col("pos") + 1).cast("int").alias("firing_no"),
        F.col("f.times").alias("event_times"),
        F.size("f.times").cast("bigint").alias("count"),
    )


def late_rows_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose window had expired (past the allowed lateness) on arrival."""
    routed = with_watermark_routes(valid_rows(spark, data_dir).select("seq", "key", "event_ms", "value"))
    return routed.where(F.col("route") == "too_late").select(
        "seq", "key", "event_ms", "value", F.timestamp_millis("w_start").alias("window_start")
    )


# Expected-result SQL (DuckDB dialect) for the keyed-line jobs, used by the tests.
_VALID_LINES_SQL = """
WITH p AS (SELECT seq, string_split(line, ' ') AS f FROM keyed_lines),
v AS (
  SELECT seq, f[1] AS key, CAST(f[2] AS BIGINT) AS event_ms, CAST(f[3] AS BIGINT) AS value, f[3] AS value_text
  FROM p
  WHERE len(f) = 3 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+')
)
"""

LINE_VALIDATION_SQL = """
WITH p AS (SELECT seq, string_split(line, ' ') AS f FROM keyed_lines),
c AS (SELECT seq, f, coalesce(len(f) = 3 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]+')
                              AND regexp_full_match(f[3], '-?[0-9]+'), false) AS ok FROM p)
SELECT seq, ok AS valid, CASE WHEN ok THEN f[1] END AS key, CASE WHEN ok THEN CAST(f[2] AS BIGINT) END AS event_ms,
       CASE WHEN ok THEN CAST(f[3] AS BIGINT) END AS value
FROM c
"""

TUMBLING_COUNTS_SQL = _VALID_LINES_SQL + """
SELECT key, make_timestamp((event_ms // 5000) * 5000 * 1000) AS window_start,
       make_timestamp(((event_ms // 5000) * 5000 + 5000) * 1000) AS window_end, CAST(count(*) AS BIGINT) AS count
FROM v GROUP BY ALL
"""

SLIDING_COUNTS_SQL = _VALID_LINES_SQL + """
, w AS (SELECT key, (event_ms // 5000) * 5000 - k * 5000 AS s FROM v, (SELECT unnest([0, 1]) AS k))
SELECT key, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       CAST(count(*) AS BIGINT) AS count
FROM w GROUP BY key, s
"""

SLIDING_SUMS_SQL = _VALID_LINES_SQL + """
, w AS (SELECT key, value, event_ms, (event_ms // 2000) * 2000 - k * 2000 AS s FROM v, (SELECT unnest([0, 1, 2]) AS k))
SELECT key, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 5000) * 1000) AS window_end,
       CAST(sum(value) AS BIGINT) AS total
FROM w WHERE event_ms < s + 5000 GROUP BY key, s
"""

UNKEYED_SUMS_SQL = _VALID_LINES_SQL + """
SELECT make_timestamp((event_ms // 2000) * 2000 * 1000) AS window_start,
       make_timestamp(((event_ms // 2000) * 2000 + 2000) * 1000) AS window_end,
       CAST(sum(value) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS rows
FROM v GROUP BY ALL
"""

MAX_VALUE_TEXT_SQL = _VALID_LINES_SQL + """
SELECT key, make_timestamp((event_ms // 5000) * 5000 * 1000) AS window_start,
       make_timestamp(((event_ms // 5000) * 5000 + 5000) * 1000) AS window_end, max(value_text) AS max_value
FROM v GROUP BY ALL
"""

SEEDED_WINDOW_COUNTS_SQL = _VALID_LINES_SQL + """
SELECT key, make_timestamp((event_ms // 5000) * 5000 * 1000) AS window_start,
       make_timestamp(((event_ms // 5000) * 5000 + 5000) * 1000) AS window_end, CAST(100 + count(*) AS BIGINT) AS folded
FROM v GROUP BY ALL
"""

WINDOW_CONTENTS_SQL = _VALID_LINES_SQL + """
SELECT key, make_timestamp((event_ms // 5000) * 5000 * 1000) AS window_start,
       make_timestamp(((event_ms // 5000) * 5000 + 5000) * 1000) AS window_end,
       list(event_ms ORDER BY event_ms, seq) AS event_times, list(value ORDER BY event_ms, seq) AS values
FROM v GROUP BY ALL
"""

SESSIONS_SQL = _VALID_LINES_SQL + """
, g AS (SELECT *, CASE WHEN lag(event_ms) OVER w IS NULL OR event_ms - lag(event_ms) OVER w > 5000 THEN 1 ELSE 0 END AS st
        FROM v WINDOW w AS (PARTITION BY key ORDER BY event_ms, seq)),
s AS (SELECT *, sum(st) OVER (PARTITION BY key ORDER BY event_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT key, make_timestamp(min(event_ms) * 1000) AS session_start, make_timestamp((max(event_ms) + 5000) * 1000) AS session_end,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum(value) AS BIGINT) AS total
FROM s GROUP BY key, sid
"""

MINUTE_SERIES_SQL = _VALID_LINES_SQL + """
, m AS (SELECT unnest(range(120)) * 60000 + 1748941200000 AS ms),
k AS (SELECT DISTINCT key FROM v WHERE event_ms < 1748941200000 + 7200000)
SELECT key, make_timestamp(ms * 1000) AS minute_start, (SELECT count(*) FROM v WHERE v.key = k.key AND event_ms BETWEEN ms AND ms + 59999) AS readings,
       (SELECT avg(value) FROM v WHERE v.key = k.key AND event_ms BETWEEN ms AND ms + 59999) AS mean_value,
       (SELECT max_by(value, (event_ms, seq)) FROM v WHERE v.key = k.key AND event_ms < ms + 60000) AS last_value
FROM k, m
"""

SLIDING_COUNT_WINDOW_SQL = _VALID_LINES_SQL + """
, r AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn,
               sum(value) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS t FROM v)
SELECT key, CAST(rn AS BIGINT) AS row_no, CAST(t AS BIGINT) AS total FROM r WHERE rn % 2 = 0
"""

TUMBLING_COUNT_WINDOW_SQL = _VALID_LINES_SQL + """
, r AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn FROM v)
SELECT key, CAST((rn - 1) // 5 + 1 AS BIGINT) AS group_no, CAST(sum(value) AS BIGINT) AS total
FROM r GROUP BY key, (rn - 1) // 5 HAVING count(*) = 5
"""

PARITY_ROUTES_SQL = _VALID_LINES_SQL + """
SELECT seq, CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS route,
       CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END || CAST(value AS VARCHAR) AS tagged
FROM v
"""

TOO_LATE_ROWS_SQL = _VALID_LINES_SQL + """
, m AS (SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm,
               (event_ms // 5000) * 5000 AS ws FROM v)
SELECT seq, key, event_ms, value, make_timestamp(ws * 1000) AS window_start FROM m
WHERE wm IS NOT NULL AND wm >= ws + 5000 - 1 + 2000
"""

KEY_VALUE_TEXT_SQL = "SELECT CAST(seq AS VARCHAR) AS key, line AS value FROM keyed_lines"

SEQUENCE_PAIRS_SQL = "SELECT seq, line FROM keyed_lines"
