"""Order-stream analytics: summaries, row-holding extremes, running totals,
changelogs, calendars and round trips of the order table.

Order rows: ``order_id string, user_id bigint, money bigint, create_time
bigint`` (epoch ms). A null ``user_id`` is one group of its own. Rows with the
same ``order_id`` are redelivered copies of one order.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplekit.functions.time import epoch_day
from ripplekit.operators.joins import lookup
from ripplekit.operators.scan import Running, ordered_scan
from ripplekit.session import table, work_path

ORDER_SCHEMA = "order_id string, user_id bigint, money bigint, create_time bigint"


def _arrival_order() -> list:
    """Each user's orders by create_time, then order_id."""
    return [F.col("create_time").asc_nulls_first(), F.col("order_id").asc_nulls_first()]


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "order_stream")


def order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct order_id (copies are identical rows)."""
    return orders(spark, data_dir).dropDuplicates(["order_id"]).select("order_id", "user_id", "money", "create_time")


def order_max_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest money per user: keys and maximum only."""
    return orders(spark, data_dir).groupBy("user_id").agg(F.max("money").alias("max_money"))


def _extreme_row(df: DataFrame, largest: bool) -> DataFrame:
    key = F.struct("money", "create_time", "order_id")
    pick = F.max(key) if largest else F.min(key)
    best = df.where(F.col("money").isNotNull()).groupBy("user_id").agg(pick.alias("r"))
    return best.select("user_id", F.col("r.order_id").alias("order_id"), F.col("r.money").alias("money"),
                       F.col("r.create_time").alias("create_time"))


def order_min_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole order with each user's smallest money; ties to the earliest
    create_time, then the smallest order_id."""
    return _extreme_row(orders(spark, data_dir), largest=False)


def order_max_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole order with each user's largest money; ties to the latest order."""
    return _extreme_row(orders(spark, data_dir), largest=True)


def order_money_by_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money and order count per user and UTC calendar day."""
    return orders(spark, data_dir).groupBy("user_id", epoch_day("create_time").alias("day")).agg(
        F.sum("money").cast("bigint").alias("money"), F.count(F.lit(1)).alias("orders")
    )


def summarize(df: DataFrame, keys: list[str]) -> DataFrame:
    """Total, largest, smallest money and row count per key."""
    return df.groupBy(*keys).agg(
        F.sum("money").cast("bigint").alias("total_money"),
        F.max("money").alias("max_money"),
        F.min("money").alias("min_money"),
        F.count(F.lit(1)).alias("order_count"),
    )


def order_summary_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize(orders(spark, data_dir), ["user_id"])


def order_total_with_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ungrouped reduction labelled with the earliest order's id; empty input
    gives no row."""
    agg = orders(spark, data_dir).agg(
        F.min(F.struct("create_time", "order_id")).alias("first"),
        F.sum("money").cast("bigint").alias("total_money"),
        F.count(F.lit(1)).alias("orders"),
    )
    return agg.where(F.col("orders") > 0).select(
        F.col("first.order_id").alias("first_order_id"), "total_money", "orders"
    )


def seeded_money_sum(spark: SparkSession, data_dir: str, seed: int = 10) -> DataFrame:
    """``seed`` + total money; the seed is added once, after the merge."""
    return orders(spark, data_dir).agg(
        (F.lit(seed) + F.coalesce(F.sum("money"), F.lit(0))).cast("bigint").alias("total")
    )


def minute_calendar_orders(spark: SparkSession, data_dir: str, day: str = "2025-06-03") -> DataFrame:
    """Orders and money per minute of ``day`` (UTC), every minute listed.

    The 1,440-row calendar is generated by ``spark.range`` and joined to the
    per-minute aggregate; its size is fixed, so it is broadcast.
    """
    start = int(_dt.datetime.fromisoformat(day).replace(tzinfo=_dt.timezone.utc).timestamp())
    start_min = start // 60
    per_minute = (
        orders(spark, data_dir)
        .select(F.floor(F.col("create_time") / 60000).alias("m"), "money")
        .where((F.col("m") >= start_min) & (F.col("m") < start_min + 1440))
        .groupBy("m")
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("money"), F.lit(0)).alias("money"))
    )
    calendar = spark.range(start_min, start_min + 1440).withColumnRenamed("id", "m")
    joined = per_minute.join(F.broadcast(calendar), "m", "right")
    return joined.select(
        F.timestamp_seconds(F.col("m") * 60).alias("minute_start"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("money", F.lit(0)).cast("bigint").alias("money"),
    )


def order_running_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's running money after every order (ordered scan, so a hot
    user is spread over many tasks)."""
    rows = orders(spark, data_dir).where(F.col("user_id").isNotNull()).select("user_id", "order_id", "money", "create_time")
    scanned = ordered_scan(rows, ["user_id"], _arrival_order(), [Running("running_money", "sum", "money")])
    return scanned.select("user_id", "seq", "order_id", "running_money")


def order_summary_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user summary as a changelog: ``+I`` for the first order, then
    ``-U`` (summary before the row) and ``+U`` (after) for each later one."""
    rows = orders(spark, data_dir).select("user_id", "order_id", "money", "create_time")
    aggs = [
        Running("total", "sum", "money"),
        Running("nn", "count", "money"),
        Running("mx", "max", "money"),
        Running("mn", "min", "money"),
    ]
    s = ordered_scan(rows, ["user_id"], _arrival_order(), aggs, before=True)

    def summary(op: str, suffix: str, count_col: str):
        total = F.when(F.col("nn" + suffix) > 0, F.col("total" + suffix))
        return F.struct(
            F.lit(op).alias("op"),
            total.cast("bigint").alias("total_money"),
            F.col("mx" + suffix).cast("bigint").alias("max_money"),
            F.col("mn" + suffix).cast("bigint").alias("min_money"),
            F.col(count_col).cast("bigint").alias("order_count"),
        )

    events = F.when(F.col("seq") == 1, F.array(summary("+I", "", "seq"))).otherwise(
        F.array(summary("-U", "_before", "seq_before"), summary("+U", "", "seq"))
    )
    return s.select("user_id", "seq", F.inline(events)).select(
        "user_id", "seq", "op", "total_money", "max_money", "min_money", "order_count"
    )


def order_average_every_three(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Integer mean of every complete group of ``n`` consecutive orders."""
    rows = (
        orders(spark, data_dir)
        .where(F.col("user_id").isNotNull() & F.col("money").isNotNull())
        .select("user_id", "order_id", "money", "create_time")
    )
    s = ordered_scan(rows, ["user_id"], _arrival_order())
    groups = s.groupBy("user_id", (F.floor((F.col("seq") - 1) / n) + 1).cast("bigint").alias("group_no")).agg(
        F.sum("money").alias("s"), F.count(F.lit(1)).alias("c")
    )
    return groups.where(F.col("c") == n).select("user_id", "group_no", (F.col("s") / n).cast("bigint").alias("avg_money"))


def order_student_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the student's name ('' for a miss)."""
    return lookup(orders(spark, data_dir), table(spark, data_dir, "students"), "user_id", "id", "name", "student_name", "").select(
        "order_id", "user_id", "money", "create_time", "student_name"
    )


def top_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest distinct orders by money (ties: order_id, time, user)."""
    order = [
        F.col("money").desc(),
        F.col("order_id").asc(),
        F.col("create_time").asc(),
        F.col("user_id").asc_nulls_last(),
    ]
    top = orders(spark, data_dir).where(F.col("money").isNotNull()).distinct().orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "order_id", "user_id", "money", "create_time",
    )


MEAN_FUNCTION = "mean_of_partials"


def register_mean_function(spark: SparkSession, name: str = MEAN_FUNCTION) -> None:
    """Register ``name(partial_sum, partial_count)``: a grouped aggregate
    (pandas UDF) returning ``sum(partial_sum) / sum(partial_count)`` as a
    double, null when the count is 0.

    It merges partial (sum, count) buffers, so callers feed it partial
    aggregates and each group holds at most one row per input partition.
    """
    @F.pandas_udf("double")
    def mean_of_partials(s: pd.Series, c: pd.Series) -> float:
        total = c.sum()
        return float(s.sum()) / float(total) if total else None

    spark.udf.register(name, mean_of_partials)


def order_mean_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean money per user through a registered aggregate called from SQL.

    Partial sums and counts are built per input partition first (a built-in
    map-side aggregation), then the registered function merges them.
    """
    register_mean_function(spark)
    view = "orders_for_mean"
    orders(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT user_id, {MEAN_FUNCTION}(part_sum, part_count) AS mean_money
        FROM (
          SELECT user_id, spark_partition_id() AS part,
                 sum(money) AS part_sum, count(money) AS part_count
          FROM {view}
          GROUP BY user_id, spark_partition_id()
        )
        GROUP BY user_id
        """
    )


def parquet_archive_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the order rows as Parquet and reload them."""
    from ripplekit.sources.files import read_parquet, write_parquet

    out_dir = out_dir or work_path(spark, "orders_parquet")
    write_parquet(orders(spark, data_dir), out_dir)
    return read_parquet(spark, out_dir)


def json_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the orders as JSON lines; read them back with the order schema."""
    from ripplekit.sources.files import read_json, write_json

    out_dir = out_dir or work_path(spark, "orders_json")
    write_json(orders(spark, data_dir), out_dir)
    return read_json(spark, out_dir, ORDER_SCHEMA)


# Expected-result SQL (DuckDB dialect) for the order jobs, used by the tests.
SUMMARY_BY_USER_SQL = """
SELECT user_id, CAST(sum(money) AS BIGINT) AS total_money, max(money) AS max_money, min(money) AS min_money,
       CAST(count(*) AS BIGINT) AS order_count
FROM order_stream GROUP BY user_id
"""

MAX_MONEY_BY_USER_SQL = "SELECT user_id, max(money) AS max_money FROM order_stream GROUP BY user_id"

MIN_MONEY_ROW_SQL = """
SELECT user_id, order_id, money, create_time FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY money, create_time, order_id) AS rn
  FROM order_stream WHERE money IS NOT NULL
) WHERE rn = 1
"""

MAX_MONEY_ROW_SQL = """
SELECT user_id, order_id, money, create_time FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY money DESC, create_time DESC, order_id DESC) AS rn
  FROM order_stream WHERE money IS NOT NULL
) WHERE rn = 1
"""

MONEY_BY_USER_DAY_SQL = """
SELECT user_id, CAST(DATE '1970-01-01' + CAST(floor(create_time / 86400000) AS INTEGER) AS DATE) AS day,
       CAST(sum(money) AS BIGINT) AS money, CAST(count(*) AS BIGINT) AS orders
FROM order_stream GROUP BY ALL
"""

DISTINCT_ORDERS_SQL = "SELECT DISTINCT order_id, user_id, money, create_time FROM order_stream"

TOTAL_WITH_FIRST_ORDER_SQL = """
SELECT arg_min(order_id, (create_time, order_id)) AS first_order_id, CAST(sum(money) AS BIGINT) AS total_money,
       CAST(count(*) AS BIGINT) AS orders
FROM order_stream HAVING count(*) > 0
"""

SEEDED_TOTAL_SQL = "SELECT CAST(10 + coalesce(sum(money), 0) AS BIGINT) AS total FROM order_stream"

MEAN_MONEY_BY_USER_SQL = "SELECT user_id, CAST(avg(money) AS DOUBLE) AS mean_money FROM order_stream GROUP BY user_id"

ORDERS_PER_MINUTE_SQL = """
WITH m AS (SELECT range AS m FROM range(CAST(epoch(TIMESTAMP '2025-06-03 00:00:00') AS BIGINT) // 60,
                                        CAST(epoch(TIMESTAMP '2025-06-03 00:00:00') AS BIGINT) // 60 + 1440)),
o AS (SELECT create_time // 60000 AS m, count(*) AS n, coalesce(sum(money), 0) AS s FROM order_stream GROUP BY 1)
SELECT make_timestamp(m.m * 60000000) AS minute_start, CAST(coalesce(o.n, 0) AS BIGINT) AS orders,
       CAST(coalesce(o.s, 0) AS BIGINT) AS money
FROM m LEFT JOIN o ON m.m = o.m
"""

RUNNING_MONEY_SQL = """
SELECT user_id, CAST(row_number() OVER w AS BIGINT) AS seq, order_id,
       CAST(coalesce(sum(money) OVER w, 0) AS BIGINT) AS running_money
FROM order_stream WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY create_time, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SUMMARY_CHANGELOG_SQL = """
WITH s AS (
  SELECT user_id, CAST(row_number() OVER w AS BIGINT) AS seq,
         CAST(sum(money) OVER w AS BIGINT) AS total_money, max(money) OVER w AS max_money,
         min(money) OVER w AS min_money, CAST(count(*) OVER w AS BIGINT) AS order_count
  FROM order_stream
  WINDOW w AS (PARTITION BY user_id ORDER BY create_time, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT user_id, seq, CASE WHEN seq = 1 THEN '+I' ELSE '+U' END AS op, total_money, max_money, min_money, order_count
FROM s
UNION ALL
SELECT a.user_id, a.seq, '-U', b.total_money, b.max_money, b.min_money, b.order_count
FROM s a JOIN s b ON a.user_id IS NOT DISTINCT FROM b.user_id AND b.seq = a.seq - 1
"""

AVERAGE_OF_THREE_SQL = """
WITH s AS (
  SELECT user_id, money, row_number() OVER (PARTITION BY user_id ORDER BY create_time, order_id) AS rn
  FROM order_stream WHERE user_id IS NOT NULL AND money IS NOT NULL
)
SELECT user_id, CAST((rn - 1) // 3 + 1 AS BIGINT) AS group_no, CAST(trunc(sum(money) / 3) AS BIGINT) AS avg_money
FROM s GROUP BY user_id, (rn - 1) // 3 HAVING count(*) = 3
"""

ORDERS_WITH_STUDENT_SQL = """
SELECT o.order_id, o.user_id, o.money, o.create_time, coalesce(s.name, '') AS student_name
FROM order_stream o LEFT JOIN students s ON s.id = o.user_id
"""

TOP_TEN_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY money DESC, order_id, create_time, user_id NULLS LAST) AS INTEGER) AS rank,
       order_id, user_id, money, create_time
FROM (SELECT DISTINCT * FROM order_stream WHERE money IS NOT NULL)
ORDER BY money DESC, order_id, create_time, user_id NULLS LAST LIMIT 10
"""

ORDER_ROWS_SQL = "SELECT order_id, user_id, money, create_time FROM order_stream"
