"""Click-stream jobs over topic records of user activity.

A record's ``value`` is a JSON click event. Decoding keeps the record's
position (topic, partition, offset) and append time ``ts``; records that
cannot be decoded are set aside, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplekit.functions.records import decode_click_value
from ripplekit.operators.scan import Running, ordered_scan
from ripplekit.operators.sessions import sessions
from ripplekit.session import table, work_path
from ripplekit.sources.files import write_split

EVENT_COLUMNS = ["topic", "partition", "offset", "ts", "user_id", "event_time", "event_type", "product_id"]


def decode_records(records: DataFrame) -> DataFrame:
    """Every record with its decoded fields and a ``valid`` flag."""
    d = decode_click_value("value")
    return records.select(
        "topic", "partition", "offset", "ts", "key", "value",
        d["valid"].alias("valid"),
        d["user_id"].alias("user_id"),
        d["event_time"].alias("event_time"),
        d["event_type"].alias("event_type"),
        d["product_id"].alias("product_id"),
    )


def click_events(records: DataFrame) -> DataFrame:
    """The valid decoded events (duplicates kept)."""
    return decode_records(records).where("valid").select(*EVENT_COLUMNS)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_events(table(spark, data_dir, "click_records"))


def click_decode_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Decode records in one pass and return the events.

    Events go to ``<out>/valid=true``, undecodable records with their position
    and value to ``<out>/valid=false``; both are counted in the log.
    """
    out = out or work_path(spark, "decoded_clicks")
    decoded = decode_records(table(spark, data_dir, "click_records"))
    write_split(decoded, "valid", out, valid=F.count_if("valid"), invalid=F.count_if(~F.col("valid")))
    return spark.read.schema(decoded.schema).parquet(out).where("valid").select(
        "topic", "partition", "offset", "user_id", "event_time", "event_type", "product_id"
    )


def click_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per normalised type (trimmed, lower-cased) plus an 'ALL' row,
    from one aggregation (a rollup)."""
    ev = events(spark, data_dir).select(F.lower(F.trim("event_type")).alias("t"))
    rolled = ev.rollup("t").agg(F.count(F.lit(1)).alias("events"), F.grouping_id().alias("g"))
    return rolled.select(F.when(F.col("g") == 1, F.lit("ALL")).otherwise(F.col("t")).alias("event_type"), "events")


def distinct_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events and exact distinct users, in one pass."""
    return events(spark, data_dir).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def latest_users(snapshots: DataFrame) -> DataFrame:
    """Rows of the highest snapshot version, one per user."""
    top = snapshots.agg(F.max("version").alias("version"))
    return snapshots.join(F.broadcast(top), "version").dropDuplicates(["user_id"])


def _users_side(spark: SparkSession, data_dir: str) -> DataFrame:
    users = latest_users(table(spark, data_dir, "user_snapshots")).select(
        F.col("user_id").alias("u_id"), "user_name", "user_age"
    )
    side = users
    return side


def clicks_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events joined to the latest user snapshot (inner)."""
    ev = events(spark, data_dir)
    users = _users_side(spark, data_dir)
    joined = ev.join(users, ev["user_id"] == users["u_id"], "inner")
    return joined.select("partition", "offset", "user_id", "event_type", "product_id", "user_name", "user_age")


def clicks_with_users_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its user; a miss gives user_name 'null'."""
    ev = events(spark, data_dir)
    users = _users_side(spark, data_dir)
    joined = ev.join(users, ev["user_id"] == users["u_id"], "left")
    matched = F.col("u_id").isNotNull()
    return joined.select(
        "partition", "offset", "user_id", "event_type",
        F.when(matched, F.col("user_name")).otherwise(F.lit("null")).alias("user_name"),
        F.when(matched, F.col("user_age")).alias("user_age"),
    )


def user_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of the first and last snapshots: added, removed,
    changed or same per user."""
    snaps = table(spark, data_dir, "user_snapshots")
    bounds = snaps.agg(F.min("version").alias("lo"), F.max("version").alias("hi"))
    old = snaps.join(F.broadcast(bounds), snaps["version"] == bounds["lo"]).select(
        "user_id", F.col("user_name").alias("o_name"), F.col("user_age").alias("o_age"), F.lit(True).alias("o_in")
    ).dropDuplicates(["user_id"])
    new = snaps.join(F.broadcast(bounds), snaps["version"] == bounds["hi"]).select(
        "user_id", F.col("user_name").alias("n_name"), F.col("user_age").alias("n_age"), F.lit(True).alias("n_in")
    ).dropDuplicates(["user_id"])
    j = old.join(new, "user_id", "full")
    change = (
        F.when(F.col("o_in").isNull(), F.lit("added"))
        .when(F.col("n_in").isNull(), F.lit("removed"))
        .when(~F.col("o_name").eqNullSafe(F.col("n_name")) | ~F.col("o_age").eqNullSafe(F.col("n_age")), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return j.select(
        "user_id",
        F.when(F.col("o_in").isNotNull(), F.col("o_name")).otherwise(F.lit("null")).alias("old_name"),
        F.when(F.col("n_in").isNotNull(), F.col("n_name")).otherwise(F.lit("null")).alias("new_name"),
        F.col("o_age").alias("old_age"),
        F.col("n_age").alias("new_age"),
        change.alias("change"),
    )


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per state of a user with the snapshots and the time in which it held."""
    return user_states(table(spark, data_dir, "user_snapshots"))


def user_states(snapshots: DataFrame) -> DataFrame:
    """Turn full snapshots into the runs of successive versions in which a user
    stays the same. A user who is missing in between starts a new run.

    Versions are numbered on their own, a row each, so that only a user's own
    rows are sorted together.
    """
    by_version = Window.orderBy("version")
    versions = snapshots.groupBy("version").agg(F.min("loaded_at").alias("since")).select(
        "version", "since", F.row_number().over(by_version).alias("step"), F.lead("since").over(by_version).alias("until")
    )
    own = Window.partitionBy("user_id").orderBy("step")
    same = (F.lag("step").over(own) + 1 == F.col("step"))
    for c in ("user_name", "user_age"):
        same = same & F.lag(c).over(own).eqNullSafe(F.col(c))
    rows = snapshots.dropDuplicates(["version", "user_id"]).drop("loaded_at").join(F.broadcast(versions), "version")
    runs = rows.withColumn("starts", (~F.coalesce(same, F.lit(False))).cast("int")).withColumn("run", F.sum("starts").over(own))
    return runs.groupBy("user_id", "run").agg(
        F.min("version").alias("first_version"), F.max("version").alias("last_version"),
        F.first("user_name").alias("user_name"), F.first("user_age").alias("user_age"),
        F.min("since").alias("valid_from"), F.max_by("until", "step").alias("valid_to"),
    ).drop("run")


def with_current_user(click_rows: DataFrame, states: DataFrame) -> DataFrame:
    """Add the user's name and age at each event's append time; events of users
    unknown at that time are dropped. An event meets only its own user's states."""
    held = states.select(F.col("user_id").alias("u_id"), "user_name", "user_age", "valid_from", "valid_to")
    current = (F.col("ts") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to")))
    joined = click_rows.join(held, (F.col("user_id") == F.col("u_id")) & current)
    return joined.select("partition", "offset", "user_id", "event_time", "event_type", "product_id", "user_name", "user_age")


def click_session_funnel(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user with their browse, cart and purchase counts."""
    kind, gap = F.lower(F.trim("event_type")), gap_minutes * 60_000_000
    counts = {"browses": "browse", "carts": "cart", "purchases": "purchase"}
    timed = events(spark, data_dir).select("user_id", F.unix_micros("ts").alias("at"), *[(kind == k).cast("int").alias(c) for c, k in counts.items()])
    found = sessions(timed, "user_id", "at", gap, [*counts])
    return found.select(
        F.col("key").alias("user_id"), F.timestamp_micros("first").alias("session_start"), F.timestamp_micros(F.col("last") + gap).alias("session_end"),
        F.col("rows").alias("events"), *counts,
    )


def click_user_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid record, the user's name from the key-value view of the
    latest snapshot (null on a miss), in input order."""
    ev = events(spark, data_dir)
    users = _users_side(spark, data_dir)
    joined = ev.join(users, ev["user_id"] == users["u_id"], "left")
    return joined.select("partition", "offset", "user_name").orderBy("partition", "offset")


def clicks_between_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """At each purchase, the products the user touched since the previous one.

    An ordered scan numbers each user's purchases; events are joined to the
    purchase that closes their run, by the number of purchases before them, and
    grouped by it. Events after a user's last purchase are never gathered.
    """
    ev = events(spark, data_dir).where(F.col("user_id").isNotNull())
    marked = ev.select(
        "user_id", "partition", "offset", "ts", "product_id",
        F.when(F.lower(F.trim("event_type")) == "purchase", 1).otherwise(0).alias("is_marker"),
    )
    order = [F.col("ts").asc(), F.col("partition").asc(), F.col("offset").asc()]
    s = ordered_scan(marked, ["user_id"], order, [Running("markers", "sum", "is_marker")], before=True)
    touched = s.where(F.col("is_marker") == 0).select("user_id", F.col("markers").alias("run"), "seq", "product_id")
    markers = s.where(F.col("is_marker") == 1).select(
        "user_id", F.col("markers_before").alias("run"),
        F.col("partition").alias("marker_partition"), F.col("offset").alias("marker_offset"),
    )
    closed = touched.join(markers, ["user_id", "run"])
    runs = closed.groupBy("user_id", "run", "marker_partition", "marker_offset").agg(
        F.sort_array(F.collect_list(F.struct("seq", "product_id"))).alias("l")
    )
    return runs.select(
        "user_id", "marker_partition", "marker_offset",
        F.size("l").cast("bigint").alias("events"),
        F.transform("l", lambda e: e["product_id"]).alias("product_ids"),
    )


def order_click_rows(order_rows: DataFrame, click_rows: DataFrame) -> DataFrame:
    """Merge orders and decoded clicks into one tagged shape."""
    o = order_rows.select(
        F.lit("order").alias("source"), "order_id", F.col("user_id").alias("student_id"), "money",
        F.col("create_time").alias("event_ms"),
    )
    c = click_events(click_rows).select(
        F.lit("click").alias("source"), F.col("user_id").alias("click_user"), "event_type", "product_id",
        F.unix_millis("ts").alias("event_ms"),
    )
    cols = ["source", "order_id", "student_id", "money", "click_user", "event_type", "product_id", "event_ms"]
    return o.unionByName(c, allowMissingColumns=True).select(*cols)


# Expected-result SQL (DuckDB dialect), used by the tests.
EVENTS_SQL = """
WITH r AS (SELECT *, CASE WHEN json_valid(value) AND ltrim(value)[1] = '{' THEN value::JSON END AS j FROM click_records),
p AS (SELECT *, j ->> '$.productID' AS product, j ->> '$.userID' AS user_id, lower(trim(j ->> '$.eventType', ' ')) AS kind FROM r WHERE j IS NOT NULL),
e AS (SELECT * FROM p WHERE product IS NULL OR regexp_full_match(product, '-?[0-9]+'))
"""

SESSION_FUNNEL_SQL = EVENTS_SQL + """
, g AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
        FROM e WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, partition, "offset")),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, partition, "offset" ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS events,
       count(*) FILTER (kind = 'browse') AS browses, count(*) FILTER (kind = 'cart') AS carts, count(*) FILTER (kind = 'purchase') AS purchases
FROM s GROUP BY user_id, session
"""

USER_HISTORY_SQL = """
WITH v AS (SELECT version, min(loaded_at) AS since FROM user_snapshots GROUP BY version),
n AS (SELECT *, row_number() OVER (ORDER BY version) AS step, lead(since) OVER (ORDER BY version) AS until FROM v),
u AS (SELECT DISTINCT version, user_id, user_name, user_age, step, since, until FROM user_snapshots JOIN n USING (version)),
g AS (SELECT *, step - row_number() OVER (PARTITION BY user_id, user_name, user_age ORDER BY step) AS run FROM u)
SELECT user_id, min(version) AS first_version, max(version) AS last_version, user_name, user_age, min(since) AS valid_from, 
       CASE WHEN max(step) < (SELECT max(step) FROM n) THEN max(until) END AS valid_to
FROM g GROUP BY user_id, user_name, user_age, run
"""

CLICKS_WITH_CURRENT_USER_SQL = EVENTS_SQL + """
, v AS (SELECT version, min(loaded_at) AS since FROM user_snapshots GROUP BY version),
c AS (SELECT e.*, (SELECT max_by(version, since) FROM v WHERE since <= e.ts) AS version FROM e)
SELECT partition, "offset", c.user_id, j ->> '$.eventTime' AS event_time, j ->> '$.eventType' AS event_type, coalesce(product::INT, 0) AS product_id, user_name, user_age
FROM c JOIN user_snapshots u ON u.version = c.version AND u.user_id = c.user_id
"""
