"""Traffic figures kept up to date while log files arrive in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.functions.text import at, fields
from ripplekit.session import work_path
from ripplekit.sources.files import stream_lines
from ripplekit.streaming.runner import run_until_caught_up, write_batch

_PART = "host string, hour_start timestamp, client string, hits bigint, server_errors bigint, bytes bigint"


def host_traffic(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Hits, server errors, bytes and distinct clients per host and hour over
    all request-log files that have arrived in ``folder``.

    Each batch stores its sums per client in ``<out>/parts``. They add up to
    exact figures, distinct clients included, in whatever order and split the
    files come, without any state. Lines with too few fields, or whose time or
    size is no number, go to ``<out>/rejected``. A restart with the same ``out``
    and ``checkpoint`` reads only new files.
    """
    base = work_path(spark, "host_traffic") if out is None or checkpoint is None else None
    out, checkpoint = out or f"{base}/out", checkpoint or f"{base}/checkpoint"

    def add(batch: DataFrame, batch_id: int) -> None:
        parts = fields("line", "|")
        number = lambda i: F.when(at(parts, i).rlike(r"^[0-9]+\z"), at(parts, i).try_cast("bigint"))
        parsed = batch.select("line", F.size(parts).alias("size"), number(0).alias("ms"), at(parts, 1).alias("client"), at(parts, 2).alias("host"), at(parts, 5).alias("status"), number(6).alias("sent"))
        usable = (F.col("size") >= 7) & F.col("ms").isNotNull() & F.col("sent").isNotNull()
        hour = F.timestamp_millis(F.col("ms") - F.col("ms") % 3_600_000)
        sums = parsed.where(usable).groupBy("host", hour.alias("hour_start"), "client").agg(
            F.count("*").alias("hits"), F.count_if(F.col("status").rlike(r"^5[0-9]{2}\z")).alias("server_errors"), F.sum("sent").alias("bytes")
        )
        write_batch(sums, f"{out}/parts", batch_id)
        write_batch(parsed.where(~usable).select("line"), f"{out}/rejected", batch_id)

    run_until_caught_up(stream_lines(spark, folder, max_files_per_trigger).writeStream.foreachBatch(add), checkpoint)
    write_batch(spark.createDataFrame([], _PART), f"{out}/parts", "none")
    totals = [F.sum(c).alias(c) for c in ("hits", "server_errors", "bytes")]
    by_client = spark.read.schema(_PART).parquet(f"{out}/parts").groupBy("host", "hour_start", "client").agg(*totals)
    return by_client.groupBy("host", "hour_start").agg(*totals, F.count("*").alias("clients"))


#: The same figures as DuckDB SQL over a table of all lines.
HOST_TRAFFIC_SQL = """
WITH f AS (SELECT string_split(line, '|') AS f FROM http_log)
SELECT f[3] AS host, date_trunc('hour', make_timestamp(f[1]::BIGINT * 1000)) AS hour_start, count(*) AS hits,
       count(*) FILTER (regexp_full_match(f[6], '5[0-9][0-9]')) AS server_errors, sum(f[7]::BIGINT)::BIGINT AS bytes, count(DISTINCT f[2]) AS clients
FROM f WHERE len(f) >= 7 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[7], '[0-9]+')
GROUP BY ALL
"""
