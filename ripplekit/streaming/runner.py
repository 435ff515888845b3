"""Running streams and replay-safe micro-batch sinks.

Streams here are Structured Streaming queries over file or topic sources.
``run_until_caught_up`` processes everything available (``availableNow``) and
stops, so the same job serves a scheduled catch-up run and a test; switch the
trigger to ``processingTime`` for a continuously running job.

Micro-batch sinks are written so that a replayed batch (after a failure
between the sink write and the checkpoint commit) changes nothing:

* ``write_batch`` overwrites the folder partition of its batch id;
* ``latest_by_key`` reads such a folder as a keyed table where the newest
  batch wins, which turns update-mode output into absolute values;
* ``Carried`` hands a small table, such as the windows still open, from one
  batch to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``<data_dir>/<name>.parquet`` as a stream with its fixed
    schema. A folder table streams file by file; a single-file table is
    picked out of its folder by name."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Start ``writer`` with ``checkpoint``, process all available input and
    wait for the query to stop. Failures are raised, and so is running out of ``timeout_s``."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if timeout_s is None:
        q.awaitTermination()
    elif not q.awaitTermination(timeout_s):
        q.stop()
        raise TimeoutError(f"the stream had input left after {timeout_s} s")
    if q.exception() is not None:
        raise q.exception()


def write_batch(df: DataFrame, path: str, batch_id: int | str, fmt: str = "parquet") -> None:
    """Write one micro-batch into ``path/batch_id=<id>``, replacing what an
    earlier attempt of the same batch wrote there."""
    (
        df.withColumn("batch_id", F.lit(str(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .format(fmt)
        .save(path)
    )


def batch_order(col: str = "batch_id"):
    """Order of batch folders: numbered batches first, by number."""
    return F.coalesce(F.col(col).try_cast("bigint"), F.lit(1 << 62))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows that ``write_batch`` stored in ``path``, with their ``batch_id``.

    ``schema`` is that of the batches, so a stream whose batches were all empty reads as no rows.
    """
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.StringType())])).parquet(path)


def latest_by_key(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest value of every key across the batches in ``path``."""
    rows = read_batches(spark, path, schema)
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), batch_order()).alias("v")
    )
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


class Carried:
    """A table that every micro-batch takes over from the one before and replaces.

    Two copies alternate, so a replayed batch finds what it found before, and
    the space taken does not grow with the number of batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/start")

    def after(self, batch_id: int) -> DataFrame:
        """The rows that batch ``batch_id`` left; before the first batch there are none."""
        copy = batch_id % 2 if batch_id >= 0 else "start"
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{copy}")

    def save(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{batch_id % 2}")


class Progress:
    """The newest event time that a stream has seen, in epoch milliseconds."""

    #: The newest time of a stream that has been closed: whatever arrives afterwards is late.
    CLOSED = 1 << 62

    def __init__(self, spark: SparkSession, path: str):
        self.rows = Carried(spark, path, "batch_id bigint, newest_ms bigint")

    def before(self, batch_id: int) -> int | None:
        row = self.rows.after(batch_id - 1).first()
        return row.newest_ms if row else None

    def save(self, newest_ms: int | None, batch_id: int) -> None:
        self.rows.save(self.rows.spark.createDataFrame([(batch_id, newest_ms)], self.rows.schema), batch_id)

    def last(self) -> tuple[int, int | None]:
        """The last batch and the newest time after it; batch -1 if there was none."""
        row = self.rows.spark.read.schema(self.rows.schema).parquet(f"{self.rows.path}/*").orderBy(F.desc("batch_id")).first()
        return (row.batch_id, row.newest_ms) if row else (-1, None)


BatchFunction = Callable[[DataFrame, int], None]
