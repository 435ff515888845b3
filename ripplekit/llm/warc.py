"""Write web pages to WARC archives in a reproducible way, and read them back."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplekit.llm.shared import stored
from ripplekit.session import table, work_path

#: Payloads shorter than this are always written in full.
MIN_REVISIT_BYTES = 100

#: A file is closed once it has this many compressed bytes.
FILE_BYTES = 16 << 20

#: Payload bytes that one task writes, and the most tasks into which an archive is cut.
SHARD_BYTES, MAX_SHARDS = 32 << 20, 10_000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "file string, records long, bytes long, sha256 string"


def record_id(page_id: int) -> str:
    """A UUID of the custom version 8 that holds the page id."""
    value = page_id & (1 << 64) - 1
    return str(uuid.UUID(int=0x7269_7070_6C65_8000_8000 << 48 | (value >> 62) << 64 | value & (1 << 62) - 1))


def page_of(record: str) -> int:
    """The page id in a record id."""
    number = uuid.UUID(record).int
    value = (number >> 64 & 3) << 62 | number & (1 << 62) - 1
    return value - (1 << 64) if value >> 63 else value


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return (fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)) if re.match(r"file:|/", uri) else fs.FileSystem.from_uri(uri)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record with regenerated HTTP and WARC headers, compressed as a gzip member of its own."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else b""
    target = re.sub(r"[^\x21-\x7E]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode("utf-8", "replace")), url or "")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{record_id(page_id) if page_id is not None else uuid.UUID(int=0)}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:uuid:{record_id(refers_to)}>", f"WARC-Profile: {_PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _writer(folder: str, file_bytes: int, date: str):
    """Write the sorted records of each shard to files that follow one another.

    A file gets its name only when it is whole. Retried and duplicate tasks
    write the same bytes, so whichever renames last changes nothing.
    """

    class File:
        def __init__(self, shard: int, number: int):
            self.name, self.records, self.size, self.digest = f"pages-{shard:05d}-{number:05d}.warc.gz", 0, 0, hashlib.sha256()
            self.store, path = _filesystem(folder)
            self.path, self.temporary = f"{path}/{self.name}", f"{path}/.{self.name}.{uuid.uuid4().hex}"
            self.out = self.store.open_output_stream(self.temporary, compression=None)

        def add(self, record: bytes) -> None:
            self.out.write(record)
            self.digest.update(record)
            self.records, self.size = self.records + 1, self.size + len(record)

        def commit(self) -> dict:
            self.out.close()
            self.store.move(self.temporary, self.path)
            return {"file": self.name, "records": self.records, "bytes": self.size, "sha256": self.digest.hexdigest()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, file, decided = None, 0, None, {}
        schema = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])
        for batch in batches:
            done = []
            for row in zip(*(batch.column(c) for c in ("shard", "page_id", "digest", "refers_to", "url", "html")), strict=True):
                at, page_id, digest, refers_to, url, html = (v.as_py() for v in row)
                if html is None:  # what was decided on the page that follows
                    decided = {(page_id, digest): refers_to}
                    continue
                if file and (at != shard or file.size >= file_bytes):
                    done.append(file.commit())
                    file = None
                if at != shard:
                    shard, number = at, 0
                if not file:
                    file, number = File(shard, number), number + 1
                file.add(_record(page_id, url, html, digest, decided.get((page_id, digest)), date))
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
        if file:
            yield pa.RecordBatch.from_pylist([file.commit()], schema=schema)

    return run


def write_warc(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write every page (``page_id``, ``url``, ``html``) as a WARC record under ``folder``.

    Records are range-sorted by page id. The ranges follow from the running
    total of payload bytes, so equal pages give equal files, byte for byte.
    Of equal payloads of at least 100 bytes the page with the smallest id is a
    response and the others are revisits of it. Files appear under their names
    when complete, and the manifest, written last to ``folder``/manifest, says
    which belong to the archive.

    Returns the manifest: ``file``, ``records``, ``bytes``, ``sha256``. A null
    html counts as empty. Pages without an id come first and are responses.
    Pages that repeat both id and payload are written as often as they occur.
    No pages give an empty manifest. Other columns are ignored.
    """
    spark = pages.sparkSession
    store, path = _filesystem(folder)
    store.create_dir(path, recursive=True)
    html = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    full = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    sizes = stored(full.select("page_id", F.sha2("html", 256).alias("digest"), F.octet_length("html").cast("long").alias("size")), "payloads")

    # Totals over a fixed number of id ranges place the shard borders.
    span = sizes.agg(F.min("page_id").alias("low"), F.max("page_id").alias("high"), F.sum("size").alias("total")).first()
    shards = min(MAX_SHARDS, (span.total or 0) // shard_bytes + 1)
    borders = np.array(_borders(sizes.select("page_id", "size"), span, shards), np.int64)

    @F.pandas_udf("int")
    def shard(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, page_id.fillna(-(1 << 63)).astype("int64"), "right"))

    equal = sizes.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1 AND first IS NOT NULL")
    revisits = sizes.join(equal, "digest").where("page_id > first").select("page_id", "digest", F.col("first").alias("refers_to")).distinct()
    none = lambda kind: F.lit(None).cast(kind)
    records = full.select("page_id", F.sha2("html", 256).alias("digest"), none("long").alias("refers_to"), "url", "html")
    records = records.union(revisits.select("page_id", "digest", "refers_to", none("string"), none("binary")))
    ordered = records.withColumn("shard", shard("page_id")).repartition(max(shards, 2), "shard").sortWithinPartitions("shard", "page_id", "digest", F.col("html").isNotNull(), "url")
    manifest = f"{folder}/manifest"
    ordered.mapInArrow(_writer(folder, file_bytes, date), _MANIFEST).write.parquet(manifest)
    return spark.read.schema(_MANIFEST).parquet(manifest)


def _borders(sizes: DataFrame, span, shards: int, slices: int = 1 << 16) -> list[int]:
    """Page ids at which a new shard begins, ascending; at most one per shard."""
    if shards < 2 or span.low is None:
        return []
    width = (span.high - span.low) // slices + 1
    per_slice = sizes.where("page_id IS NOT NULL").groupBy(F.floor((F.col("page_id") - F.lit(span.low)) / F.lit(width)).alias("slice")).agg(F.sum("size").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = per_slice.select("slice", F.floor(before * shards / F.lit(max(span.total, 1))).alias("shard")).groupBy("shard").agg(F.min("slice").alias("slice"))
    return sorted(span.low + r.slice * width for r in starts.collect())[1:]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "record_type", "refers_to", "digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    rows: list[tuple] = []
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
    for batch in batches:
        for content in batch.column(0):
            view, at = memoryview(content.as_buffer()), 0
            while at < len(view):
                reader, parts = zlib.decompressobj(31), []
                while not reader.eof:
                    if at >= len(view):
                        raise ValueError("a WARC file ends within a record")
                    piece = view[at : at + 65536]
                    parts.append(reader.decompress(piece))
                    at += len(piece) - len(reader.unused_data)
                head, _, block = b"".join(parts).partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                block = block[: int(fields["Content-Length"])]
                if hashlib.sha256(block).hexdigest() != fields["WARC-Block-Digest"].removeprefix("sha256:"):
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                page = fields["WARC-Record-ID"][10:-1]
                target = fields.get("WARC-Refers-To")
                rows.append((page_of(page) if uuid.UUID(page).int else None, fields["WARC-Type"], page_of(target[10:-1]) if target else None, fields["WARC-Payload-Digest"].removeprefix("sha256:"), None if target else block.partition(b"\r\n\r\n")[2]))
                if len(rows) >= 500:
                    yield pack()
                    rows = []
    if rows:
        yield pack()


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archive that ``write_warc`` left in ``folder``.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``digest`` and
    ``payload``, which is null for revisits. Only files that the manifest lists
    are read; a missing or damaged file is an error.
    """
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    if manifest.isEmpty():
        return spark.createDataFrame([], "page_id long, record_type string, refers_to long, digest string, payload binary")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "pages-*.warc.gz").load(folder)
    files = files.withColumns({"file": F.substring_index("path", "/", -1), "bytes": F.col("length")})
    missing = manifest.join(files.select("file", "bytes"), ["file", "bytes"], "left_anti").first()
    if missing:
        raise FileNotFoundError(f"{folder}/{missing.file} is missing or cut")
    whole = files.join(manifest.select("file"), "file", "left_semi").select("content")
    return whole.mapInArrow(_parse, "page_id long, record_type string, refers_to long, digest string, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back, and describe the payload behind each record."""
    folder = work_path(spark, "warc")
    write_warc(table(spark, data_dir, "pages"), folder)
    records = read_warc(spark, folder).select("page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"))
    records = stored(records, "records")
    full = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("b"), F.col("payload_digest").alias("d"))
    revisits = records.where("record_type = 'revisit'").join(full, "refers_to").select("page_id", "b", "d", "record_type", "refers_to")
    return records.where("record_type = 'response'").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").union(revisits)
