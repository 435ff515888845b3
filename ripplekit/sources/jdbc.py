"""Database input and output over JDBC.

Reads and writes go through Spark's JDBC source, partitioned where asked.
Statements Spark's writer cannot express (``MERGE``, ``DELETE``, a ledger
insert committed in the same transaction) run on one connection opened by a
connection factory; the default factory uses the JVM's ``DriverManager``.

The database URL is an argument. When a job is called without one it uses
``spark.ripplekit.jdbc.url``; if that is unset too, an embedded in-memory
Derby database inside the Spark JVM, which only a local-mode session sees.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

URL_KEY = "spark.ripplekit.jdbc.url"
_LOCAL_DERBY = "jdbc:derby:memory:ripplekit;create=true"
_DRIVERS = {
    "jdbc:derby:": "org.apache.derby.jdbc.EmbeddedDriver",
    "jdbc:mysql:": "com.mysql.cj.jdbc.Driver",
    "jdbc:postgresql:": "org.postgresql.Driver",
}


def database_url(spark: SparkSession, url: str | None = None) -> str:
    return url or spark.conf.get(URL_KEY, None) or _LOCAL_DERBY


def properties(url: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    props = dict(extra or {})
    for prefix, driver in _DRIVERS.items():
        if url.startswith(prefix):
            props.setdefault("driver", driver)
    return props


def read_table(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
               props: dict[str, str] | None = None) -> DataFrame:
    """Read a table, or the result of a query, once."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in properties(url, props).items():
        reader = reader.option(k, v)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    return reader.load()


def read_range(spark: SparkSession, url: str, table: str, column: str, lo: int, hi: int,
               partitions: int, props: dict[str, str] | None = None) -> DataFrame:
    """Rows with ``lo <= column <= hi`` read in ``partitions`` parallel slices.

    Spark's partition bounds only split the read; the ``between`` filter is
    what restricts the rows, and it is pushed into each slice's query.
    """
    df = spark.read.jdbc(
        url, table, column=column, lowerBound=lo, upperBound=hi + 1,
        numPartitions=partitions, properties=properties(url, props),
    )
    return df.where(F.col(column).between(lo, hi))


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                column_types: str | None = None, props: dict[str, str] | None = None) -> None:
    """Write ``df`` to ``table``: ``overwrite`` replaces it, ``append`` inserts.

    Executors insert in batches over one connection per partition.
    """
    p = properties(url, props)
    if column_types:
        p["createTableColumnTypes"] = column_types
    df.write.jdbc(url, table, mode=mode, properties=p)


ConnectionFactory = Callable[[], object]


def jvm_connection_factory(spark: SparkSession, url: str, props: dict[str, str] | None = None) -> ConnectionFactory:
    """Open a ``java.sql.Connection`` on the driver through the JVM."""

    def connect():
        jvm = spark.sparkContext._jvm
        p = properties(url, props)
        if "driver" in p:
            jvm.java.lang.Class.forName(p["driver"])
        info = jvm.java.util.Properties()
        for k, v in p.items():
            if k != "driver":
                info.setProperty(k, v)
        return jvm.java.sql.DriverManager.getConnection(url, info)

    return connect


def execute(connect: ConnectionFactory, statements: Sequence[str], ignore_errors: bool = False) -> None:
    """Run ``statements`` in one transaction; roll back and raise on error."""
    conn = connect()
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for s in statements:
                try:
                    stmt.execute(s)
                except Exception:
                    if not ignore_errors:
                        raise
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def query_scalar(connect: ConnectionFactory, sql: str):
    """First column of the first row of ``sql`` (None when no row)."""
    conn = connect()
    try:
        stmt = conn.createStatement()
        rs = stmt.executeQuery(sql)
        value = rs.getObject(1) if rs.next() else None
        rs.close()
        stmt.close()
        return value
    finally:
        conn.close()


def quote(connect: ConnectionFactory) -> str:
    """The character that encloses names in this database."""
    conn = connect()
    try:
        return conn.getMetaData().getIdentifierQuoteString().strip()
    finally:
        conn.close()


def table_exists(connect: ConnectionFactory, table: str) -> bool:
    """Whether the database has ``table``, written as it stores plain names."""
    conn = connect()
    try:
        meta = conn.getMetaData()
        if meta.storesUpperCaseIdentifiers():
            table = table.upper()
        elif meta.storesLowerCaseIdentifiers():
            table = table.lower()
        rs = meta.getTables(None, None, table, None)
        found = rs.next()
        rs.close()
        return bool(found)
    finally:
        conn.close()
