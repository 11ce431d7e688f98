"""Appends to relational and column-store tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_ROWS = 100


def jdbc_properties(user: str | None = None, password: str | None = None, driver: str | None = None,
                    batch_size: int = BATCH_ROWS) -> dict[str, str]:
    props = {"batchsize": str(batch_size)}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def append_rows(df: DataFrame, url: str, table: str, batch_size: int = BATCH_ROWS, **conn) -> None:
    """Append every row, ``batch_size`` rows per round trip; partial batches are flushed."""
    df.write.jdbc(url, table, mode="append", properties=jdbc_properties(batch_size=batch_size, **conn))


def move_batch(connection, table: str, staging: str, ledger: str, columns: list[str], stream: str,
               batch_id: int) -> bool:
    """Move the staged rows into ``table`` unless the ledger has the batch; one transaction, False if skipped.

    ``connection`` is a ``java.sql.Connection``; ``ledger`` is a table of
    ``stream`` (text) and ``batch_id`` (whole number) with both as its key.
    """
    names = ", ".join(columns)
    connection.setAutoCommit(False)
    try:
        known = connection.prepareStatement(f"SELECT 1 FROM {ledger} WHERE stream = ? AND batch_id = ?")
        known.setString(1, stream)
        known.setLong(2, batch_id)
        if known.executeQuery().next():
            connection.rollback()
            return False
        noted = connection.prepareStatement(f"INSERT INTO {ledger} (stream, batch_id) VALUES (?, ?)")
        noted.setString(1, stream)
        noted.setLong(2, batch_id)
        noted.executeUpdate()
        connection.prepareStatement(f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}").executeUpdate()
        connection.commit()
        return True
    except Exception:
        connection.rollback()
        raise


def batch_writer(url: str, table: str, stream: str, ledger: str = "written_batches",
                 batch_size: int = BATCH_ROWS, **conn):
    """A ``foreachBatch`` function that writes each row once, however often a batch is replayed.

    Rows go to the staging table ``<table>_<stream>_staging``, which each
    batch replaces, and from there into ``table`` together with the note that
    the batch is written. The target needs no column besides the rows' own.
    The database must have transactions.
    """
    staging = f"{table}_{stream}_staging"

    def write(batch: DataFrame, batch_id: int) -> None:
        settings = jdbc_properties(batch_size=batch_size, **conn)
        batch.write.jdbc(url, staging, mode="overwrite", properties=settings)
        jvm = batch.sparkSession._jvm
        props = jvm.java.util.Properties()
        for k, v in settings.items():
            props.setProperty(k, v)
        connection = jvm.java.sql.DriverManager.getConnection(url, props)
        try:
            move_batch(connection, table, staging, ledger, batch.columns, stream, batch_id)
        finally:
            connection.close()
    return write


def clickhouse_url(host: str, port: int = 8123, database: str = "default") -> str:
    return f"jdbc:clickhouse://{host}:{port}/{database}"
