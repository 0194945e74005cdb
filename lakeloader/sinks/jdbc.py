"""Writing batches into database targets over JDBC.

Truncate and append use Spark's JDBC writer, which writes each partition in its
own transaction. A keyed write first writes the batch in parallel to a
run-unique staging table, then applies it with one transaction on a single
connection: delete every target row whose key parts all equal a staged row's
(a NULL part never matches, as with plain '='), insert every staged row, commit,
and drop the staging table. A failure before the commit leaves the target as it
was. Identifiers are quoted by Spark's dialect for the URL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeloader.operators.merge import normalise_keys
from lakeloader.sinks.lake import new_run_id


def quote_name(spark, url: str, name: str) -> str:
    """Quote a possibly schema-qualified name with Spark's dialect for the URL."""
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    return ".".join(dialect.quoteIdentifier(part) for part in name.split("."))


def _counted_jdbc_write(frame: DataFrame, url: str, table: str, mode: str, options: Mapping[str, str]) -> int:
    observation = Observation(f"rows_{new_run_id()}")
    observed = frame.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.format("jdbc").options(url=url, dbtable=table, **options).mode(mode).save()
    return int(observation.get.get("rows", 0))


def keyed_apply_statements(
    table: str,
    staging: str,
    columns: Sequence[str],
    keys: Sequence[str],
    quote: Callable[[str], str],
) -> tuple[str, str, str]:
    """The delete, insert and drop statements that apply a staged batch to a table by key.

    The delete matches with plain '=' on every key part, so a NULL part never
    matches; the insert adds every staged row by column name.
    """
    target_q, staging_q = quote(table), quote(staging)
    names = ", ".join(quote(c) for c in columns)
    match = " AND ".join(f"t.{quote(k)} = s.{quote(k)}" for k in keys)
    delete = f"DELETE FROM {target_q} t WHERE EXISTS (SELECT 1 FROM {staging_q} s WHERE {match})"
    insert = f"INSERT INTO {target_q} ({names}) SELECT {names} FROM {staging_q}"
    return delete, insert, f"DROP TABLE {staging_q}"


def jdbc_truncate_load(frame: DataFrame, url: str, table: str, options: Mapping[str, str]) -> int:
    """Empty a database table, keeping its definition, and write the frame; returns the rows written."""
    return _counted_jdbc_write(frame, url, table, "overwrite", {"truncate": "true", **options})


def jdbc_append_load(frame: DataFrame, url: str, table: str, options: Mapping[str, str]) -> int:
    """Add every row of the frame to a database table; returns the rows written."""
    return _counted_jdbc_write(frame, url, table, "append", options)


def jdbc_upsert_load(
    batch: DataFrame,
    url: str,
    table: str,
    primary_key: str | Sequence[str],
    options: Mapping[str, str],
) -> int:
    """Replace rows of a database table by key with the batch, in one transaction.

    ``options`` are Spark JDBC writer options; ``user`` and ``password`` also
    open the connection that applies the staged batch. Returns the staged rows.
    """
    spark = batch.sparkSession
    keys = normalise_keys(primary_key)
    staging = f"{table}_stage_{new_run_id()}"
    count = _counted_jdbc_write(batch, url, staging, "errorifexists", options)
    delete, insert, drop_sql = keyed_apply_statements(
        table, staging, batch.columns, keys, lambda name: quote_name(spark, url, name)
    )
    props = spark._jvm.java.util.Properties()
    for name in ("user", "password"):
        if name in options:
            props.setProperty(name, options[name])
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        try:
            statement.executeUpdate(delete)
            statement.executeUpdate(insert)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            statement.close()
    finally:
        connection.setAutoCommit(True)
        drop = connection.createStatement()
        try:
            drop.executeUpdate(drop_sql)
        finally:
            drop.close()
            connection.close()
    return count
