"""JDBC reads and exactly-once writes.

Spark commits each partition of a JDBC write independently. To make a batch atomic, the executors
load a staging table, and a single transaction then copies its rows and records the batch in a
ledger table. A full overwrite renames the staging table, also in a single transaction.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from trendweir.sources.scratch import cached
from trendweir.sources.tables import DELETED_COLUMN, with_deleted_flag

LEDGER_TABLE = "loaded_batches"

# A database supports far fewer connections than a cluster has tasks. Properties override these.
_WRITE_DEFAULTS = {"numPartitions": "32", "batchsize": "10000"}

# Use a prime modulus so that round numbers do not all fall into the same partition.
_READ_CONNECTIONS = 13

# Spark-only JDBC options, which are not database connection properties.
_SPARK_PROPERTIES = {
    "driver",
    "numPartitions",
    "batchsize",
    "createTableColumnTypes",
    "truncate",
}


class IncompleteLoadError(RuntimeError):
    """Raised when a table's row count does not match the number of rows written."""


def read_table(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str]
) -> DataFrame:
    """Read a table in parallel, using one modulo predicate per partition.

    The partition key is the first integer column, or else the length of the first string column.
    """
    df = spark.read.jdbc(url, _validate_table_name(table), properties=dict(properties))
    key_exprs = [
        _quote_identifier(name)
        for name, dtype in df.dtypes
        if dtype in ("int", "bigint")
    ]
    key_exprs += [
        f"LENGTH({_quote_identifier(name)})"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    if not key_exprs:
        return df
    partition_expr = f"ABS(MOD(COALESCE({key_exprs[0]}, 0), {_READ_CONNECTIONS}))"
    predicates = [
        f"{partition_expr} = {remainder}" for remainder in range(_READ_CONNECTIONS)
    ]
    return spark.read.jdbc(
        url, table, predicates=predicates, properties=dict(properties)
    )


def write_table(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str]
) -> None:
    """Overwrite a table, keeping the existing one until its replacement is fully loaded."""
    spark = df.sparkSession
    staging = f"{_validate_table_name(table)}_staging"
    _load_staging_table(df, url, staging, properties)
    df.limit(0).write.jdbc(url, table, "ignore", dict(properties))
    with _transaction(spark, url, properties) as connection:
        _prepare_statement(connection, f"DROP TABLE {table}").execute()
        _prepare_statement(connection, _build_rename_sql(url, staging, table)).execute()


def apply_batch(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    batch: str,
    keys: Sequence[str] = (),
) -> bool:
    """Append a batch, or upsert it if `keys` is given. Return False if it was already applied."""
    spark = df.sparkSession
    changes = with_deleted_flag(df)
    target_df = changes.drop(DELETED_COLUMN)
    # An empty append creates the table if it is missing, using the database's native column types.
    target_df.limit(0).write.jdbc(
        url, _validate_table_name(table), "append", dict(properties)
    )

    with _transaction(spark, url, properties) as connection:
        _create_ledger(connection)
        ledger_sql = f"SELECT COUNT(*) FROM {LEDGER_TABLE} WHERE table_name = ? AND batch_name = ?"
        if _query_count(connection, ledger_sql, table, batch):
            return False

    staging = f"{table}_staging"
    _load_staging_table(changes, url, staging, properties)

    columns = ", ".join(map(_quote_identifier, target_df.columns))
    with _transaction(spark, url, properties) as connection:
        if keys:
            _delete_staged_keys(
                connection, table, staging, list(map(_quote_identifier, keys))
            )
        select_sql = f"SELECT {columns} FROM {staging} WHERE NOT {_quote_identifier(DELETED_COLUMN)}"
        _prepare_statement(
            connection, f"INSERT INTO {table} ({columns}) {select_sql}"
        ).execute()
        _prepare_statement(
            connection, f"INSERT INTO {LEDGER_TABLE} VALUES (?, ?)", table, batch
        ).execute()
    return True


def _load_staging_table(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str]
) -> None:
    """Overwrite a staging table and verify its row count.

    If an executor is lost just after a task commits, the task is retried and inserts duplicates.
    The row count check then fails the load so that it can be rerun. Counting first also populates
    the cache using the whole cluster, rather than just the few write tasks.
    """
    with cached(df):
        expected_count = df.count()
        df.write.jdbc(
            url,
            _validate_table_name(table),
            "overwrite",
            {**_WRITE_DEFAULTS, **properties},
        )
    with _transaction(df.sparkSession, url, properties) as connection:
        actual_count = _query_count(connection, f"SELECT COUNT(*) FROM {table}")
    if actual_count != expected_count:
        raise IncompleteLoadError(
            f"{table} holds {actual_count} rows instead of {expected_count}"
        )


@contextmanager
def _transaction(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> Iterator[JavaObject]:
    connection_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        if name not in _SPARK_PROPERTIES:
            connection_properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        url, connection_properties
    )
    try:
        connection.setAutoCommit(False)
        yield connection
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def _create_ledger(connection: JavaObject) -> None:
    metadata = connection.getMetaData()
    table_name = (
        LEDGER_TABLE.upper() if metadata.storesUpperCaseIdentifiers() else LEDGER_TABLE
    )
    if not metadata.getTables(None, connection.getSchema(), table_name, None).next():
        schema_ddl = (
            "table_name VARCHAR(128) NOT NULL, batch_name VARCHAR(256) NOT NULL, "
            "PRIMARY KEY (table_name, batch_name)"
        )
        _prepare_statement(
            connection, f"CREATE TABLE {LEDGER_TABLE} ({schema_ddl})"
        ).execute()


def _prepare_statement(connection: JavaObject, sql: str, *params: str) -> JavaObject:
    statement = connection.prepareStatement(sql)
    for position, value in enumerate(params, start=1):
        statement.setString(position, value)
    return statement


def _query_count(connection: JavaObject, sql: str, *params: str) -> int:
    result_set = _prepare_statement(connection, sql, *params).executeQuery()
    result_set.next()
    return result_set.getLong(1)


def _delete_staged_keys(
    connection: JavaObject, table: str, staging: str, keys: Sequence[str]
) -> None:
    keys_equal = " AND ".join(f"t.{key} = s.{key}" for key in keys)
    null_safe_equal = " AND ".join(
        f"(t.{k} = s.{k} OR t.{k} IS NULL AND s.{k} IS NULL)" for k in keys
    )
    has_null_key = " OR ".join(f"t.{key} IS NULL" for key in keys)
    # Hash joins and index lookups need plain equality, so null keys are matched in a second pass.
    for predicate in (
        f"EXISTS (SELECT 1 FROM {staging} s WHERE {keys_equal})",
        f"({has_null_key}) AND EXISTS (SELECT 1 FROM {staging} s WHERE {null_safe_equal})",
    ):
        _prepare_statement(
            connection, f"DELETE FROM {table} t WHERE {predicate}"
        ).execute()


def _build_rename_sql(url: str, old_name: str, new_name: str) -> str:
    unqualified_name = new_name.rpartition(".")[2]
    if url.startswith("jdbc:derby:"):
        return f"RENAME TABLE {old_name} TO {unqualified_name}"
    return f"ALTER TABLE {old_name} RENAME TO {unqualified_name}"


def _quote_identifier(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", table, re.ASCII):
        raise ValueError(f"not a plain table name: {table!r}")
    return table
