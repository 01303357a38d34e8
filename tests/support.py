"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendweir.operators import skew
from trendweir.sources.archive import TABLES

# Base timestamp for test data (a Monday).
START = datetime(2025, 3, 3, tzinfo=UTC)

# Use a time zone far from UTC with a DST transition within the test data, and disable ANSI mode.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ansi.enabled": "false",
}


def timestamp_at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def create_arrow_table(
    schema: StructType | str, records: Iterable[Sequence | Mapping]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Fields missing from a dict are null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        (
            record
            if isinstance(record, Mapping)
            else dict(zip(struct.names, record, strict=True))
        )
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(struct))


def create_df(
    spark: SparkSession, schema: StructType | str, records: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, records))


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    input_type: str,
    values: Iterable,
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = create_df(spark, f"value {input_type}", [(value,) for value in values])
    return (
        input_df.select(function(col("value")).alias("result")).toArrow()[0].to_pylist()
    )


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_records(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    expected_rows = (
        rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else _sort_records(expected)
    )
    actual_rows = rows(actual)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert is_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(sql: str, archive: Path) -> pa.Table:
    """Run DuckDB SQL over the tables of an archive."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(str(archive / f"{name}.parquet")).create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of a block."""
    previous = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small inputs: disable auto-broadcast and split hot keys."""
    no_broadcasts = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, patch.object(skew, "MIN_HOT_ROWS", 1):
        yield


def _sort_records(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(record: tuple) -> tuple:
        non_floats = [
            _normalize_value(value) for value in record if not isinstance(value, float)
        ]
        return repr(non_floats), [
            f"{value:.6g}" for value in record if isinstance(value, float)
        ]

    return sorted(records, key=sort_key)


def _normalize_value(value: object) -> object:
    return value.astimezone(UTC).isoformat() if isinstance(value, datetime) else value


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(wanted) and _normalize_value(found) == _normalize_value(
        wanted
    )
