"""Projections and filters. All are shuffle-free and work on streaming DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline_outer


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns, in order."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns. Raise ValueError for a missing column, which Spark would silently ignore."""
    if missing := sorted(set(mapping) - set(df.columns)):
        raise ValueError(f"cannot rename missing columns: {missing}")
    return df.toDF(*(mapping.get(column, column) for column in df.columns))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column. Empty strings and 'N/A' count as values."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return filter_not_null(df, df.columns).dropna(subset=float_cols)


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, it allows predicate pushdown."""
    return df.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def filter_above(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Keep rows where `column` is strictly greater than `threshold`. Nulls are dropped."""
    return df.filter(col(column) > threshold)


def expand_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column with its fields. A null struct yields null fields.

    With `select("column.*")`, Spark inlines the struct's expression into every filter on its
    fields, which parses a JSON message once per field. A generator is evaluated only once.
    """
    return df.select("*", inline_outer(array(column))).drop(column)
