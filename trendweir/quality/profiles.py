"""Column profiling for raw tables and schema drift detection for topics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from trendweir.functions.json_text import field_types, payload_text
from trendweir.functions.labels import HIDDEN_COUNTER


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, placeholder and exact distinct counts and max string length for each column.

    Placeholders are 'N/A', empty strings and NaN. Each table is scanned once and unpivoted into
    (column, value) pairs, which are partially aggregated before the shuffle.
    """
    unpivoted = reduce(
        DataFrame.unionByName,
        (_unpivot_columns(name, df) for name, df in tables.items()),
    )
    value_counts = unpivoted.groupBy(*unpivoted.drop("rows").columns).agg(
        F.sum("rows").alias("rows")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    text, number = col("text"), col("number")
    is_not_null = text.isNotNull() | number.isNotNull()
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(~is_not_null).alias("null_count"),
        count_rows_where(text.isin("", HIDDEN_COUNTER) | (number == "NaN")).alias(
            "placeholder_count"
        ),
        count_if(is_not_null).alias("distinct_count"),
        F.max(length(text)).alias("max_length"),
    )


def profile_schema_drift(
    messages: DataFrame, topic: str, expected_schema: StructType
) -> DataFrame:
    """Profile the top-level keys and JSON types in a topic's messages and when each was seen."""
    fields = messages.select("sent_at", inline(field_types(payload_text(col("value")))))
    field_stats = fields.groupBy("field_name", "json_type").agg(
        col("field_name").isin(expected_schema.names).alias("declared"),
        count("*").alias("messages"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    return field_stats.select(lit(topic).alias("topic"), "*")


def _unpivot_columns(table_name: str, df: DataFrame) -> DataFrame:
    unpivoted = df.select(
        inline(array(*map(_cell_struct, df.schema))), lit(1).alias("rows")
    )
    # Add a zero-count row per column so that empty tables still appear in the profile.
    zero_count_rows = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("rows")
    )
    padded = unpivoted.unionByName(zero_count_rows, allowMissingColumns=True)
    return padded.withColumn("table_name", lit(table_name))


def _cell_struct(field: StructField) -> Column:
    value = col(field.name)
    null_string = lit(None).cast("string")
    if isinstance(field.dataType, DoubleType | FloatType):
        # Adding zero normalises -0.0 to 0.0 so that they count as one distinct value.
        value = value + 0.0
    is_string = isinstance(field.dataType, StringType)
    return struct(
        lit(field.name).alias("column_name"),
        (value if is_string else null_string).alias("text"),
        (null_string if is_string else value.cast("string")).alias("number"),
    )
