"""Base class and shared merge logic for incrementally maintained tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from trendweir.operators.folds import Fold
from trendweir.operators.joins import LookupTable
from trendweir.sources.tables import KeyedTable


class IncrementalTable(ABC):
    """A materialized table that is updated from batches of raw rows."""

    @abstractmethod
    def apply(self, df: DataFrame, batch: str) -> None:
        """Merge one batch idempotently. If it was partially applied, run the remaining steps."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches applied so far."""

    def catch_up(self, batches: Mapping[str, DataFrame]) -> DataFrame:
        """Apply the named batches in order, skipping those already applied, and read the table."""
        for batch, df in batches.items():
            self.apply(df, batch)
        return self.read()


def merge_with_stored_state(
    table: KeyedTable, df: DataFrame, aggregates: Mapping[str, Fold]
) -> DataFrame:
    """Aggregate `df` by key and merge the result with the stored state of those keys."""
    incoming_df = df.groupBy(*table.keys).agg(
        *(fold.aggregate(fold.value).alias(name) for name, fold in aggregates.items())
    )
    if not table.batch_count():
        return incoming_df
    incoming_lookup = LookupTable(incoming_df, table.keys)
    stored_df = table.read(only=incoming_lookup).select(
        *table.keys, struct(*aggregates).alias("_stored")
    )
    merged_columns = {
        name: fold.combine(col(name), col("_stored")[name])
        for name, fold in aggregates.items()
    }
    return (
        incoming_lookup.table.join(stored_df, table.keys, "left")
        .withColumns(merged_columns)
        .drop("_stored")
    )
