"""Hash-partition documents into blocks that fit in task memory and support multiple passes."""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 * 1024**2

# Per-row overhead on top of the text, so that a block of empty texts is also bounded in size.
ROW_BYTES = 32

ColumnArrays = Mapping[str, np.ndarray | pa.Array]


def estimate_document_bytes() -> Column:
    """Estimate a document's in-memory size in bytes."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES


class DocumentBlocks:
    """Documents partitioned into blocks by a single shuffle that all steps of a plan reuse.

    Documents are assigned to blocks by a hash of id and text, and each block is sorted before use.
    A step retried after executor loss therefore sees an identical block, and later steps can refer
    to row positions within it. Duplicate texts are spread across all blocks. Rows with the same id,
    text and `carry` (passthrough) columns are processed once, and the result is repeated for each.

    Steps exchange at most one row between any two blocks. Block size therefore grows from
    `block_bytes` with the square root of the corpus size, reaching 57 MB at 100 TB. This keeps the
    data a task receives from all other tasks as small as one block.
    """

    def __init__(
        self, docs: DataFrame, carry: Sequence[str] = (), block_bytes: int = BLOCK_BYTES
    ) -> None:
        total_bytes = docs.agg(F.sum(estimate_document_bytes())).first()[0] or 0
        self.block_bytes = max(block_bytes, math.isqrt(ROW_BYTES * total_bytes))
        self.count = max(1, math.ceil(total_bytes / self.block_bytes))
        self._carried = {f"carried_{index}": name for index, name in enumerate(carry)}
        keyed_df = docs.select(
            pmod(xxhash64("doc_id", "text"), lit(self.count)).alias("block"),
            col("doc_id").cast("long").alias("doc_id"),
            col("text").cast("binary").alias("text"),
            *(quoted_col(name).alias(alias) for alias, name in self._carried.items()),
        )
        self._rows = keyed_df.repartition("block").groupBy(*keyed_df.columns).count()

    def apply(
        self,
        func: Callable[..., ColumnArrays],
        schema: str,
        cogroup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Call `func(block_id, documents)` on each block and return the resulting rows.

        If `cogroup_df` is given, its rows with a matching `block` are passed as a third argument.
        """
        return self._apply(func, StructType.fromDDL(schema), cogroup_df)

    def per_document(
        self,
        func: Callable[[pa.Table, pa.Table], ColumnArrays],
        schema: str,
        cogroup_df: DataFrame,
    ) -> DataFrame:
        """Return one row per input row with the columns computed by `func(documents, cogrouped)`.

        The computed columns come after `doc_id` and the passthrough columns.
        """
        passthrough = ["count", "doc_id", *self._carried]
        result_schema = StructType.fromDDL(schema)

        def add_passthrough(
            _: int, documents: pa.Table, cogrouped: pa.Table
        ) -> ColumnArrays:
            return {
                **{name: documents[name] for name in passthrough},
                **func(documents, cogrouped),
            }

        fields = [*(self._rows.schema[name] for name in passthrough), *result_schema]
        result_df = self._apply(add_passthrough, StructType(fields), cogroup_df)
        expanded_df = result_df.withColumn("count", explode(sequence(lit(1), "count")))
        carry_cols = (col(alias).alias(name) for alias, name in self._carried.items())
        return expanded_df.select("doc_id", *carry_cols, *result_schema.names)

    def _apply(
        self,
        func: Callable[..., ColumnArrays],
        schema: StructType,
        cogroup_df: DataFrame | None,
    ) -> DataFrame:
        def process_block(
            key: tuple, documents: pa.Table, *cogrouped: pa.Table
        ) -> pa.Table:
            sorted_docs = documents.sort_by(
                [("doc_id", "ascending"), ("text", "ascending")]
            )
            return pa.table(dict(func(key[0].as_py(), sorted_docs, *cogrouped)))

        blocks = self._rows.groupBy("block")
        if cogroup_df is None:
            return blocks.applyInArrow(
                lambda key, documents: process_block(key, documents), schema
            )
        groups = blocks.cogroup(cogroup_df.groupBy("block"))
        return groups.applyInArrow(
            lambda key, left, right: process_block(key, left, right), schema
        )


def quoted_col(name: str) -> Column:
    """Return the column with this literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
