"""Author totals that count each video once, using its latest fetch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from trendweir.functions.numbers import safe_divide, widen_integer
from trendweir.incremental.base import IncrementalTable, merge_with_stored_state
from trendweir.operators.folds import Fold, total
from trendweir.operators.joins import LookupTable
from trendweir.operators.records import parse_counters
from trendweir.operators.rows import filter_not_null
from trendweir.schemas import COUNTERS, FETCH_ORDER
from trendweir.sources.tables import DELETED_COLUMN
from trendweir.sources.warehouse import FolderWarehouse


class AuthorTotals(IncrementalTable):
    """Author totals updated with deltas, so a large author's videos are never re-aggregated.

    Each batch first upserts every video's contribution (`share`) along with its previous value
    (`displaced`). The totals are then updated from that change log, which also allows recovery
    from a failure between the two steps.
    """

    def __init__(self, warehouse: FolderWarehouse) -> None:
        self.shares = warehouse.keyed("video_shares", ["video_id"])
        self.totals = warehouse.keyed("current_author_totals", ["author"])

    def apply(self, df: DataFrame, batch: str) -> None:
        if not self.shares.has(batch):
            self.shares.upsert(self._newer_shares(df), batch)
        for pending_batch in self.shares.batches(self.totals.batch_count()):
            totals_df = merge_with_stored_state(
                self.totals,
                _author_deltas(self.shares.changes(pending_batch)),
                _state_aggregates(),
            )
            self.totals.upsert(
                totals_df.withColumn(DELETED_COLUMN, col("videos") == 0), pending_batch
            )

    def read(self) -> DataFrame:
        def get_total_or_null(counter: str) -> Column:
            return when(col(f"with_{counter}") > 0, col(counter).cast("long"))

        return self.totals.read().select(
            "author",
            "videos",
            get_total_or_null("views").alias("total_views"),
            safe_divide(col("likes"), col("with_likes")).alias("avg_likes"),
            get_total_or_null("comments").alias("total_comments"),
        )

    def _newer_shares(self, df: DataFrame) -> DataFrame:
        fetches_df = parse_counters(filter_not_null(df, ["video_id", "author"]))
        latest_contribution = F.max(struct(*FETCH_ORDER, "author", *COUNTERS)).alias(
            "share"
        )
        incoming_df = fetches_df.groupBy("video_id").agg(latest_contribution)
        if not self.shares.batch_count():
            return incoming_df.withColumn("displaced", when(lit(False), col("share")))
        incoming_lookup = LookupTable(incoming_df, ["video_id"])
        stored_df = self.shares.read(only=incoming_lookup).select(
            "video_id", col("share").alias("displaced")
        )
        joined_df = incoming_lookup.table.join(stored_df, "video_id", "left")
        return joined_df.filter(
            col("displaced").isNull() | (col("share") > col("displaced"))
        )


def _author_deltas(changes_df: DataFrame) -> DataFrame:
    """Return signed deltas that add each video's new contribution and retract its previous one."""
    deltas = array(
        struct(lit(1).alias("sign"), col("share")),
        struct(lit(-1).alias("sign"), col("displaced").alias("share")),
    )
    return filter_not_null(changes_df.select(inline(deltas)), ["share"]).select(
        "sign", "share.*"
    )


def _state_aggregates() -> dict[str, Fold]:
    """Return the per-author aggregates: video count, plus each counter's sum and non-null count."""
    sign = col("sign")
    return {
        "videos": total(sign),
        **{name: total(widen_integer(sign * col(name))) for name in COUNTERS},
        **{
            f"with_{name}": total(when(col(name).isNotNull(), sign))
            for name in COUNTERS
        },
    }
