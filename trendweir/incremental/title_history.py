"""Title history per video, with validity intervals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from trendweir.incremental.base import IncrementalTable
from trendweir.operators.aggregates import get_min_timestamp, get_latest_records
from trendweir.operators.folds import max_fold, min_fold, total
from trendweir.operators.joins import LookupTable
from trendweir.operators.rows import filter_not_null
from trendweir.operators.windows import Series, apply_over_time
from trendweir.schemas import FETCH_ORDER
from trendweir.sources.scratch import materialize
from trendweir.sources.tables import build_changeset
from trendweir.sources.warehouse import FolderWarehouse

_VERSION_KEY = ("video_id", "version_no")


class TitleHistory(IncrementalTable):
    """A Type 2 slowly changing dimension (SCD) that handles late-arriving fetches.

    A late fetch can split a version, and only later observations show when the old title returned.
    All observations are therefore retained in `sightings`. Each batch replays those for its own
    videos, from its earliest fetch onward, on top of the versions that started before that time.
    """

    def __init__(self, warehouse: FolderWarehouse) -> None:
        self.sightings = warehouse.timeline("title_sightings", "fetched_at")
        self.versions = warehouse.keyed("title_history", _VERSION_KEY)

    def apply(self, df: DataFrame, batch: str) -> None:
        valid_df = filter_not_null(df, ["video_id", "title"])
        self.sightings.append(valid_df.select("video_id", *FETCH_ORDER, "title"), batch)
        for pending_batch in self.sightings.batches(self.versions.batch_count()):
            self.versions.upsert(self._revised_versions(pending_batch), pending_batch)

    def read(self) -> DataFrame:
        return self.versions.read()

    def _revised_versions(self, batch: str) -> DataFrame:
        incoming_df = self.sightings.read([batch])
        if not self.versions.batch_count():
            return build_title_versions(incoming_df)

        affected_videos = LookupTable(
            incoming_df.select("video_id").distinct(), ["video_id"]
        )
        replay_start = get_min_timestamp(incoming_df, "fetched_at")
        recent_df = self.sightings.around(batch, days_before=0).filter(
            col("fetched_at") >= replay_start
        )
        replay_df = affected_videos.attach_to(recent_df.distinct(), "left_semi")

        stored_versions_df = self.versions.read(only=affected_videos)
        earlier_versions_df = stored_versions_df.filter(
            col("valid_from") < replay_start
        ).select("video_id", col("valid_from").alias("fetched_at"), "title")
        observations_df = materialize(
            replay_df.unionByName(earlier_versions_df, allowMissingColumns=True)
        )
        return build_changeset(
            stored_versions_df.select(*_VERSION_KEY),
            build_title_versions(observations_df),
        )


def build_title_versions(sightings: DataFrame) -> DataFrame:
    """Collapse each video's consecutive identical titles into numbered versions.

    Ties on fetch time are resolved by keeping the title that was stored last.
    """
    return apply_over_time(
        sightings, ["video_id"], "fetched_at", _assign_version_numbers
    ).select(
        "video_id",
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        "title",
        col("fetched_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def _assign_version_numbers(sightings: DataFrame, series: Series) -> DataFrame:
    deduplicated_df = get_latest_records(
        sightings, ["video_id", "fetched_at"], ["batch_id", "slot"]
    )
    with_previous_df = series.running(
        deduplicated_df, before={"last": max_fold(struct("fetched_at", "title"))}
    )
    return series.running(
        with_previous_df.filter(~col("title").eqNullSafe(col("last.title"))),
        before={"earlier_versions": total(lit(1))},
        after={"valid_to": min_fold(col("fetched_at"))},
    )
