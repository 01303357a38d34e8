"""Current-state tables with one row per video and per advert.

Each field is stored with its observation time, so a merge simply keeps the newer of two values.
This makes the result independent of batch order and allows map-side partial aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from trendweir.functions.numbers import is_positive_finite, safe_divide
from trendweir.incremental.base import IncrementalTable, merge_with_stored_state
from trendweir.operators.folds import Fold, max_fold, min_fold, total
from trendweir.operators.records import parse_counters
from trendweir.operators.rows import filter_not_null
from trendweir.schemas import COUNTERS, FETCH_ORDER, SCRAPE_ORDER
from trendweir.sources.warehouse import FolderWarehouse

_VIDEO_FIELDS = ("title", "author", *COUNTERS)


class CurrentVideos(IncrementalTable):
    """The latest non-null title, author and counters per video. Hidden values never overwrite."""

    def __init__(self, warehouse: FolderWarehouse) -> None:
        self.videos = warehouse.keyed("current_videos", ["video_id"])

    def apply(self, df: DataFrame, batch: str) -> None:
        if self.videos.has(batch):
            return
        aggregates = {
            **{name: _latest_non_null(name) for name in _VIDEO_FIELDS},
            "first_fetched_at": min_fold(col("fetched_at")),
            "last_fetched_at": max_fold(col("fetched_at")),
        }
        fetches_df = parse_counters(filter_not_null(df, ["video_id"]))
        self.videos.upsert(
            merge_with_stored_state(self.videos, fetches_df, aggregates), batch
        )

    def read(self) -> DataFrame:
        latest_values = {name: col(name)[name] for name in _VIDEO_FIELDS}
        return self.videos.read().withColumns(latest_values)


class CurrentAdverts(IncrementalTable):
    """The latest scrape of each advert, with its price change since it was first seen."""

    def __init__(self, warehouse: FolderWarehouse) -> None:
        self.adverts = warehouse.keyed("current_adverts", ["url"])
        self.set_aside = warehouse.appended("listings_without_url")

    def apply(self, df: DataFrame, batch: str) -> None:
        if self.adverts.has(batch):
            return
        self.set_aside.append(df.filter(col("url").isNull()), batch)
        has_valid_price = is_positive_finite(col("price_in_usd"))
        price = when(has_valid_price, struct(*SCRAPE_ORDER, "price_in_usd"))
        scrape = struct(*SCRAPE_ORDER, "country", "location", "apartment_total_area")
        aggregates = {
            "last": max_fold(scrape),
            "scrapes": total(lit(1)),
            "first_priced": min_fold(price),
            "last_priced": max_fold(price),
        }
        scrapes_df = filter_not_null(df, ["url"])
        self.adverts.upsert(
            merge_with_stored_state(self.adverts, scrapes_df, aggregates), batch
        )

    def read(self) -> DataFrame:
        first_price = col("first_priced.price_in_usd")
        last_price = col("last_priced.price_in_usd")
        return self.adverts.read().select(
            "url",
            "last.listing_id",
            "last.country",
            "last.location",
            "last.apartment_total_area",
            col("last.scraped_at").alias("last_scraped_at"),
            "scrapes",
            first_price.alias("first_price"),
            last_price.alias("last_price"),
            safe_divide(last_price, first_price).alias("price_ratio"),
        )


def _latest_non_null(field: str) -> Fold:
    return max_fold(when(col(field).isNotNull(), struct(*FETCH_ORDER, field)))
