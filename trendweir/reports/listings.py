"""Reports that compare each property listing with its peers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from trendweir.functions.numbers import is_positive_finite, safe_divide
from trendweir.operators.aggregates import get_latest_records, top_n_per_group
from trendweir.operators.components import connected_components
from trendweir.operators.folds import max_fold
from trendweir.operators.joins import lookup_join
from trendweir.operators.records import (
    LOCATION_KEYS,
    valid_construction_year,
    filter_priced_listings,
)
from trendweir.operators.regions import compute_regional_medians, with_regional_medians
from trendweir.operators.rows import filter_not_null
from trendweir.operators.windows import Series, apply_over_time
from trendweir.schemas import SCRAPE_ORDER
from trendweir.sources.scratch import materialize

OUTLIER_FACTOR = 4
MIN_PRICE_PEERS = 10
MIN_KNOWN_YEARS = 5


def find_price_outliers(listings: DataFrame) -> DataFrame:
    """Find listings whose price per square metre is far above or below their peer group's median.

    The peer group is the location, falling back to the country if the sample is too small.
    """
    priced = filter_not_null(filter_priced_listings(listings), ["country"])
    unit_prices = priced.select("listing_id", *LOCATION_KEYS, "price_per_sqm")
    medians = compute_regional_medians(unit_prices, "price_per_sqm", overall=False)
    is_reliable = (col("level") == "country") | (col("observations") >= MIN_PRICE_PEERS)
    price = col("price_per_sqm")
    median = col("region.median")
    direction = when(price > median * OUTLIER_FACTOR, "high").when(
        price < median / OUTLIER_FACTOR, "low"
    )
    classified = _with_finest_region(unit_prices, medians.filter(is_reliable)).select(
        "listing_id",
        price,
        col("region.level").alias("peer_level"),
        median.alias("peer_median"),
        direction.alias("direction"),
    )
    return filter_not_null(classified, ["direction"])


def impute_construction_years(listings: DataFrame) -> DataFrame:
    """Impute missing or invalid construction years with the location, country or global median."""
    years = listings.select(
        "listing_id", *LOCATION_KEYS, valid_construction_year().alias("year")
    )
    medians = compute_regional_medians(years, "year")
    is_reliable = (col("level") == "all") | (col("observations") >= MIN_KNOWN_YEARS)
    year_source = when(col("year").isNotNull(), "given").otherwise(col("region.level"))
    return _with_finest_region(years, medians.filter(is_reliable)).select(
        "listing_id",
        coalesce("year", "region.median").alias("construction_year"),
        year_source.alias("year_source"),
    )


def value_by_comparables(listings: DataFrame, k: int = 5) -> DataFrame:
    """Estimate each advert's price from its `k` nearest neighbours by area in the same location.

    Ties are broken by lowest listing_id, so only the first `k + 1` adverts per area are candidates,
    and all neighbours lie within `k` distinct areas on either side. The search therefore runs once
    per location and area. Areas are whole numbers, so even the largest location has only a few
    thousand rows in its window partition.
    """
    valid_listings = filter_not_null(
        filter_priced_listings(listings), ["url", *LOCATION_KEYS]
    )
    area_keys = [*LOCATION_KEYS, "area"]
    adverts = materialize(
        get_latest_records(valid_listings, ["url"], SCRAPE_ORDER).select(
            "listing_id", *area_keys, "price_per_sqm"
        )
    )
    candidates = top_n_per_group(
        adverts, area_keys, [asc("listing_id")], k + 1, "rank"
    ).groupBy(*area_keys)
    area_groups = candidates.agg(
        collect_list(struct("area", "listing_id", "price_per_sqm")).alias("adverts")
    )

    def with_distance(candidate: Column) -> Column:
        return struct(
            F.abs(candidate["area"] - col("area")).alias("distance"),
            candidate["listing_id"].alias("id"),
            candidate["price_per_sqm"].alias("price"),
        )

    area_window = Window.partitionBy(*LOCATION_KEYS).orderBy("area").rowsBetween(-k, k)
    neighbours = area_groups.withColumn(
        "adverts", flatten(collect_list("adverts").over(area_window))
    )
    closest = F.slice(sort_array(transform("adverts", with_distance)), 1, k + 1)
    matched = lookup_join(
        adverts, neighbours.select(*area_keys, closest.alias("closest")), area_keys
    )

    excluding_self = F.filter(
        "closest", lambda candidate: candidate["id"] != col("listing_id")
    )
    with_comparables = matched.withColumn("chosen", F.slice(excluding_self, 1, k))
    price_sum = aggregate("chosen.price", lit(0.0), lambda acc, price: acc + price)
    return with_comparables.select(
        "listing_id",
        size("chosen").alias("comparables"),
        get("chosen.id", 0).alias("nearest_listing_id"),
        (safe_divide(price_sum, size("chosen")) * col("area")).alias("estimated_price"),
    )


def find_price_changes(listings: DataFrame) -> DataFrame:
    """Find price changes between consecutive scrapes of an advert, ignoring invalid prices."""

    def with_previous_price(scrapes: DataFrame, series: Series) -> DataFrame:
        price_snapshot = struct("scraped_at", "price_in_usd")
        deduplicated = get_latest_records(
            scrapes, ["url", "scraped_at"], ["listing_id"]
        )
        return series.running(deduplicated, before={"last": max_fold(price_snapshot)})

    old_price = col("last.price_in_usd")
    new_price = col("price_in_usd")
    priced = filter_not_null(listings, ["url"]).filter(is_positive_finite(new_price))
    changes = apply_over_time(
        priced, ["url"], "scraped_at", with_previous_price
    ).filter(old_price != new_price)
    return changes.select(
        "url",
        col("last.scraped_at").alias("changed_after"),
        col("scraped_at").alias("changed_by"),
        old_price.alias("old_price"),
        new_price.alias("new_price"),
        (safe_divide(new_price, old_price) - 1).alias("relative_change"),
    )


def group_duplicate_listings(listings: DataFrame) -> DataFrame:
    """Group listings of the same property using connected components over shared URLs or images."""
    match_keys = listings.unpivot(
        "listing_id", ["url", "image"], "kind", "clue"
    ).filter("clue != ''")
    # Linking each row to one anchor per match key gives the same components as linking all pairs.
    shared_keys = (
        match_keys.groupBy("kind", "clue")
        .agg(F.min("listing_id").alias("anchor"), count("*").alias("rows"))
        .filter(col("rows") > 1)
    )
    edges = lookup_join(match_keys, shared_keys, ["kind", "clue"], "inner").select(
        "listing_id", "anchor"
    )
    components = connected_components(edges.toDF("source", "target")).toDF(
        "listing_id", "component"
    )

    members = materialize(listings.select(*SCRAPE_ORDER).join(components, "listing_id"))
    properties = members.groupBy("component").agg(
        F.min("listing_id").alias("first_id"),
        count("*").alias("rows"),
        max_by("listing_id", struct(*SCRAPE_ORDER)).alias("current_id"),
    )
    duplicates = lookup_join(
        members.select("listing_id", "component"), properties, ["component"]
    )
    all_listings = listings.select("listing_id").join(duplicates, "listing_id", "left")
    return all_listings.select(
        "listing_id",
        coalesce("first_id", "listing_id").alias("property_id"),
        coalesce("rows", lit(1)).alias("property_rows"),
        (coalesce("current_id", "listing_id") == col("listing_id")).alias("is_current"),
    )


def _with_finest_region(df: DataFrame, medians: DataFrame) -> DataFrame:
    finest_region = coalesce("in_location", "in_country", "in_all")
    return with_regional_medians(df, medians).withColumn("region", finest_region)
