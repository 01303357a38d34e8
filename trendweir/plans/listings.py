"""Property ETL job: load large listings and their mean prices per country from a CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    raise_error,
    regexp_count,
    struct,
    when,
)

from trendweir.functions.numbers import first_number, to_whole, unit_price
from trendweir.operators.aggregates import mean_by_group
from trendweir.operators.quantiles import impute_median
from trendweir.operators.rows import filter_above
from trendweir.schemas import LISTINGS_RAW
from trendweir.sources.files import STANDARD_CSV_OPTIONS, read_csv
from trendweir.sources.scratch import cached, materialize, scratch_scope
from trendweir.sources.warehouse import Warehouse

LARGE_LISTINGS_TABLE = "large_listings"
COUNTRY_PRICES_TABLE = "country_prices"

MIN_AREA = 100

_AREA_COLUMN = "apartment_total_area"
_YEAR_COLUMN = "building_construction_year"
_CORRUPT_RECORD_COLUMN = "_faulty_line"


def read_export(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read property CSV files. Columns not in the schema are passed through as strings.

    By default, large files are split across tasks and a record spanning several lines fails the
    read. Enable `multiline` if values may contain line breaks; each file is then read by one task.
    """
    if multiline:
        return read_csv(
            spark, path, LISTINGS_RAW, multiLine=True, **STANDARD_CSV_OPTIONS
        )
    df = read_csv(
        spark,
        path,
        LISTINGS_RAW,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        **STANDARD_CSV_OPTIONS
    )
    has_unclosed_quote = regexp_count(col(_CORRUPT_RECORD_COLUMN), lit('"')) % 2 == 1
    error_message = concat(
        lit("unclosed quote; does the export need multiline? "),
        col(_CORRUPT_RECORD_COLUMN),
    )
    validated_row = when(has_unclosed_quote, raise_error(error_message)).otherwise(
        struct("*")
    )
    return df.select(inline(array(validated_row))).drop(_CORRUPT_RECORD_COLUMN)


def parse_listings(raw: DataFrame) -> DataFrame:
    """Parse area and construction year as numbers and add `price_per_sqm`."""
    parsed = raw.withColumns(
        {
            _AREA_COLUMN: first_number(col(_AREA_COLUMN)),
            _YEAR_COLUMN: to_whole(col(_YEAR_COLUMN)),
        }
    )
    return parsed.withColumn(
        "price_per_sqm", unit_price(col("price_in_usd"), col(_AREA_COLUMN))
    )


def large_listings(raw: DataFrame, min_area: float = MIN_AREA) -> DataFrame:
    """Return listings larger than `min_area` square metres, keeping all columns.

    Missing years are imputed with the median of all listings, computed before the area filter.
    """
    filtered = filter_above(
        impute_median(parse_listings(raw), _YEAR_COLUMN), _AREA_COLUMN, min_area
    )
    return filtered.withColumn(_AREA_COLUMN, col(_AREA_COLUMN).cast("float"))


def country_prices(listings: DataFrame) -> DataFrame:
    """Compute the unweighted mean price per square metre for each country."""
    return mean_by_group(listings, ["country"], "price_per_sqm", "avg_price_per_sqm")


def load_listings(
    spark: SparkSession,
    path: str,
    warehouse: Warehouse,
    min_area: float = MIN_AREA,
    multiline: bool = False,
) -> None:
    """Overwrite both warehouse tables from a CSV export, parsing it only once."""
    with scratch_scope(spark):
        raw = materialize(
            _trim_small_listings(read_export(spark, path, multiline), min_area)
        )
        replace_listing_tables(raw, warehouse, min_area)


def replace_listing_tables(
    raw: DataFrame, warehouse: Warehouse, min_area: float = MIN_AREA
) -> None:
    """Overwrite both warehouse tables from the same cached DataFrame."""
    with cached(large_listings(raw, min_area)) as listings:
        warehouse.replace(LARGE_LISTINGS_TABLE, listings)
        warehouse.replace(COUNTRY_PRICES_TABLE, country_prices(listings))


def _trim_small_listings(raw: DataFrame, min_area: float) -> DataFrame:
    """Prune listings that fail the area filter, since they are only needed for the median year.

    Those without a year are dropped. The rest have their other schema columns set to null.
    """
    is_large = first_number(col(_AREA_COLUMN)) > min_area
    detail_columns = [
        name
        for name in LISTINGS_RAW.names
        if name in raw.columns and name != _YEAR_COLUMN
    ]
    filtered = raw.filter(col(_YEAR_COLUMN).isNotNull() | is_large)
    return filtered.withColumns(
        {name: when(is_large, col(name)) for name in detail_columns}
    )
