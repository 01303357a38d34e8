"""Validate raw property CSV lines so that invalid ones are quarantined instead of misparsed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, lit, when

from trendweir.functions.csv_text import unquote_field, has_field_count, split_fields
from trendweir.functions.numbers import is_decimal
from trendweir.operators.joins import null_safe_join
from trendweir.operators.rows import expand_struct
from trendweir.plans.listings import (
    COUNTRY_PRICES_TABLE,
    LARGE_LISTINGS_TABLE,
    MIN_AREA,
    replace_listing_tables,
    parse_listings,
)
from trendweir.schemas import DOUBLE, TEXT, struct
from trendweir.sources.files import read_parquet, write_parquet
from trendweir.sources.lake import Lake
from trendweir.sources.scratch import cached, materialize
from trendweir.sources.warehouse import Warehouse

EXPORT_AUDIT = "listing_export_account"
IMPORTED_LINES = "listing_lines"
SKIPPED_LINES = "skipped_listing_lines"

_SKIPPED_STATUSES = ("blank", "header")
_INVALID_STATUSES = ("malformed", "bad_number")

EXPORT_FIELDS = struct(
    url=TEXT,
    title=TEXT,
    country=TEXT,
    location=TEXT,
    apartment_total_area=TEXT,
    price_in_usd=DOUBLE,
    building_construction_year=DOUBLE,
)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a validation `status` to each line and parse 'ok' lines into typed columns.

    The other statuses are 'blank', 'header', 'malformed' (invalid quoting or wrong field count)
    and 'bad_number' (price or year is present but not numeric).
    """
    line = col("csv_line")
    tokenized = lines.withColumn(
        "fields", when(has_field_count(line, len(EXPORT_FIELDS)), split_fields(line))
    )
    field_exprs = [
        unquote_field(col("fields")[index]).alias(name)
        for index, name in enumerate(EXPORT_FIELDS.names)
    ]
    unquoted = expand_struct(
        tokenized.withColumn("texts", F.struct(*field_exprs)), "texts"
    )

    numeric_columns = [
        field.name for field in EXPORT_FIELDS if field.dataType == DOUBLE
    ]
    status = (
        when(line.isNull() | (line == ""), "blank")
        .when(line == ",".join(EXPORT_FIELDS.names), "header")
        .when(col("fields").isNull(), "malformed")
        .when(
            ~least(*(is_decimal(col(name)) for name in numeric_columns)), "bad_number"
        )
        .otherwise("ok")
    )
    cast_exprs = {
        field.name: when(
            col("status") == "ok", col(field.name).try_cast(field.dataType)
        )
        for field in EXPORT_FIELDS
    }
    classified = unquoted.withColumn("status", status).withColumns(cast_exprs)
    return classified.select(*lines.columns, "status", *EXPORT_FIELDS.names)


def import_lines(lines: DataFrame, lake: Lake) -> None:
    """Overwrite the cleaned table with valid, typed rows and the quarantine with invalid lines.

    Blank and header lines are not errors. They are recorded separately so every line is auditable.
    """
    status = col("status")
    with cached(classify_lines(lines)) as classified:
        valid_rows = classified.filter(status == "ok").drop("csv_line", "status")
        write_parquet(valid_rows, lake.cleaned(IMPORTED_LINES))
        line_statuses = classified.select(*lines.columns, status)
        write_parquet(
            line_statuses.filter(status.isin(*_INVALID_STATUSES)),
            lake.quarantine(IMPORTED_LINES),
        )
        write_parquet(
            line_statuses.filter(status.isin(*_SKIPPED_STATUSES)),
            lake.progress(SKIPPED_LINES),
        )


def build_import_report(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the status of every line in the last import, with parsed fields for valid lines."""
    imported = read_parquet(spark, lake.cleaned(IMPORTED_LINES)).withColumn(
        "status", lit("ok")
    )
    excluded = spark.read.parquet(
        lake.quarantine(IMPORTED_LINES), lake.progress(SKIPPED_LINES)
    )
    return excluded.drop("csv_line").unionByName(imported, allowMissingColumns=True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as (`file`, `csv_line`) rows. Large files are split across partitions."""
    return (
        spark.read.text(path)
        .select("_metadata.file_path", "value")
        .toDF("file", "csv_line")
    )


def load_export_with_quarantine(
    spark: SparkSession,
    path: str,
    quarantine_path: str,
    warehouse: Warehouse,
    min_area: float = MIN_AREA,
) -> DataFrame:
    """Quarantine invalid lines, load both listing tables and return an audit covering all lines.

    The audit has one row per `outcome` and country. The outcome is 'loaded' or 'filtered' for valid
    lines and the validation status otherwise. Metrics for loaded rows come from the warehouse.
    """
    status = col("status")
    rejected_line = when(status != "ok", col("csv_line"))
    lines = materialize(
        classify_lines(read_lines(spark, path)).withColumn("csv_line", rejected_line)
    )
    write_parquet(
        lines.filter(status.isin(*_INVALID_STATUSES)).select(
            "file", "csv_line", status
        ),
        quarantine_path,
    )
    replace_listing_tables(
        lines.filter(status == "ok")[EXPORT_FIELDS.names], warehouse, min_area
    )

    is_large = col("apartment_total_area") > min_area
    outcome = when(status == "ok", "filtered").otherwise(status).alias("outcome")
    excluded_groups = (
        parse_listings(lines)
        .filter(~is_large.eqNullSafe(True))
        .groupBy(outcome, "country")
    )
    loaded_groups = warehouse.read(LARGE_LISTINGS_TABLE).groupBy(
        lit("loaded").alias("outcome"), "country"
    )
    line_count = count("*").alias("lines")
    loaded_metrics = null_safe_join(
        loaded_groups.agg(
            line_count, avg("building_construction_year").alias("avg_year")
        ),
        warehouse.read(COUNTRY_PRICES_TABLE),
        ["country"],
    ).select("outcome", "country", "lines", "avg_price_per_sqm", "avg_year")
    return loaded_metrics.unionByName(
        excluded_groups.agg(line_count), allowMissingColumns=True
    )
