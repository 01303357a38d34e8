"""Readers and writers for JSON, CSV and Parquet files."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from trendweir.schemas import TEXT
from trendweir.sources import filesystem

# Spark's default for text formats drops the microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"

# Spreadsheet-style CSV: embedded quotes are doubled and backslashes are literal. The null sentinel
# never occurs in exports, so an unquoted empty field is null and "" is an empty string.
STANDARD_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "\ufdd0",
}


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read all JSON files under a path or glob. A top-level array yields one row per element.

    Pretty-printed files need `multiline`. Without a schema, inference requires an extra scan.
    """
    return spark.read.json(
        path, schema=schema, multiLine=multiline, recursiveFileLookup=True
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, **options: object
) -> DataFrame:
    """Read CSV files with a header row.

    Schema columns are matched by name, ignoring order and case, and undeclared columns are kept
    as strings. A file with a mismatched header fails the read instead of misaligning its values.
    Without a schema, inference requires an extra scan.
    """
    reader = spark.read.options(header=True, **options)
    if schema is None:
        return reader.csv(path, inferSchema=True, enforceSchema=False)
    fields_by_name = {field.name.lower(): field for field in schema}
    header = reader.csv(path).columns or schema.names
    fields = [
        fields_by_name.get(name.lower(), StructField(name, TEXT)) for name in header
    ]
    if corrupt_record_column := options.get("columnNameOfCorruptRecord"):
        fields.append(StructField(corrupt_record_column, TEXT))
    return reader.csv(path, schema=StructType(fields), enforceSchema=False)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table."""
    return spark.read.load(path, format="parquet", schema=schema)


def overwrite_files(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: object,
) -> None:
    """Overwrite a table. Raise FileExistsError if the path holds something other than a table."""
    spark = df.sparkSession
    if filesystem.exists(spark, path) and not filesystem.exists(
        spark, f"{path}/_SUCCESS"
    ):
        # An interrupted write has no _SUCCESS marker, but leaves only Spark-generated files.
        spark_prefixes = ("_", ".", "part-", *(f"{name}=" for name in partition_by))
        if not all(
            name.startswith(spark_prefixes) for name in filesystem.names(spark, path)
        ):
            raise FileExistsError(
                f"{path} holds files that are no table, so it is not replaced"
            )
    df.write.save(path, file_format, "overwrite", list(partition_by), **options)


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet table."""
    overwrite_files(df, path, "parquet")


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in the DataFrame (dynamic partition overwrite)."""
    writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    )
    writer.save(path, format=file_format, mode="overwrite")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV export. All values round-trip when read with `STANDARD_CSV_OPTIONS`."""
    overwrite_files(
        df,
        path,
        "csv",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat=TIMESTAMP_FORMAT,
    )


def land_raw(
    records: DataFrame, path: str, batch: str, partition_by: Sequence[str] = ()
) -> None:
    """Add a batch of records to a raw zone as JSON Lines, keeping earlier batches.

    Each batch overwrites its own directory, so retries are idempotent.
    """
    batch_dir = f"{path}/batch={quote(batch, safe='')}"
    overwrite_files(
        records, batch_dir, "json", partition_by, timestampFormat=TIMESTAMP_FORMAT
    )


def convert_records(
    spark: SparkSession,
    source: str,
    target: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
    multiline: bool = False,
) -> None:
    """Convert JSON record files to Parquet, ORC or Avro (which requires Spark's Avro package)."""
    overwrite_files(read_json(spark, source, schema, multiline), target, file_format)
