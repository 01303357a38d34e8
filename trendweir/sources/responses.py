"""Reader for saved API responses: files of one or more compact or pretty-printed JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, split, when
from pyspark.sql.types import StructType

from trendweir.functions.json_text import parse_message
from trendweir.operators.rows import expand_struct
from trendweir.schemas import string_struct, merge_schemas

# No single response is this large, so larger files are treated as JSON Lines and read in parallel.
WHOLE_FILE_BYTES = 16 * 1024**2

# Continuation lines of a pretty-printed document start with whitespace or a closing bracket.
_DOCUMENT_BREAK = r"\n(?=[^\s}\]])"


def read_responses(
    spark: SparkSession,
    path: str,
    schema: StructType,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read all JSON documents under a path using `schema`, whose first field must be the ID.

    `fault` is null for a valid response, 'error' for an error object (whose parsed columns are
    kept), and 'malformed' for a document that does not match the schema or lacks an ID or fetch
    time. Invalid documents keep their raw text in `document`. `file` is the source file path.
    """
    size = col("_metadata.file_size")
    file_path = col("_metadata.file_path").alias("file")
    lines = spark.read.text(path, recursiveFileLookup=True).filter(
        size > whole_file_bytes
    )
    whole_files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    text = col("value")
    parts = split(text, _DOCUMENT_BREAK)
    # A single document may span multiple lines without any indentation.
    is_single_doc = (
        text.rlike(r"\A\s*\{\s*\n\"")
        & parse_message(text, string_struct("error")).isNotNull()
    )
    documents = lines.select(file_path, text.alias("document")).unionByName(
        whole_files.filter(size <= whole_file_bytes).select(
            file_path,
            explode(when(is_single_doc, array(text)).otherwise(parts)).alias(
                "document"
            ),
        )
    )

    parsed = parse_message(
        col("document"), merge_schemas(schema, string_struct("error"))
    )
    non_blank = documents.filter(col("document").rlike(r"\S"))
    flattened = expand_struct(non_blank.withColumn("response", parsed), "response")
    error_type = when(col("error").isNotNull(), "error").when(
        col(schema.names[0]).isNull() | col("fetched_at").isNull(), "malformed"
    )
    invalid_document = when(error_type.isNotNull(), col("document")).alias("document")
    return flattened.select(
        *schema.names, error_type.alias("fault"), "file", invalid_document
    )
