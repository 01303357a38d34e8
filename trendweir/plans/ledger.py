"""Exactly-once delivery of input rows across job reruns, even if the input changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from trendweir.sources import filesystem
from trendweir.sources.lake import Lake
from trendweir.sources.tables import AppendOnlyTable


def process_once(
    inputs: DataFrame,
    id_column: str,
    lake: Lake,
    job_name: str,
    write_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call `write_batch(df, batch_name)` on the rows that this job has not yet delivered.

    New ids are recorded in a write-ahead log before delivery. An interrupted batch is therefore
    replayed with the same rows and name, even if more input has arrived since, which lets the
    lake and the topics deduplicate it. Ids must be unique and non-null.
    """
    spark = inputs.sparkSession
    batch_log = AppendOnlyTable(
        spark, f"{lake.progress(job_name)}/claims", inputs.select(id_column).schema
    )

    def commit_marker_path(batch_name: str) -> str:
        return f"{lake.progress(job_name)}/delivered/{batch_name}"

    def write_and_commit(df: DataFrame, batch_name: str) -> None:
        write_batch(df, batch_name)
        filesystem.touch(spark, commit_marker_path(batch_name))

    batch_log.finish_move()
    batch_count = batch_log.batch_count()
    if batch_count and not filesystem.exists(
        spark, commit_marker_path(last_batch := batch_log.newest()["name"])
    ):
        pending_ids = batch_log.read([last_batch])
        if not pending_ids.join(inputs, id_column, "left_anti").isEmpty():
            raise ValueError(
                f"the input lacks rows of {last_batch}, which is not yet delivered"
            )
        write_and_commit(inputs.join(pending_ids, id_column, "left_semi"), last_batch)

    new_rows = (
        inputs.join(batch_log.read(), id_column, "left_anti") if batch_count else inputs
    )
    if not batch_count or not new_rows.isEmpty():
        batch_name = f"{job_name}-{batch_count + 1:06d}"
        batch_log.append(new_rows.select(id_column), batch_name)
        write_and_commit(new_rows, batch_name)
