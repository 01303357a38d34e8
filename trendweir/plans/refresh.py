"""Orchestrate the three warehouse jobs, resuming failed runs from the first incomplete stage."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from trendweir.plans.feeds import STAGES, TRENDING_JOB, VIDEO_JOB
from trendweir.plans.listings import (
    COUNTRY_PRICES_TABLE,
    LARGE_LISTINGS_TABLE,
    load_listings,
)
from trendweir.sources import filesystem
from trendweir.sources.archive import read_spread
from trendweir.sources.files import land_raw, write_csv
from trendweir.sources.lake import Lake
from trendweir.sources.warehouse import Warehouse
from trendweir.sources.workspace import Workspace

log = logging.getLogger(__name__)

LISTINGS = "listings"
JOBS = (VIDEO_JOB.feed, TRENDING_JOB.feed, LISTINGS)
TABLES = (
    VIDEO_JOB.table,
    TRENDING_JOB.table,
    LARGE_LISTINGS_TABLE,
    COUNTRY_PRICES_TABLE,
)

Stages = Mapping[str, Callable[[], None]]


def build_warehouse_jobs(
    spark: SparkSession,
    lake: Lake,
    listings_path: str,
    warehouse: Warehouse,
    multiline: bool = False,
) -> dict[str, Stages]:
    """Return the ordered stages of the video, trending and listing jobs, keyed by job name."""
    jobs: dict[str, Stages] = {
        job.feed: {
            stage: partial(job.run, spark, lake, warehouse, [stage]) for stage in STAGES
        }
        for job in (VIDEO_JOB, TRENDING_JOB)
    }
    load_stage = partial(
        load_listings, spark, listings_path, warehouse, multiline=multiline
    )
    return jobs | {LISTINGS: {"load": load_stage}}


def refresh(
    spark: SparkSession, jobs: Mapping[str, Stages], lake: Lake, run_id: str
) -> None:
    """Run the jobs concurrently, executing each job's stages sequentially.

    A failed stage is retried once. If it fails again, its job stops, the other jobs finish and the
    errors are raised as an `ExceptionGroup`. A rerun with the same `run_id` skips completed stages.
    """

    def run_job(job: str) -> None:
        for stage, run_stage in jobs[job].items():
            success_marker = f"{lake.progress('refresh')}/{run_id}/{job}-{stage}"
            if filesystem.exists(spark, success_marker):
                continue
            try:
                run_stage()
            except Exception as error:
                log.warning(
                    "stage %s of job %s failed and is tried again: %s",
                    stage,
                    job,
                    error,
                )
                run_stage()
            filesystem.touch(spark, success_marker)

    with ThreadPoolExecutor() as pool:
        futures = {
            job: pool.submit(inheritable_thread_target(spark)(run_job), job)
            for job in jobs
        }
    if errors := {
        job: future.exception() for job, future in futures.items() if future.exception()
    }:
        raise ExceptionGroup(f"failed jobs: {', '.join(errors)}", list(errors.values()))


def restore_inputs(archive: str, workspace: Workspace) -> None:
    """Restore archived records, unchanged, to the input paths and formats the three jobs expect."""
    for job, table in ((VIDEO_JOB, "videos_raw"), (TRENDING_JOB, "trending_raw")):
        records = read_spread(workspace.spark, archive, table).select(*job.schema.names)
        land_raw(records, workspace.lake.raw(job.feed), "archive")
    write_csv(read_spread(workspace.spark, archive, "listings_raw"), workspace.export)
