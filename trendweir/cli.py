"""The command line: one subcommand per job, with every location as an argument."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from trendweir import commands
from trendweir.catalog import QUERIES
from trendweir.plans import feeds, listings, refresh, saved_responses
from trendweir.session import get_or_create_session
from trendweir.sources.lake import RAW_SCHEMAS, Lake, object_store_options

# The options that several subcommands take.
_SHARED_OPTIONS = {
    "input": {"help": "file, folder or glob to read"},
    "lake": {"type": Lake, "help": "root of the lake: a folder or an s3a:// path"},
    "warehouse": {"help": "a jdbc: URL or a folder"},
    "broker": {"help": "kafka://host:port or a folder"},
    "archive": {"help": "folder of NAME.parquet tables"},
    "checkpoints": {
        "help": "shared folder in which each stream gets its own checkpoint"
    },
    "feed": {"choices": RAW_SCHEMAS},
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job. A failure propagates, so that the process exits with an error."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    store = options.credentials.get("object_store")
    settings = object_store_options(**store) if store else {}
    options.run(
        get_or_create_session(f"trendweir {options.command}", settings), options
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each sets `run` to the function that carries it out."""
    parser = argparse.ArgumentParser(prog="trendweir")
    subcommands = parser.add_subparsers(
        dest="command", metavar="COMMAND", required=True
    )

    def add(run: Callable, *required: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = subcommands.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for option in required:
            command.add_argument(
                f"--{option}", required=True, **_SHARED_OPTIONS[option]
            )
        command.add_argument(
            "--credentials",
            type=_json_file,
            default={},
            help="JSON file with any of the objects warehouse, object_store and kafka",
        )
        return command

    command = add(commands.batch, "lake", "warehouse")
    command.add_argument("job", choices=commands.FEED_JOBS)
    command.add_argument(
        "--stages", nargs="+", choices=feeds.STAGES, default=feeds.STAGES
    )

    loader = add(commands.load_listings, "input", "warehouse")
    validator = add(commands.load_faulty_export, "input", "warehouse")
    validator.add_argument(
        "--quarantine", required=True, help="the table for broken lines"
    )
    for command in (loader, validator):
        command.add_argument("--min-area", type=float, default=listings.MIN_AREA)

    refresher = add(commands.refresh_warehouse, "lake", "warehouse")
    refresher.add_argument(
        "--run-id", required=True, help="reuse it to continue a failed run"
    )
    refresher.add_argument(
        "--jobs", nargs="+", choices=refresh.JOBS, default=refresh.JOBS
    )
    refresher.add_argument("--listings", help="the property CSV export")
    for command in (loader, refresher):
        command.add_argument(
            "--multiline",
            action="store_true",
            help="values hold line breaks, so split no file",
        )
    add(commands.refresh_dashboard, "warehouse")

    collector = add(commands.collect_videos, "input", "lake", "broker")
    collector.add_argument(
        "--searches", required=True, help="the stored search responses"
    )
    for command in (
        collector,
        add(commands.collect_trending, "input", "lake", "broker"),
        add(commands.collect_posts, "input", "lake"),
    ):
        command.add_argument(
            "--json", action="store_true", help="read saved JSON, not Parquet"
        )

    command = add(commands.report_responses, "lake", "warehouse")
    for kind in saved_responses.RESPONSE_SCHEMAS:
        command.add_argument(
            f"--{kind}", required=True, help="a folder of saved JSON responses"
        )

    converter = add(commands.convert_trending_files, "input", "lake")
    converter.add_argument("--format", default="parquet")
    for command in (
        converter,
        add(commands.route_files, "input", "lake", "broker"),
        add(commands.clean_video_files, "input", "lake"),
        add(commands.load_post_files, "input", "lake", "warehouse"),
    ):
        command.add_argument(
            "--drop-folder",
            action="store_true",
            help="the input is FEED/NAME.json, not Parquet",
        )

    add(commands.import_listing_lines, "input", "lake")

    command = add(commands.convert, "lake", "feed")
    command.add_argument("--format", default="parquet")

    command = add(commands.compact, "lake", "feed")
    command.add_argument("--days", nargs="+", type=date.fromisoformat, default=())

    command = add(commands.publish, "lake", "feed", "broker")
    command.add_argument("--batch", required=True, help="a name for this refill")

    stream = add(commands.stream, "warehouse", "checkpoints")
    stream.add_argument("table", choices=commands.STREAM_JOBS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    stream.add_argument(
        "--batch-limit", type=int, help="most messages, or files, in a batch"
    )
    for command in (stream, add(commands.replay, "warehouse")):
        source = command.add_mutually_exclusive_group(required=True)
        for option in ("broker", "archive"):
            source.add_argument(f"--{option}", **_SHARED_OPTIONS[option])

    command = add(commands.apply, "input", "warehouse")
    command.add_argument("table", choices=commands.MAINTAINED_TABLES)
    command.add_argument(
        "--delivery", required=True, help="a name that is applied only once"
    )

    command = add(commands.query)
    source = command.add_mutually_exclusive_group(required=True)
    for option in ("archive", "lake"):
        source.add_argument(f"--{option}", **_SHARED_OPTIONS[option])
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    command.add_argument(
        "--warehouse", help="replace the table NAME there instead of showing rows"
    )
    command.add_argument(
        "--model-path", help="where a query that trains a model saves it"
    )
    return parser


def _json_file(path: str) -> dict[str, dict[str, str]]:
    return json.loads(Path(path).read_text(encoding="utf-8"))
