"""Word counts and key=value loading on Spark. Locations may be paths or URIs."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallyloom import __version__
from tallyloom.commands import COMMANDS
from tallyloom.commands.tables import LAYOUTS
from tallyloom.plans.catalog import all_queries
from tallyloom.session import build_session

logger = logging.getLogger(__name__)

# Exit status when a path is missing or already exists. Matches argparse's for invalid arguments.
USAGE_ERROR = 2

# Shared option definitions: an option has the same meaning in every command that accepts it.
_OPTIONS = {
    "checkpoint": {"help": "the folder for the stream's progress"},
    "counts": {"help": "the count table"},
    "data": {"help": "the folder of input tables"},
    "dump": {"help": "Parquet rows of store_name, row_key and row_value"},
    "folder": {"help": "the folder for the files; a later run replaces them"},
    "inbox": {"help": "the folder in which Parquet files arrive"},
    "interval": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "kind": {"help": "what the table holds", "choices": sorted(LAYOUTS)},
    "late_log": {"help": "the log that gets the late events"},
    "ledger": {"help": "the table that records each file's run"},
    "load_id": {"help": "a name for this load, so that a retry appends nothing twice"},
    "log": {"help": "the event log: a Parquet file or folder"},
    "logged_before": {
        "help": "an ISO time, UTC by default",
        "type": datetime.fromisoformat,
    },
    "max_files": {"help": "stop after this many files", "type": int},
    "min_share": {
        "help": "a share of the events (default: %(default)s)",
        "type": float,
    },
    "model": {"help": "the stored topic model"},
    "name": {
        "help": "one of %(choices)s",
        "choices": sorted(all_queries()),
        "metavar": "NAME",
    },
    "output": {"help": "a new location for the result"},
    "pairs": {"help": "the pair table"},
    "panes": {"help": "the table for the counts that the lists are ranked from"},
    "parquet": {"help": "a Parquet file or folder"},
    "quarantine": {"help": "the table that gets the rejected rows"},
    "report": {"help": "the table that gets this run's report"},
    "rows": {"help": "how many rows to print (default: %(default)s)", "type": int},
    "run": {"help": "this run's number, to record with each count", "type": int},
    "source": {"help": "a text file or a folder of text files"},
    "stop_words": {"help": "a UTF-8 file with one stop word per line; it may be empty"},
    "submitted": {"help": "Parquet rows of file_id, file_path and submitted_at"},
    "table": {"help": "the stored table; the first write creates it"},
    "test_from": {
        "help": "an ISO time, UTC by default",
        "type": datetime.fromisoformat,
    },
    "text_column": {"help": "the column with the text"},
    "time_column": {"help": "the column with the time, UTC if it has no zone"},
    "top": {"help": "how many words to list (default: %(default)s)", "type": int},
    "until": {"help": "an ISO time, UTC by default", "type": datetime.fromisoformat},
    "words": {"help": "a UTF-8 file with one word per line"},
}


def build_parser(
    commands: Mapping[str, Callable] = COMMANDS,
    options: Mapping[str, dict] = _OPTIONS,
    program: str = "tallyloom",
    description: str = __doc__,
) -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=name, function=command)
        for param in inspect.signature(command).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                subparser.add_argument(
                    "--" + param.name.replace("_", "-"),
                    required=param.default is param.empty,
                    default=param.default,
                    **options[param.name],
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> int:
    """Run one command and return its exit status."""
    options = vars((parser or build_parser()).parse_args(argv))
    name = options.pop("command")
    command = options.pop("function")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    spark = spark or build_session(f"tallyloom {name}")
    start_time = time.monotonic()
    try:
        status = command(spark, **options) or 0
    except (FileNotFoundError, FileExistsError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        logger.error("%s", error)
        status = USAGE_ERROR
    logger.info(
        "%s ended with status %d after %.1f s",
        name,
        status,
        time.monotonic() - start_time,
    )
    return status
