"""Run warehouse jobs from the command line.

Exit status: 0 on success, 3 if a load is rejected, 1 on any other failure.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import PySparkException

from starmart import commands
from starmart.errors import LoadRefused, StarmartError
from starmart.ml.models import CLASSIFIERS
from starmart.runtime import build_session

log = logging.getLogger(__name__)

EXIT_FAILURE = 1
EXIT_REJECTED = 3

# argparse settings for each command parameter. Parameters with a default become options.
ARGUMENTS = {
    "any_csv": {"help": "a headered CSV file, or a folder of them"},
    "orders": {"help": "a headered order CSV file, or a folder of them"},
    "star_csv": {"help": "the output of 'prepare', or a folder with five <table>.csv"},
    "tables": {"help": "a folder with five <table>.parquet"},
    "lines": {"help": "order lines as Parquet, or as CSV with --csv"},
    "uploads": {"help": "Parquet rows of upload_id, received_at and csv_data"},
    "staged": {"help": "Parquet rows with the columns of the fact table"},
    "requests": {"help": "Parquet rows of planned order lines"},
    "filters": {"help": "Parquet rows of filter_id, years, categories and regions"},
    "choices": {"help": "the output of 'refresh-dashboard'"},
    "feed": {"help": "the folder in which Parquet files arrive"},
    "warehouse": {"help": "the warehouse folder"},
    "models": {"help": "the model folder"},
    "output": {"help": "the folder in which results are published"},
    "database": {"help": "the database of Spark's catalog that holds the SQL views"},
    "save": {"help": "publish the results in this folder instead of printing them"},
    "table": {"help": "preview this table instead"},
    "rows": {"type": int, "help": "how many rows to preview"},
    "strict": {"action": "store_true", "help": "refuse the whole input on any finding"},
    "csv": {"action": "store_true", "help": "the lines are headered CSV"},
    "years": {"type": int, "nargs": "+", "help": "only these years"},
    "categories": {"nargs": "+", "help": "only these categories"},
    "regions": {"nargs": "+", "help": "only these regions"},
    "model": {"choices": list(CLASSIFIERS), "help": "the model to use"},
    "interval": {"help": "keep running and look for files this often, e.g. '1 minute'"},
}


def main(argv: Sequence[str] | None = None) -> int:
    return run(build_parser("starmart", __doc__, commands.COMMANDS, ARGUMENTS), argv)


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Run the selected command in a new Spark session and return the exit status."""
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    command = arguments.pop("command")
    settings = dict(setting.partition("=")[::2] for setting in arguments.pop("conf"))
    try:
        command(build_session(settings), **arguments)
    except (StarmartError, PySparkException) as error:
        log.error("%s", error)
        return EXIT_REJECTED if isinstance(error, LoadRefused) else EXIT_FAILURE
    return 0


def build_parser(
    program: str,
    description: str,
    functions: Sequence[Callable],
    arg_specs: Mapping[str, dict],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function.

    Each function takes a Spark session followed by parameters described in ``arg_specs``.
    """
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in functions:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        _add_arguments(subparser, command, arg_specs)
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable, arg_specs: Mapping[str, dict]
) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **arg_specs[parameter.name])
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag, default=parameter.default, **arg_specs[parameter.name]
            )
