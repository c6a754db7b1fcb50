"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from clicktally.cli.commands import COMMANDS
from clicktally.cli.options import OPTIONS
from clicktally.queries.catalog import all_queries
from clicktally.session import build_session

logger = logging.getLogger("clicktally")


def add_commands(
    parser: argparse.ArgumentParser,
    commands: Sequence[Callable[..., None]],
    options: Mapping[str, dict],
) -> Mapping[str, argparse.ArgumentParser]:
    """Add a subparser per command, with options from its signature. Parameters without a default are required."""
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}",
                **options[parameter.name],
                **kwargs,
            )
    return subparsers.choices


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="clicktally", description="Count and analyse ad clicks on Spark."
    )
    query_parser = add_commands(parser, COMMANDS, OPTIONS)["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = _describe_queries()
    return run_command(parser.parse_args(argv))


def run_command(args: argparse.Namespace) -> int:
    """Run the selected command. Return 0 on success, or 1 if it fails at startup or during execution."""
    options = vars(args)
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        command(
            build_session(f"clicktally {_to_kebab_case(command.__name__)}"), **options
        )
    except Exception:
        logger.exception("%s failed", _to_kebab_case(command.__name__))
        return 1
    return 0


def _describe_queries() -> str:
    entries = [
        f"  {name}\n      {query.purpose}"
        for name, query in sorted(all_queries().items())
    ]
    return "\n".join(["queries:", *entries])


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
