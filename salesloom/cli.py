"""Command-line entry point: `python -m salesloom [--settings FILE] COMMAND`."""

import argparse
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from salesloom.commands import COMMANDS
from salesloom.session import build_session
from salesloom.settings import Settings, SettingsError

log = logging.getLogger("salesloom")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Stop the Spark session only if created here."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    try:
        settings = Settings.load(options.pop("settings"))
    except SettingsError as error:
        parser.error(str(error))
    _configure_logging(settings)

    command_name = options.pop("command")
    num_rows = options.pop("rows")
    active_session = SparkSession.getActiveSession()
    spark = active_session or build_session(settings.spark_conf)
    try:
        result_df = COMMANDS[command_name].run(spark, settings, **options)
        result_df.show(num_rows, truncate=60)
    except Exception:
        log.exception("The command %s failed", command_name)
        return 1
    finally:
        if not active_session:
            spark.stop()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="salesloom", description="Retail sales jobs on Spark."
    )
    parser.add_argument(
        "--settings", default="settings.toml", help="default: %(default)s"
    )
    parser.add_argument("--rows", type=int, default=20, help="result rows to print")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        summary = command.run.__doc__
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        for flag, kwargs in command.arguments.items():
            subparser.add_argument(flag, **kwargs)
    return parser


def _configure_logging(settings: Settings) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if settings.log_file:
        Path(settings.log_file).parent.mkdir(parents=True, exist_ok=True)
        handlers.append(
            logging.FileHandler(settings.log_file, encoding="utf-8", delay=True)
        )
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    log.setLevel(settings.log_level)
