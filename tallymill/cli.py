"""Command-line interface.

Each job is a subcommand whose options and help text are generated from its function's signature and docstring.
"""

import argparse
import dataclasses
import inspect
import logging
import re
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.jobs import (
    catalogue,
    dashboard,
    digits,
    inspection,
    movies,
    stored,
    words,
)
from tallymill.reporting import format_table, in_reading_order
from tallymill.session import build_session
from tallymill.streaming import metrics as live_metrics
from tallymill.streaming import movies as live_movies
from tallymill.streaming import visits as live_visits
from tallymill.streaming import words as live_words

JOBS = (
    words.word_count,
    inspection.profile_csv,
    catalogue.ingest_movies,
    catalogue.clean_movies,
    catalogue.load_exports,
    catalogue.merge_movies,
    catalogue.export_movies,
    movies.analyse_movies,
    movies.movie_sql,
    movies.genre_pairs,
    movies.genre_report,
    movies.strict_genre_report,
    movies.executor_scaling,
    dashboard.refresh_dashboard,
    digits.train_cnn,
    digits.train_mlp,
    digits.score_digits,
    live_words.stream_word_counts,
    live_movies.stream_movie_clean,
    live_movies.stream_genre_stats,
    live_metrics.stream_gauge_windows,
    live_metrics.stream_cpu_utilisation,
    live_metrics.stream_memory_utilisation,
    live_metrics.stream_top_pods,
    live_visits.stream_visit_counters,
    live_visits.stream_visit_numbers,
    stored.list_queries,
    stored.query,
    stored.show_table,
)

DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
# Matches an entry under "Args:" or "Attributes:" in a docstring, including continuation lines.
DOCSTRING_PARAM_PATTERN = re.compile(r"^ {4}(\w+): (.+(?:\n {8}.+)*)", re.MULTILINE)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job in its own Spark session."""
    options = vars(build_parser().parse_args(argv))
    if options["job"] is stored.list_queries:
        print(stored.list_queries())
        return
    logger = logging.getLogger("tallymill")
    logger.setLevel(logging.INFO)
    logger.addHandler(logging.StreamHandler(sys.stdout))
    with build_session(
        f"tallymill {options['command']}", {"spark.ui.showConsoleProgress": "false"}
    ) as spark:
        run(spark, options)


def run(spark: SparkSession, options: Mapping[str, Any]) -> None:
    """Run the job selected in ``options``, then print its first rows or wait for its streaming query to terminate."""
    result = options["job"](spark, **_build_arguments(options["job"], options))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        # Preserve the row order of user-supplied SQL.
        rows = (
            result if options["job"] is movies.movie_sql else in_reading_order(result)
        ).take(options["show"] + 1)
        print(format_table(rows[: options["show"]]))
        if len(rows) > options["show"]:
            print(f"(first {options['show']} rows; see --show)")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tallymill")
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "").partition("\n\nArgs:")[0]
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--show",
                type=int,
                default=200,
                help="rows to print (default: %(default)s)",
            )
    return parser


def time_span(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``30m``, ``6h`` or ``2d``."""
    if text[-1:] not in DURATION_UNITS:
        raise argparse.ArgumentTypeError(
            f"{text!r} must end in one of {', '.join(DURATION_UNITS)}"
        )
    return timedelta(**{DURATION_UNITS[text[-1]]: float(text[:-1])})


def _get_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(target).parameters.items()
        if name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add one option per parameter of ``target``, expanding dataclass parameters into one option per field."""
    help_by_name = dict(DOCSTRING_PARAM_PATTERN.findall(inspect.getdoc(target)))
    for parameter in _get_parameters(target):
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
            continue
        is_required = parameter.default is parameter.empty
        default = None if is_required else parameter.default
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=is_required,
            default=default,
            help=help_by_name[parameter.name]
            + (" (default: %(default)s)" if default else ""),
            **_argparse_kwargs(parameter.annotation),
        )


def _argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, UnionType):
        return _argparse_kwargs(get_args(annotation)[0])
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    return {
        "type": {datetime: datetime.fromisoformat, timedelta: time_span}.get(
            annotation, annotation
        )
    }


def _build_arguments(target: Callable, options: Mapping[str, Any]) -> dict[str, Any]:
    def resolve_value(parameter: inspect.Parameter) -> Any:
        cls = parameter.annotation
        return (
            cls(**_build_arguments(cls, options))
            if dataclasses.is_dataclass(cls)
            else options[parameter.name]
        )

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_parameters(target)
    }
