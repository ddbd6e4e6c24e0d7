"""Command-line interface for running pipeline stages and predefined queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import end_to_end, preparation, reporting, rolling, runs, training
from shelfcast.operators.extract import EXTRACT_ITEMS
from shelfcast.plans import (
    browsing,
    featuring,
    modelling,
    preparing,
    profiling,
    reconciling,
    scoring,
    steps,
    updating,
)
from shelfcast.schema import DEFAULT_STATE, HORIZON
from shelfcast.session import build_session
from shelfcast.sources.parquet import write_table
from shelfcast.sources.scratch import Checkpoints

QUERY_MODULES = (
    preparing,
    featuring,
    modelling,
    reconciling,
    scoring,
    browsing,
    profiling,
    updating,
    steps,
)

# An omitted option falls back to the default of the job parameter with the same name.
OPTIONS = {
    "--state": {
        "type": lambda text: None if text == "all" else text,
        "help": f"a state id, or 'all' (default: {DEFAULT_STATE})",
    },
    "--multiline": {
        "action": "store_true",
        "help": "admit line breaks in quoted CSV fields",
    },
    "--restart": {
        "dest": "resume",
        "action": "store_false",
        "help": "redo finished stages too",
    },
    "--horizon": {
        "type": int,
        "help": f"days to hold out or forecast (default: {HORIZON})",
    },
    "--n-trees": {"type": int, "help": "trees per model"},
    "--learning-rate": {
        "type": float,
        "help": "the share of each tree's correction to apply",
    },
    "--missing-baseline": {
        "choices": ["zero", "drop"],
        "help": "what becomes of upper-level days without a baseline (default: zero)",
    },
    "--n-items": {"type": int, "help": f"items to keep (default: {EXTRACT_ITEMS})"},
    "--output": {"help": "store the result here as Parquet"},
}
READ_OPTIONS = ("--state", "--multiline")
BOOSTING_OPTIONS = ("--horizon", "--n-trees", "--learning-rate")


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries in :mod:`shelfcast.plans`, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, folder: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query over a folder of tables."""
    result = named_queries()[name](spark, folder)
    return write_table(result, output) if output else result


COMMANDS = {
    "run-all": (end_to_end.run_all, (*READ_OPTIONS, "--restart", *BOOSTING_OPTIONS)),
    "master": (preparation.store_master, READ_OPTIONS),
    "features": (preparation.store_features, ()),
    "point-backtest": (training.point_backtest, BOOSTING_OPTIONS),
    "quantile-backtest": (training.quantile_backtest, BOOSTING_OPTIONS),
    "per-store-backtest": (training.per_store_backtest, BOOSTING_OPTIONS),
    "score": (training.score_saved_models, ("--horizon",)),
    "forecast": (training.forecast_from_files, ("--multiline", *BOOSTING_OPTIONS)),
    "roll-forward": (rolling.roll_forward_files, ("--horizon",)),
    "reconcile": (reporting.store_reconciled, ("--missing-baseline",)),
    "extract": (reporting.store_extract, ("--n-items",)),
    "scorecard": (reporting.score_stored, ()),
    "lookup": (reporting.look_up, ()),
    "entities": (runs.entities, ()),
    "entity-scores": (runs.entity_scores, ()),
    "entity-chart": (runs.entity_chart, ()),
    "preview": (runs.preview, ()),
    "curve": (runs.validation_curve, ()),
    "export": (reporting.export_wide, ()),
    "query": (run_query, ("--output",)),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job.

    A job's required parameters after the Spark session become positional arguments.
    """
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=20, help="result rows to print (default: 20)"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in COMMANDS.items():
        doc = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        command.set_defaults(job=job)
        signature = inspect.getfullargspec(job)
        for arg_name in signature.args[
            1 : len(signature.args) - len(signature.defaults or ())
        ]:
            choices = sorted(named_queries()) if arg_name == "name" else None
            help_text = choices and f"one of: {', '.join(choices)}"
            command.add_argument(
                arg_name, metavar=arg_name, choices=choices, help=help_text
            )
        for option in options:
            command.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    n_rows = arguments.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    with Checkpoints():
        job(build_session(), **arguments).show(n_rows, truncate=False)
