"""Command-line interface: ``marketloom JOB DATA_DIR [options]``. A job's keyword parameters become its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import Union, get_args, get_origin

from pyspark.sql import DataFrame

from marketloom.cluster import build_session
from marketloom.errors import (
    MalformedInputError,
    MissingInputError,
    NoMatchingHeadlinesError,
)
from marketloom.kernels.fitting import Recipe
from marketloom.operators.pretrained import PretrainedScorer
from marketloom.operators.scoring import Scorer
from marketloom.plans import (
    accuracy,
    backfills,
    backtests,
    datasets,
    end_to_end,
    files,
    news,
    nightly,
    prices,
    runs,
    serving,
    training,
)
from marketloom.sources.tables import FORMAT_OPTIONS, write_table
from marketloom.streaming import forecasts as forecast_streams
from marketloom.streaming import news as news_streams
from marketloom.streaming import prices as price_streams

BATCH_MODULES = (
    prices,
    files,
    news,
    datasets,
    training,
    backtests,
    serving,
    accuracy,
    runs,
    backfills,
)
CHAIN_MODULES = (nightly, end_to_end)
STREAM_MODULES = (price_streams, news_streams, forecast_streams)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in (*CHAIN_MODULES, *BATCH_MODULES, *STREAM_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="marketloom", description="Market data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0].replace("%", "%%")
        )
        subparser.description = description
        subparser.add_argument("data_dir", help="the folder of input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"), **_argument_options(parameter)
            )
        common = subparser.add_argument_group("options of every job")
        common.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new folder instead of showing it",
        )
        common.add_argument(
            "--format",
            choices=list(FORMAT_OPTIONS),
            default="parquet",
            help="the format for --save",
        )
        common.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        common.add_argument(
            "--conf", metavar="KEY=VALUE", type=_setting, action="append", default=[]
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save or show its result."""
    options = vars(build_parser().parse_args(argv))
    name, save_path, file_format, master, settings = map(
        options.pop, ("job", "save", "format", "master", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketloom").setLevel(logging.INFO)
    try:
        result_df = jobs()[name](build_session(master, dict(settings)), **options)
    except (MalformedInputError, MissingInputError, NoMatchingHeadlinesError) as error:
        raise SystemExit(f"{name}: {error}") from None
    if save_path:
        write_table(result_df, save_path, file_format, mode="error")
    else:
        result_df.show()


def _argument_options(parameter: inspect.Parameter) -> dict[str, object]:
    param_type = parameter.annotation
    default = parameter.default
    if get_origin(param_type) in (Union, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        return {"action": "store_true"}
    options = {"required": True} if default is parameter.empty else {"default": default}
    if options.get("default") is not None:
        options["help"] = "default: %(default)s"
    if get_origin(param_type) is Sequence:
        param_type, options["nargs"] = get_args(param_type)[0], "*"
    converters = {
        date: date.fromisoformat,
        datetime: _instant,
        Recipe: lambda text: _apply_recipe_overrides(default, text),
        Scorer: PretrainedScorer,
    }
    return options | {"type": converters.get(param_type, param_type)}


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _apply_recipe_overrides(recipe: Recipe, text: str) -> Recipe:
    """Return a copy of the recipe with overrides such as ``max_epochs=10,dropout=0.1`` applied."""
    overrides = dict(map(_setting, text.split(",")))
    if not overrides.keys() <= set(recipe._fields):
        raise argparse.ArgumentTypeError(
            f"a recipe has only {', '.join(recipe._fields)}"
        )
    return recipe._replace(
        **{
            name: type(getattr(recipe, name))(value)
            for name, value in overrides.items()
        }
    )
