"""Command-line interface with one subcommand per job and options derived from its signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Sequence
from types import NoneType
from typing import get_args, get_origin, get_type_hints

from listinglab.jobs import JOBS, STAGES, Job
from listinglab.models.spec import Settings
from listinglab.reporting import LOGGER
from listinglab.session import build_session
from listinglab.sources.readers import Source, with_table_overrides
from listinglab.sources.schemas import TABLE_SCHEMAS

USAGE = "listinglab JOB [--source FOLDER] [--table NAME=PATH ...] [options]"

OPTION_HELP = {
    "bins": "the number of equally filled price bins",
    "bounds": "the upper bounds of the buckets, in seconds",
    "candidates": "the settings to try, each as max_depth,min_leaf_rows[,subsample_pct]",
    "coverage": "the share of all contributions that the kept features must make up",
    "csv_load": "a catalogue file to apply instead of the table catalog_loads",
    "drop_copies": "remember the ids seen, and drop a row that is delivered again",
    "end": "the last event time to serve",
    "every": "keep running and start a batch this often, such as '30 seconds'",
    "features": "the features to fetch",
    "files_per_batch": "the most files that one batch takes",
    "folds": "the number of folds",
    "from_history": "take labels from entity_rows and features from feature_updates",
    "k": "the rows' worth of the type's mean that every district gets",
    "learning_rate": "the share of each tree's correction that is applied",
    "limit": "how many to list",
    "listings_table": "a table written by clean_listings, to use instead of listing_features",
    "lower": "the quantile below which a price is implausible",
    "max_depth": "the depth of each tree",
    "min_district_rows": "the listings that a district needs to be ranked",
    "min_leaf_rows": "the train rows that each leaf needs",
    "min_surface": "the smallest plausible surface, in square metres",
    "min_train_rows": "the earlier listings that a month needs to be scored",
    "model_dir": "an output folder whose models to use instead of served_models",
    "month": "the month to hold out, as yyyy-MM",
    "n_trees": "the number of trees",
    "one_hot": "split on single categories instead of sets of them",
    "output_dir": "the folder for the job's tables; without one they go to scratch space",
    "pen_per_usd": "the exchange rate, in soles per dollar",
    "region": "the region to work on",
    "seconds": "the time between two readings",
    "seed": "the seed of random draws",
    "seeds": "the seeds to split under",
    "start": "the first event time to serve",
    "state_partitions": "the partitions of the stream's state, fixed by its first run",
    "store_dir": "an output folder whose feature stores to read",
    "strengths": "the values of k to compare",
    "strict": "fail if the check does, after reporting why",
    "subsample_pct": "the percentage of train rows that each tree sees",
    "test_share": "the share of rows to hold out",
    "threshold": "the distance from which a feature has drifted",
    "tolerance": "the absolute and relative difference allowed, on the log scale",
    "train": "train two versions first, and do not just read the registry",
    "ttl_days": "the age at which features expire; 0 means never",
    "upper": "the quantile above which a price is implausible",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, logging run reports to stderr and saving the result or printing it to stdout."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(stream=sys.stderr, format="%(asctime)s %(message)s")
    LOGGER.setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    result_df = JOBS[args.job](spark, resolve_source(args), **build_job_options(args))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=40)


def resolve_source(args: argparse.Namespace) -> Source:
    table_paths = dict(args.table)
    return (
        with_table_overrides(args.source, **table_paths) if args.source else table_paths
    )


def build_job_options(args: argparse.Namespace) -> dict[str, object]:
    """Build the job's keyword arguments, constructing dataclass parameters from their fields."""
    arg_values, options = vars(args), {}
    for name, (kind, _) in _get_job_parameters(JOBS[args.job]).items():
        if dataclasses.is_dataclass(kind):
            options[name] = kind(
                **{field: arg_values[field] for field in get_type_hints(kind)}
            )
        else:
            options[name] = arg_values[name]
    return options


def build_parser() -> argparse.ArgumentParser:
    parser_kwargs = {
        "formatter_class": argparse.RawDescriptionHelpFormatter,
        "allow_abbrev": False,
    }
    parser = argparse.ArgumentParser(
        "listinglab", USAGE, epilog=_format_job_list(), **parser_kwargs
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, prog="listinglab"
    )
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job), **parser_kwargs
        )
        _add_common_options(subparser)
        job_group = subparser.add_argument_group("options of this job")
        for option, (kind, default) in _get_job_parameters(job).items():
            if dataclasses.is_dataclass(kind):
                for field, field_type in get_type_hints(kind).items():
                    _add_option(job_group, field, field_type, getattr(default, field))
            else:
                _add_option(job_group, option, kind, default)
    return parser


def _format_job_list() -> str:
    lines = []
    for stage, jobs in STAGES.items():
        lines += ["", f"{stage}:"]
        lines += [
            f"  {job.__name__}\n      {inspect.getdoc(job).splitlines()[0]}"
            for job in jobs
        ]
    return "\n".join(lines)


def _get_job_parameters(job: Job) -> dict[str, tuple[type, object]]:
    """Return the type and default of each job parameter after the session and the source."""
    type_hints = get_type_hints(job)
    params = list(inspect.signature(job).parameters.values())
    return {param.name: (type_hints[param.name], param.default) for param in params[2:]}


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    repeatable = {"action": "append", "default": []}
    add(
        "--source",
        metavar="FOLDER",
        help="a folder that holds input tables as NAME.parquet",
    )
    add(
        "--table",
        type=_table,
        metavar="NAME=PATH",
        help="where one input table is",
        **repeatable,
    )
    add("--save", metavar="PATH", help="write the result to this new Parquet folder")
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="or else print this many of its rows",
    )
    add("--master", help="the Spark master, unless spark-submit sets it")
    add("--conf", type=_pair, metavar="KEY=VALUE", help="a Spark setting", **repeatable)


def _add_option(group, name: str, kind: type, default: object) -> None:
    item_type = next(
        (type_arg for type_arg in get_args(kind) if type_arg is not NoneType), kind
    )
    if kind is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        nargs = "+" if get_origin(kind) is Sequence else None
        kwargs = {
            "type": _settings if item_type is Settings else item_type,
            "nargs": nargs,
        }
    help_suffix = (
        "" if default is None or item_type is Settings else " (default: %(default)s)"
    )
    flag = "--" + name.replace("_", "-")
    group.add_argument(
        flag, default=default, help=OPTION_HELP.get(name, "") + help_suffix, **kwargs
    )


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} lacks an '='")
    return key, value


def _table(text: str) -> tuple[str, str]:
    name, path = _pair(text)
    if name not in TABLE_SCHEMAS:
        raise argparse.ArgumentTypeError(
            f"{name!r} is none of the tables {', '.join(TABLE_SCHEMAS)}"
        )
    return name, path


def _settings(text: str) -> Settings:
    return Settings(*map(int, text.split(",")))
