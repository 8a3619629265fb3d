"""The command line: list the jobs, run one, or compute the legacy index from files."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gridstats.functions.geometry import SEARCH_RADIUS
from gridstats.operators.legacy_index import MAX_KM, NEIGHBOUR_RULES
from gridstats.plans.catalogue import Job, all_jobs
from gridstats.plans.common import AREA_GRID
from gridstats.plans.legacy.jobs import run_legacy_job
from gridstats.session import build_session
from gridstats.sources.database import Database
from gridstats.sources.service import ServiceSources
from gridstats.sources.tables import CATEGORY_TABLES, ParquetTables

OPTION_TYPES = {"int": int, "float": float, "str": str, "str | None": str}
NO_DIR_SENTINEL = "-"


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
        and parameter.annotation in OPTION_TYPES
    }


def _parse_options(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    supported, options = _get_job_options(job), {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in supported:
            raise SystemExit(
                f"{job.__name__} has no option {name!r}; it has {list(supported)}"
            )
        try:
            options[name] = OPTION_TYPES[supported[name].annotation](value)
        except ValueError:
            raise SystemExit(
                f"{name} must be {supported[name].annotation}, got {value!r}"
            ) from None
    return options


def _list_jobs(_arguments: argparse.Namespace) -> None:
    for name, job in sorted(all_jobs().items()):
        options = (
            f"{key}={option.default}" for key, option in _get_job_options(job).items()
        )
        print(name, *options)
        print("   ", inspect.getdoc(job).splitlines()[0])


def _build_sources(
    spark: SparkSession, arguments: argparse.Namespace
) -> ServiceSources:
    return ServiceSources(
        spark,
        arguments.database
        and Database(spark, **json.loads(arguments.database.read_text())),
        arguments.address_file,
        {AREA_GRID: arguments.grid_file} if arguments.grid_file else {},
        others=(
            None
            if arguments.data_dir == NO_DIR_SENTINEL
            else ParquetTables(spark, arguments.data_dir)
        ),
    )


def _run_job(arguments: argparse.Namespace) -> None:
    job = all_jobs().get(arguments.job)
    if job is None:
        raise SystemExit(f"there is no job {arguments.job!r}; see `gridstats list`")
    options = _parse_options(job, arguments.options)
    spark = build_session(arguments.master)
    _output_result(job(spark, _build_sources(spark, arguments), **options), arguments)


def _run_legacy(arguments: argparse.Namespace) -> None:
    result_df = run_legacy_job(
        _build_sources(build_session(arguments.master), arguments),
        category=arguments.category,
        rule=arguments.rule,
        radius=arguments.radius,
        max_km=arguments.max_km,
        show_rows=arguments.show_stages,
    )
    _output_result(result_df, arguments)


def _output_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    common.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="rows to print without --save"
    )
    common.add_argument(
        "--database",
        type=Path,
        metavar="FILE",
        help="take cards from the database in a JSON file with url, options and table_names",
    )

    parser = argparse.ArgumentParser(prog="gridstats", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list jobs and their options").set_defaults(
        action=_list_jobs
    )

    run = commands.add_parser("run", parents=[common], help="run a job")
    run.add_argument("job")
    run.add_argument(
        "data_dir", help=f"a folder of Parquet tables, or {NO_DIR_SENTINEL} for none"
    )
    run.add_argument("options", nargs="*", metavar="option=value")
    run.add_argument(
        "--address-file", metavar="PATH", help="take the geocodes from this file"
    )
    run.add_argument(
        "--grid-file", metavar="PATH", help=f"take {AREA_GRID} from this file"
    )
    run.set_defaults(action=_run_job)

    legacy = commands.add_parser(
        "legacy", parents=[common], help="compute the legacy index"
    )
    legacy.add_argument("address_file")
    legacy.add_argument("grid_file")
    legacy.add_argument(
        "--tables",
        dest="data_dir",
        default=NO_DIR_SENTINEL,
        help="take cards from Parquet tables",
    )
    legacy.add_argument("--rule", choices=NEIGHBOUR_RULES, default="gap")
    legacy.add_argument("--category", choices=CATEGORY_TABLES, default="accident")
    legacy.add_argument(
        "--radius", type=float, default=SEARCH_RADIUS, help="in degrees"
    )
    legacy.add_argument("--max-km", type=float, default=MAX_KM)
    legacy.add_argument("--show-stages", type=int, default=0, metavar="ROWS")
    legacy.set_defaults(action=_run_legacy)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gridstats").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.action(arguments)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"gridstats: {error}") from error


if __name__ == "__main__":
    main()
