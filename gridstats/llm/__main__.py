"""Run one corpus job from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from gridstats.llm import jobs
from gridstats.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridstats.llm", description=__doc__)
    commands = parser.add_subparsers(required=True)
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        parameters = list(inspect.signature(job).parameters)
        if name.startswith("_") or parameters[:2] != ["spark", "data_dir"]:
            continue
        command = commands.add_parser(name, help=job.__doc__)
        command.add_argument("data_dir")
        command.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet files"
        )
        for option in parameters[2:]:
            command.add_argument(f"--{option.replace('_', '-')}", metavar="PATH")
        command.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
