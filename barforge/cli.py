"""Run one job from the command line.

    python -m barforge JOB PATH... [name=value ...]
    spark-submit --py-files barforge.zip barforge/cli.py JOB PATH... [name=value ...]

A report job takes a folder of tables and the path for its result, written as Parquet:

    python -m barforge curate_prices /data/store /data/out/curated inserted_at=2026-10-01T00:00:00+00:00

A load job takes the paths that it reads and changes, in the order of its parameters:

    spark-submit --py-files barforge.zip barforge/cli.py incremental_load /data/raw /data/target
    spark-submit --py-files barforge.zip barforge/cli.py daily_answers_load /data/answers/2026-09-30 /data/raw /data/target
    spark-submit --py-files barforge.zip barforge/cli.py withdraw_bad_loads /data/raw /data/target /data/quarantine start=2026-09-01 end=2026-09-03
    spark-submit --py-files barforge.zip barforge/cli.py scheduled_run /data/store /data/raw /data/target probe_symbol=SPY

Parameters are converted to the type of the job's default for them (date, datetime,
int, float or text). A job that fails ends the process with an error status.
"""

from __future__ import annotations

import argparse
import inspect
import itertools
from datetime import date, datetime

from pyspark.sql import SparkSession

from barforge.plans import analytics, answers, curation, extraction, loads, reports, scheduled, share_basis, withdrawal

MODULES = [curation, analytics, extraction, reports, share_basis, loads, answers, scheduled, withdrawal]


def paths_of(fn) -> list[str]:
    """The job's leading parameters without a default, after the session: the tables it works on."""
    rest = list(inspect.signature(fn).parameters.values())[1:]
    return [p.name for p in itertools.takewhile(lambda p: p.default is p.empty, rest)]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            paths = paths_of(fn)
            if paths and all(p == "root" or p.endswith("_path") for p in paths):
                return fn
    raise SystemExit(f"unknown job {name!r}")


def convert(fn, assignments: list[str]) -> dict:
    sig = inspect.signature(fn)
    out = {}
    for item in assignments:
        key, _, text = item.partition("=")
        if key not in sig.parameters:
            raise SystemExit(f"job has no parameter {key!r}")
        default = sig.parameters[key].default
        if isinstance(default, datetime) or "datetime" in str(sig.parameters[key].annotation):
            out[key] = datetime.fromisoformat(text)
        elif isinstance(default, date) or key == "as_of":
            out[key] = date.fromisoformat(text)
        elif isinstance(default, bool):
            out[key] = text.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[key] = int(text)
        elif isinstance(default, float):
            out[key] = float(text)
        else:
            out[key] = text
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="barforge", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("arguments", nargs="+", metavar="path", help="the job's paths, then name=value parameters")
    parser.add_argument("--mode", default="errorifexists", help="Parquet write mode of a report's result")
    args = parser.parse_args(argv)
    fn = find_job(args.job)
    paths = paths_of(fn)
    reports_only = paths == ["root"]
    needed = len(paths) + reports_only
    if len(args.arguments) < needed:
        parser.error(f"{args.job} takes {', '.join([*paths, 'output'][:needed])}")
    params = convert(fn, args.arguments[needed:])
    spark = SparkSession.builder.appName(f"barforge-{args.job}").getOrCreate()
    result = fn(spark, *args.arguments[: len(paths)], **params)
    if reports_only:
        result.write.mode(args.mode).parquet(args.arguments[len(paths)])


if __name__ == "__main__":
    main()
