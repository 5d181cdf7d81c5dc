"""Run a whole job from the command line.

    python -m tallyframe <job> <input> <output> [--k N] [--rejects FOLDER] [--categories PATH] [--master URL]

``<input>`` is a folder of Parquet tables for table jobs and a folder of landed text files
for ``*_from_files`` jobs. Under ``spark-submit`` the submitted session is used; otherwise
a local session is started.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tallyframe.plans import jobs
from tallyframe.session import RECOMMENDED_CONF

JOBS = {
    name[len("run_"):]: fn
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if name.startswith("run_") and fn.__module__ == jobs.__name__
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tallyframe", description="Run one tallyframe job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--k", type=int, help="number of ranked rows, for ranking jobs")
    parser.add_argument("--rejects", help="folder for set-aside rows, for the validated trip job")
    parser.add_argument("--categories", help="category files, for the join job over files")
    parser.add_argument("--master", help="Spark master when no session is running, e.g. local[8]")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"tallyframe {args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()

    run = JOBS[args.job]
    params = inspect.signature(run).parameters
    extra = {}
    if args.k is not None:
        if "k" not in params:
            parser.error(f"{args.job} takes no --k")
        extra["k"] = args.k
    for name in ("rejects", "categories"):
        if name in params:
            if not getattr(args, name):
                parser.error(f"{args.job} needs --{name}")
            extra[name] = getattr(args, name)
    run(spark, args.input, args.output, **extra)


if __name__ == "__main__":
    main()
