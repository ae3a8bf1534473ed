"""Command line: run a job over a table folder, or count words in text files.

    python -m countwise run JOB --data DIR --output DIR
    python -m countwise word-frequency --output DIR [--input GLOB] [--threshold N]
    python -m countwise list
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

# Text files the word-frequency command reads when no input is given.
DEFAULT_TEXT_INPUT = "*.txt"


def _job_functions() -> dict:
    from countwise.plans import jobs, steps

    found = {}
    for module in (jobs, steps):
        for name, fn in vars(module).items():
            if (
                inspect.isfunction(fn)
                and fn.__module__ == module.__name__
                and not name.startswith("_")
                and not name.endswith("_of")  # table readers, not jobs
                and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
                and all(
                    p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]
                )
            ):
                found[name] = fn
    return found


def _session():
    from pyspark.sql import SparkSession

    return SparkSession.builder.appName("countwise").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="countwise", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a job over a folder of tables and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the input tables")
    run.add_argument("--output", required=True, help="folder to write the result to")
    run.add_argument("--as-of", dest="as_of", help="report date of case-report jobs, YYYY-MM-DD (default today)")
    run.add_argument("--country", help="two-letter country of case-report jobs")
    run.add_argument("--days", type=int, help="trailing days of case-report jobs")
    run.add_argument("--run-name", dest="run_name", help="name under which a stream job resumes on its next run")
    words = sub.add_parser("word-frequency", help="frequent words of text files, written as 'word: n' lines")
    words.add_argument("--input", default=DEFAULT_TEXT_INPUT, help=f"path or glob of text files (default {DEFAULT_TEXT_INPUT})")
    words.add_argument("--output", required=True, help="folder for the counts and lines")
    words.add_argument("--threshold", type=int, default=100)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_job_functions().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = _session()
    if args.command == "run":
        jobs = _job_functions()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        job = jobs[args.job]
        given = {k: v for k in ("as_of", "country", "days", "run_name") if (v := getattr(args, k)) is not None}
        if unknown := given.keys() - inspect.signature(job).parameters.keys():
            parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
        job(spark, args.data, **given).write.mode("errorifexists").parquet(args.output)
        return 0
    from countwise.plans.jobs import word_frequency_of_files

    metrics = word_frequency_of_files(spark, args.output, args.input, args.threshold)
    print(json.dumps(metrics, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
