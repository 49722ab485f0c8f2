"""Command line: run one job, publish the star schema, or list the jobs.

Examples::

    python -m budgetmart list
    python -m budgetmart run variance_by_project_month --tables /data/tables --out /data/reports/variance
    python -m budgetmart publish --tables /data/tables --out /data/published
    python -m budgetmart publish-landing --landing /data/landing --registry /data/tables --out /data/published

Under ``spark-submit`` the master and resources come from the submit command;
``--master`` is only for local runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from budgetmart.plans import jobs, publish
from budgetmart.plans.sinks import write_csv, write_parquet
from budgetmart.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="budgetmart", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints and staged data, when the session has none")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a tables folder")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here (replaced); otherwise print the first rows")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    pub = sub.add_parser("publish", help="gold, five dimensions and the fact as headed CSV")
    pub.add_argument("--tables", required=True)
    pub.add_argument("--out", required=True)
    land = sub.add_parser("publish-landing", help="the same, straight from landing folders")
    land.add_argument("--landing", required=True, help="folder with budget/ and expenses/")
    land.add_argument("--registry", required=True, help="folder with projects, project_aliases, rate_responses")
    land.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (inspect.getdoc(getattr(jobs, name)) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.tables)
        if args.out:
            (write_csv if args.format == "csv" else write_parquet)(df, args.out)
        else:
            df.show(20, truncate=False)
    elif args.command == "publish":
        publish.publish_star_schema(spark, args.tables, args.out)
    else:
        publish.publish_from_landing(spark, args.landing, args.registry, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
