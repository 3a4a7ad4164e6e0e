"""Run one job from the command line and write its result as Parquet.

    python -m inkwell rpt_daily_content_performance /data/publisher /data/out/daily_content
    python -m inkwell --list

Jobs are the ``(spark, root)`` functions of the plan and streaming modules;
``root`` is the folder holding the raw ``<table>.parquet`` inputs.  Jobs that
store tables (builds, refreshes, upserts, streams) also need
``spark.checkpoint.dir`` to name a shared folder when run on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from inkwell.plans import (attribution, audience, build, campaigns, checks, content, dashboards,
                           engagement, ingest, propensity, readers, reports, retention, seeds, staging,
                           subscriptions)
from inkwell.session import build_session
from inkwell.streaming import jobs as streaming_jobs

MODULES = [staging, engagement, readers, content, campaigns, subscriptions, reports, dashboards,
           checks, build, ingest, seeds, audience, attribution, retention, propensity, streaming_jobs]


def available_jobs() -> dict:
    """Every public function of the job modules whose parameters are (spark, root)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and all(
                    p.default is not inspect.Parameter.empty
                    for p in list(inspect.signature(fn).parameters.values())[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m inkwell", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder of the raw tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--folder", help="where a streaming job keeps its progress, to go on from it later")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.root or not args.output:
        parser.error("give a job name from --list, the raw-table folder and an output folder")
    spark = build_session(master=args.master) if args.master else build_session()
    options = {"folder": args.folder} if args.folder else {}
    jobs[args.job](spark, args.root, **options).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
