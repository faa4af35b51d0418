"""Run one job from the command line and store its result as Parquet.

    python -m scholarframe publications_by_year /data/corpus /data/out/publications_by_year
    python -m scholarframe --list

Jobs are the ``(spark, tables_dir)`` functions of the metadata, keyword, coverage and report
modules. The session comes from ``spark-submit`` or the local defaults; ``--master`` and
``--checkpoint-dir`` apply only where the session does not already set them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from scholarframe.plans import coverage_jobs, keyword_jobs, linking_jobs, metadata_jobs, reports

MODULES = (metadata_jobs, keyword_jobs, coverage_jobs, linking_jobs, reports)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m scholarframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("out", nargs="?", help="output folder for the result (replaced)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder, used only if the session sets none")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.tables_dir or not args.out:
        parser.error("give a known job, the tables folder and an output folder")

    from scholarframe.session import build_session

    spark = build_session(f"scholarframe-{args.job}", master=args.master, checkpoint_dir=args.checkpoint_dir)
    jobs[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
