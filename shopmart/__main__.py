"""Run one job from the command line.

    python -m shopmart JOB DATA_DIR [--as-of DATE] [--target PATH] [--out PATH] [--show N]

JOB is a function of :mod:`shopmart.plans.jobs` (``python -m shopmart --list``
prints them); DATA_DIR holds the raw Parquet tables.  Recency is measured up
to ``--as-of``, today by default.  A job that keeps a stored table goes on from
the one at ``--target``.  With ``--out`` the
result is written as Parquet, replacing what is there; otherwise the first
rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from shopmart.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shopmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(), help="date that stands in for today")
    parser.add_argument("--target", help="stored table that the job goes on from or replaces")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in found or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    options = {"target": args.target} if args.target else {}
    if options and "target" not in inspect.signature(found[args.job]).parameters:
        parser.error(f"{args.job} keeps no stored table, so it takes no --target")
    from shopmart.session import build_session

    spark = build_session(app_name=f"shopmart-{args.job}")
    spark.conf.set(jobs.AS_OF_CONF, args.as_of.isoformat())
    try:
        result = found[args.job](spark, args.data_dir, **options)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    finally:
        spark.conf.unset(jobs.AS_OF_CONF)
    return 0


if __name__ == "__main__":
    sys.exit(main())
