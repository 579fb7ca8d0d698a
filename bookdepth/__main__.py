"""Run one job from the command line and write its result as Parquet.

    spark-submit -m bookdepth JOB TABLES_ROOT OUTPUT [--master URL]
    python -m bookdepth windowed_imbalance /data/capture /data/out/imbalance

``JOB`` is the name of a function in ``bookdepth.jobs`` or of a streaming or
end-to-end job in ``bookdepth.plans`` / ``bookdepth.streaming``; ``--list``
prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from bookdepth import jobs
from bookdepth.plans import feed, log, metric
from bookdepth.session import build_session
from bookdepth.streaming import lookups, quarantine

_MODULES = (jobs, metric, feed, log, lookups, quarantine)


def available() -> dict:
    """Job name -> function of (spark, tables_root) returning a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            returns_frame = str(signature.return_annotation).endswith("DataFrame")
            if (not name.startswith("_") and fn.__module__ == module.__name__ and params[:2] == ["spark", "root"]
                    and returns_frame):
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bookdepth", description="Run a bookdepth job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables or not args.output:
        parser.error("need a known job, a tables folder and an output folder (see --list)")
    spark = build_session(args.master, app_name=f"bookdepth-{args.job}")
    registry[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
