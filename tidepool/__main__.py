"""Run one named job from the command line.

    python -m tidepool trending_tags /data/feed --out /data/out/trending_tags
    python -m tidepool --list

The job reads the tables of ``data_dir``; its result is written as Parquet to ``--out``
(replacing it) or, without ``--out``, its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidepool.plans import (
    affairs, allstars, events, export, feed_totals, heart, links, orders, people, tag_streams,
    temperature, tweets,
)

PLAN_MODULES = [
    tweets, temperature, people, allstars, links, export, heart, affairs, tag_streams, orders, events, feed_totals,
]


def jobs() -> dict[str, object]:
    """Every public job: a plan function whose first two parameters are (spark, data_dir)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidepool", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    known = jobs()
    if args.list:
        for name, fn in sorted(known.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("give a job and a data folder (or --list)")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tidepool {args.job}").getOrCreate()
    result = known[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
