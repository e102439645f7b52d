"""Run one job from the command line and write its result.

    python -m tidewater <job> <data_dir> <out_path> [--format parquet|json|csv|text] [--replace]

``data_dir`` holds the feeds as ``<name>.parquet``.  The session comes from
``spark-submit`` settings when run there, or a local one otherwise.
"""

from __future__ import annotations

import argparse

from tidewater.plans import behavior, clicks, fares, grid, models, operations, pairing, payments, replays, rides, text
from tidewater.session import build_session

JOB_MODULES = (payments, clicks, behavior, text, rides, fares, pairing, grid, models, operations, replays)


def jobs() -> dict:
    """Every job function of the plan modules, by name: public callables taking (spark, data_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "data_dir"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir")
    parser.add_argument("out_path")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "text"])
    parser.add_argument("--replace", action="store_true", help="replace out_path if it exists")
    args = parser.parse_args(argv)
    spark = build_session()
    result = available[args.job](spark, args.data_dir)
    result.write.mode("overwrite" if args.replace else "errorifexists").format(args.format).save(args.out_path)


if __name__ == "__main__":
    main()
