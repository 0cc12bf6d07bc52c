"""Run one job from the command line.

    python -m salesmart <job> <bronze_dir> [--output PATH] [--show N] [--master URL]

Without ``--output`` the first rows are printed; with it the result is written
as Parquet to PATH (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from salesmart import jobs
from salesmart.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "read_store_key_map"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m salesmart", description="Run a salesmart job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("bronze_dir")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.bronze_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
