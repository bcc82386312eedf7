"""Run one job from the command line.

    python -m feira <job> <source_dir> [--out <folder>] [--show N] [--large-input]

``source_dir`` holds the raw tables as ``<name>.parquet``.  With ``--out`` the
result is written there as Parquet; otherwise the first rows are printed.
``--large-input`` applies the settings for multi-terabyte inputs
(:data:`feira.session.LARGE_INPUT_CONF`).
"""

from __future__ import annotations

import argparse
import inspect

from feira.plans import jobs
from feira.session import build_session


def main(argv: list[str] | None = None) -> None:
    names = sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )
    parser = argparse.ArgumentParser(prog="feira", description="Run a marketplace analytics job.")
    parser.add_argument("job", choices=names)
    parser.add_argument("source_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--large-input", action="store_true", help="settings for multi-terabyte inputs")
    args = parser.parse_args(argv)
    spark = build_session(f"feira-{args.job}", large_input=args.large_input)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
