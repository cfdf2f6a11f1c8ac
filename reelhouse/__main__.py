"""Run one job from the command line.

    python -m reelhouse JOB DATA_DIR [--out PATH]

Without ``--out`` the first rows are shown; with it the result is written
as parquet to a new folder at PATH (an existing folder is never replaced).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from reelhouse.plans import jobs


def available_jobs() -> dict:
    """Every public job of ``reelhouse.plans.jobs`` taking ``(spark, data_dir)``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m reelhouse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"reelhouse-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = known[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
