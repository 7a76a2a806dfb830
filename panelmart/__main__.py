"""Run one query from the command line.

    spark-submit -m panelmart QUERY ROOT [--out PATH] [--show N]
    python -m panelmart QUERY ROOT [--out PATH] [--show N]

QUERY is a function name in ``panelmart.jobs`` (for example ``health_mart``),
ROOT the folder holding the raw tables. With ``--out`` the result is written
as Parquet (replacing an earlier copy); otherwise the first rows are shown.
The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, shared checkpoint folder) apply unchanged.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from panelmart import jobs


def available() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and name != "build_models"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="panelmart", description="Run a panelmart query.")
    parser.add_argument("query", choices=available())
    parser.add_argument("root", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"panelmart-{args.query}").getOrCreate()
    df = getattr(jobs, args.query)(spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
