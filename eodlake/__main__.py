"""Run one job from the command line and store its result as Parquet.

    spark-submit --py-files eodlake.zip eodlake/__main__.py JOB TABLES OUT
    python -m eodlake clean_symbol_sharpe /data/market /data/reports/sharpe

``JOB`` is a job name of ``eodlake.plans`` (for example ``capm`` or
``portfolio_backtests``), ``TABLES`` the folder of table datasets and ``OUT``
a new folder for the result.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from eodlake.plans import analysis_path, analytics, data_quality, database_path, portfolio_path, quote_loading

MODULES = (database_path, analysis_path, analytics, portfolio_path, quote_loading, data_quality)


def find_job(name: str):
    """The job function ``name``: a public function taking ``(spark, base, ...)``."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    p = argparse.ArgumentParser(prog="eodlake", description="Run one eodlake job and store its result.")
    p.add_argument("job")
    p.add_argument("tables", help="folder holding one Parquet dataset per table")
    p.add_argument("out", help="new folder for the result (Parquet)")
    args = p.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"eodlake-{args.job}").getOrCreate()
    find_job(args.job)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return args.out


if __name__ == "__main__":
    main(sys.argv[1:])
