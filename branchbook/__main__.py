"""Run named weekly reports from the command line.

    python -m branchbook --source /data/erp --reports "quotes_orders, stock_offer" \
        --as-of "2025-01-08 12:00:00" --output /shared/reports

Names are separated by a comma and one space and match exactly; unknown
names are reported and skipped.  Every report of the call uses the same
run time.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from branchbook.config import WEEKLY
from branchbook.plans.runs import report_dispatch
from branchbook.session import LARGE_RUN_SETTINGS, OUTPUT_DIR_SETTING, output_root
from branchbook.sources.loader import JdbcSource, open_source


def source_of(spark: SparkSession, args: argparse.Namespace):
    if args.source:
        return open_source(spark, args.source)
    options, relations = (dict(x.split("=", 1) for x in part) for part in (args.jdbc_option, args.jdbc_relation))
    return JdbcSource(spark, args.jdbc_url, options, relations)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="branchbook", description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="folder holding <table>.parquet extracts")
    source.add_argument("--jdbc-url", help="database to read the extracts from")
    parser.add_argument("--jdbc-option", action="append", default=[], metavar="NAME=VALUE",
                        help="option of the database connection, such as user=... or driver=...")
    parser.add_argument("--jdbc-relation", action="append", default=[], metavar="TABLE=RELATION",
                        help="database relation that holds an extract, if it has another name")
    parser.add_argument("--reports", required=True, help="report names separated by ', '")
    parser.add_argument("--as-of", default=WEEKLY.as_of.strftime("%Y-%m-%d %H:%M:%S"),
                        help="run time, yyyy-MM-dd HH:mm:ss")
    parser.add_argument("--output", help="shared folder for the published tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("branchbook").config(map=LARGE_RUN_SETTINGS).getOrCreate()
    if args.output:
        spark.conf.set(OUTPUT_DIR_SETTING, args.output)
    settings = WEEKLY.with_as_of(dt.datetime.strptime(args.as_of, "%Y-%m-%d %H:%M:%S"))
    result = report_dispatch(
        spark, source_of(spark, args), output_root(spark, "reports"), args.reports, settings
    )
    result.show(truncate=False)


if __name__ == "__main__":
    main()
