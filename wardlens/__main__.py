"""Command line: run one job or query over a warehouse.

    spark-submit --py-files wardlens.zip wardlens/__main__.py los_calendar_job \\
        --warehouse hdfs:///wh --output hdfs:///enriched/los --table enriched.los
    python -m wardlens measure_scorecard --warehouse /data/wh --output /data/out/scorecard
    python -m wardlens measure_scorecard --database wh_bucketed --output /data/out/scorecard
    python -m wardlens feed_measures_publish --warehouse /data/wh --limit 100000 \\
        --feeds /data/feeds --feed-database exchange --results /data/enriched
    python -m wardlens feed_measures_publish --feeds /data/feeds --feed-database exchange

Jobs publish their own result; any query's result is written as Parquet to
``--output``.  Without a warehouse, feed jobs load the feeds that ``--feeds`` holds.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable
from inspect import isfunction, signature

from pyspark.sql import SparkSession

from wardlens.plans import (casemix, comorbidity, extracts, feeds, incremental, jobs, measures, patients,
                            prediction, quality, release, risk, scorecard, stays, summaries)
from wardlens.sources.warehouse import Warehouse

QUERY_MODULES = (casemix, comorbidity, extracts, feeds, incremental, jobs, measures, patients, prediction,
                 quality, release, risk, scorecard, stays, summaries)

# Command-line options and the parameters they set, where a job or query has them.
PARAMETERS = {"output": "output_path", "table": "table_name", "limit": "n", "feeds": "feed_dir",
              "feed_database": "database", "results": "location"}


def find(name: str) -> Callable:
    """The job or query ``name``: a function of its module that takes a session and a warehouse first."""
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if (isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
                and list(signature(fn).parameters)[:2] == ["spark", "root"]):
            return fn
    raise SystemExit(f"unknown job or query: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardlens", description=__doc__.splitlines()[0])
    parser.add_argument("name", help="job or query function name")
    source = parser.add_mutually_exclusive_group()
    source.add_argument("--warehouse", help="folder holding <table>.parquet")
    source.add_argument("--database", help="catalog database holding the warehouse tables")
    parser.add_argument("--output", help="result path")
    parser.add_argument("--table", help="catalog table for job results")
    parser.add_argument("--limit", type=int, help="number of encounters in the cohort, by ascending key")
    parser.add_argument("--feeds", help="folder of the feeds")
    parser.add_argument("--feed-database", help="catalog database for the loaded feeds and their measures")
    parser.add_argument("--results", help="folder for published measures")
    args = parser.parse_args(argv)
    fn = find(args.name)
    takes = signature(fn).parameters
    options = {parameter: getattr(args, option) for option, parameter in PARAMETERS.items()
               if getattr(args, option) is not None}
    publishes = "output_path" in takes or "location" in takes
    output = None if "output_path" in takes else options.pop("output_path", None)
    if unknown := [option for option, parameter in PARAMETERS.items() if parameter in options and parameter not in takes]:
        parser.error(f"{args.name} takes no --{unknown[0].replace('_', '-')}")
    if not publishes and output is None:
        parser.error(f"{args.name} needs --output")
    if not args.warehouse and not args.database and not ("feed_dir" in takes and args.feeds):
        parser.error("give --warehouse or --database, or to a feed job the --feeds to load")
    spark = SparkSession.builder.appName(f"wardlens {args.name}").getOrCreate()
    root = Warehouse(spark, database=args.database) if args.database else args.warehouse
    result = fn(spark, root, **options)
    if output is not None:
        result.write.mode("overwrite").parquet(output)


if __name__ == "__main__":
    main(sys.argv[1:])
