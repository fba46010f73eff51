"""Run a named corpus query on a folder of tables and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tapsift.llm import queries
from tapsift.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query. The session needs ``spark.checkpoint.dir``, or else ``--workspace``."""
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="python -m tapsift.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("input", help="the folder that holds the Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument("--workspace", help="a shared folder for intermediate tables")
    args = parser.parse_args(argv)
    settings = {"spark.checkpoint.dir": args.workspace} if args.workspace else {}
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    queries_by_name[args.query](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
