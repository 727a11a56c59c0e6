"""Apply one training-data operator to a corpus folder and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelmart.named_queries import discover_queries
from reelmart.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query specified on the command line."""
    queries = discover_queries(["llm"])
    parser = argparse.ArgumentParser(prog="python -m reelmart.llm", description=__doc__)
    parser.add_argument("query", choices=queries)
    parser.add_argument("corpus", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    queries[args.query](spark or build_session(), args.corpus).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
