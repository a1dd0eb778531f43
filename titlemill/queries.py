"""Query registry and command-line entry point: ``python -m titlemill.queries NAME DATA_DIR``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from titlemill.plans.analysis import queries as analysis
from titlemill.plans.cleaning import queries as cleaning
from titlemill.plans.exports import queries as exports
from titlemill.plans.intake import queries as intake
from titlemill.plans.learning import queries as learning
from titlemill.plans.network import queries as network
from titlemill.plans.warehouse import queries as warehouse
from titlemill.session import get_spark_session
from titlemill.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the functions defined in ``modules`` that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
        and list(inspect.signature(query).parameters) == ["spark", "data_dir"]
    }


QUERIES = discover_queries(
    intake, cleaning, warehouse, analysis, exports, streaming, network, learning
)


def main(
    arguments: Sequence[str] | None = None,
    queries: Mapping[str, Query] = QUERIES,
    program: str = "titlemill.queries",
) -> None:
    """Run one query on a data directory, and write the result as Parquet or print the first rows."""
    args = _build_parser(queries, program).parse_args(arguments)
    spark = get_spark_session(args.name)
    result = queries[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser(
    queries: Mapping[str, Query], program: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=main.__doc__)
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, query in queries.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder that holds each input table as <name>.parquet"
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="a new folder for the whole result, as Parquet",
        )
    return parser


if __name__ == "__main__":
    main()
