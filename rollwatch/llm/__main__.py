"""``python -m rollwatch.llm``: run one corpus query on a data folder."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollwatch.llm import queries
from rollwatch.query_index import discover_queries
from rollwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Write the result of the named query as Parquet."""
    queries_by_name = discover_queries(queries)
    parser = ArgumentParser(
        prog="python -m rollwatch.llm",
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of those below"
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    queries_by_name[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
