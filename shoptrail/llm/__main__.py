"""``python -m shoptrail.llm QUERY DATA_DIR OUTPUT_DIR``: run a predefined corpus query and write Parquet output."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptrail.llm.queries import FILE_WRITERS, QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query."""
    parser = ArgumentParser(
        prog="python -m shoptrail.llm", description="Run one corpus query."
    )
    parser.add_argument("query", choices=list(QUERIES))
    parser.add_argument(
        "data_dir",
        help="the folder that holds documents.parquet, labels.parquet and pages.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the result")
    parser.add_argument(
        "--files-dir", help="a new folder that keeps the token files or the shards"
    )
    args = parser.parse_args(argv)
    if args.files_dir and args.query not in FILE_WRITERS:
        parser.error(f"--files-dir is only for {' and '.join(FILE_WRITERS)}")
    options = {"files_dir": args.files_dir} if args.files_dir else {}
    spark = (
        SparkSession.builder.appName("shoptrail-llm")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    QUERIES[args.query](spark, args.data_dir, **options).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
