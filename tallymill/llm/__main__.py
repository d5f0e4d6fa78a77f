"""Apply one corpus operator to the tables in a data directory, and save the result as Parquet."""

import argparse
from inspect import getdoc

from tallymill.llm import queries
from tallymill.session import build_session
from tallymill.workspace import materialise

QUERIES = (
    queries.license_scan,
    queries.quality_scores,
    queries.quality_rules,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.benchmark_contamination,
    queries.bpe_round_trip,
    queries.token_file_round_trip,
    queries.stratified_shards,
)


def main() -> None:
    """Run the selected query in its own Spark session."""
    parser = argparse.ArgumentParser(prog="tallymill.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=getdoc(query).replace("``", "")
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds each table as NAME.parquet"
        )
        subparser.add_argument("output_path", help="a new folder for the result")
        subparser.set_defaults(query=query)
    options = parser.parse_args()
    with build_session(f"tallymill {options.query.__name__}") as spark:
        materialise(options.query(spark, options.data_dir), options.output_path)


if __name__ == "__main__":
    main()
