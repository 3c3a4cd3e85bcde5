"""Run a corpus query on a folder of input tables, and write its full result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderlake.llm import queries

QUERIES = {
    "toxicity": queries.toxicity_scores,
    "quality": queries.quality_verdicts,
    "near-duplicates": queries.near_duplicates,
    "contamination": queries.benchmark_contamination,
    "urls": queries.url_verdicts,
    "personal-data": queries.personal_data,
    "page-texts": queries.page_texts,
    "languages": queries.document_languages,
    "shards": queries.document_shards,
    "packing": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="orderlake.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("orderlake").getOrCreate()
    QUERIES[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
