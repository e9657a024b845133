"""Run one corpus query on a directory of tables and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from spend_outcomes.llm import queries
from spend_outcomes.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_rules,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.url_verdicts,
        queries.exact_dedup,
        queries.line_dedup,
        queries.simhash_near_dedup,
        queries.suffix_array_dedup,
        queries.benchmark_decontamination,
        queries.personal_data_surrogates,
        queries.bpe_round_trip,
        queries.ranked_search,
        queries.repaired_conversations,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line; Spark configuration comes from ``spark-submit``."""
    parser = ArgumentParser(prog="python -m spend_outcomes.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--source", required=True, help="the folder of the Parquet tables"
    )
    parser.add_argument("--save", required=True, help="a new path for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.source).write.parquet(args.save)


if __name__ == "__main__":
    main()
