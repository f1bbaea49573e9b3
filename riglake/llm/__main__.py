"""``python -m riglake.llm <job> --data FOLDER --output FOLDER``: run a corpus job and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from riglake.llm import queries
from riglake.session import open_session

JOBS = (
    queries.toxicity_scores,
    queries.article_texts,
    queries.deduplicated_lines,
    queries.document_languages,
    queries.embedding_neighbours,
    queries.benchmark_leaks,
    queries.packed_sequences,
    queries.threaded_chats,
    queries.near_duplicate_groups,
    queries.secret_spans,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="riglake.llm", description="Turn a text corpus into training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="the input tables, each as NAME.parquet",
        )
        job_parser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="a new folder for the result",
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(open_session(f"riglake {args.job.__name__}"), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
