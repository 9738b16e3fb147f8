"""The command line: run one operator over a whole table and store its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from agendario.llm import queries
from agendario.session import build_session

JOBS = (
    queries.toxicity_scores,
    queries.document_languages,
    queries.text_duplicates,
    queries.secret_findings,
    queries.personal_data,
    queries.byte_pair_digests,
    queries.packed_sequences,
    queries.stored_token_ids,
    queries.nearest_neighbours,
    queries.embedding_duplicates,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m agendario.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input-dir", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--result", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = build_session(f"agendario {args.job.__name__}")
    args.job(spark, args.input_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
