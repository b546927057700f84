"""Run one corpus job on a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from lakestage.llm import jobs
from lakestage.session import build_session

_JOBS = (
    "secret_scan",
    "quality_rules",
    "jaccard_join",
    "minimax_shards",
    "token_files",
    "personal_data_scan",
    "source_mix",
    "packed_sequences",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI."""
    parser = argparse.ArgumentParser(prog="lakestage.llm", description=__doc__)
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the report")
    args = parser.parse_args(argv)
    getattr(jobs, args.job)(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
