"""Command-line interface: ``python -m formlens.llm JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from formlens.llm.byte_pairs import byte_pair_digests
from formlens.llm.exact_dedup import exact_duplicates
from formlens.llm.hard_negatives import hard_negative_triplets
from formlens.llm.html_text import page_texts
from formlens.llm.language_model import language_model_scores
from formlens.llm.near_dedup import near_duplicates
from formlens.llm.packing import packed_pieces
from formlens.llm.prefix_trie import conversation_prefixes, conversation_tree
from formlens.llm.repeats import repeated_passages
from formlens.llm.segmentation import piece_segmentations
from formlens.llm.top_k import nearest_embeddings
from formlens.llm.toxicity import toxicity_scores
from formlens.llm.url_filter import url_verdicts
from formlens.session import build_session

JOBS = (
    page_texts,
    url_verdicts,
    toxicity_scores,
    language_model_scores,
    exact_duplicates,
    near_duplicates,
    repeated_passages,
    piece_segmentations,
    byte_pair_digests,
    packed_pieces,
    conversation_prefixes,
    conversation_tree,
    nearest_embeddings,
    hard_negative_triplets,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="formlens.llm", description="Prepare training data for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, description=job.__doc__, help=job.__doc__.replace("%", "%%")
        )
        job_parser.add_argument(
            "--data", required=True, help="folder that holds the tables as NAME.parquet"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
