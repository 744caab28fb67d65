"""The command line: generate test datasets, refine CSV files, embed papers and ask questions."""

from __future__ import annotations

import argparse
import logging
import textwrap
from collections.abc import Sequence

from pyspark.sql import SparkSession

from smeltwork.functions.draws import DEFAULT_SEED
from smeltwork.functions.text import ChunkShape
from smeltwork.operators.encoders import HASHING_ENCODER, Encoder, pretrained_encoder
from smeltwork.plans.documents.layers import embed_papers
from smeltwork.plans.retrieval.passages import HITS
from smeltwork.plans.retrieval.text_search import search_stored_embeddings
from smeltwork.plans.tabular import synthetic
from smeltwork.plans.tabular.inferred import refine_inferred
from smeltwork.plans.tabular.records import (
    EXPORTED_LAYOUT,
    LAYOUT,
    DEFAULT_HEIGHT_BOUNDS,
    HeightBounds,
)
from smeltwork.plans.tabular.workflow import refine_datasets
from smeltwork.session import build_session
from smeltwork.sources.csv_files import export_datasets
from smeltwork.sources.landing import Landing
from smeltwork.sources.pdf_files import decode_plain_pdf, decode_with_pymupdf
from smeltwork.sources.store import Store

DECODERS = {"plain": decode_plain_pdf, "pymupdf": decode_with_pymupdf}


def _create_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    return Store(spark, args.root, args.namespace, run_id=getattr(args, "run_id", None))


def _create_encoder(args: argparse.Namespace) -> Encoder:
    return pretrained_encoder(args.model) if args.model else HASHING_ENCODER


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write dirty test datasets as CSV, one folder per dataset."""
    sizes = synthetic.generate_dataset_sizes(
        spark, args.periods, tuple(args.rows), args.seed
    )
    export_datasets(
        synthetic.generate_dirty_datasets(sizes, args.seed), LAYOUT, args.folder
    )


def refine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refine a folder of CSV datasets into bronze, silver and gold tables and their statistics."""
    store = _create_store(spark, args)
    landing = Landing(spark, args.folder)
    heights = HeightBounds(*args.heights)
    if args.infer_columns:
        refine_inferred(store, landing, heights, args.per_dataset, exports=True)
    else:
        refine_datasets(store, landing, EXPORTED_LAYOUT, heights, args.per_dataset)


def embed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a folder of PDFs into tables of pages, chunks and embeddings."""
    shape = ChunkShape(args.chunk_size, args.overlap)
    embed_papers(
        _create_store(spark, args),
        Landing(spark, args.folder),
        DECODERS[args.decoder],
        _create_encoder(args),
        shape,
    )


def ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the stored passages that answer some questions best."""
    questions = spark.createDataFrame(
        list(enumerate(args.questions, 1)), "question_id bigint, question_text string"
    )
    hits = search_stored_embeddings(
        _create_store(spark, args), questions, _create_encoder(args), args.hits
    )
    for question_id, rank, chunk_id, text, score in sorted(hits.collect()):
        print(
            f"\n{args.questions[question_id - 1]} #{rank}: {chunk_id} ({score:.3f})\n{textwrap.fill(text, 100)}"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="smeltwork", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for command in (generate, refine, embed, ask):
        commands[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        commands[command].set_defaults(command=command)

    def option(users: Sequence, *names: str, **details: object) -> None:
        for command in users:
            commands[command].add_argument(*names, **details)

    option([generate, refine, embed], "folder", help="the folder of the raw files")
    option([ask], "questions", nargs="+")
    option(
        [refine, embed, ask],
        "--root",
        required=True,
        help="the folder under which tables are stored",
    )
    option(
        [refine, embed, ask],
        "--namespace",
        default="smeltwork",
        help="the tables' namespace in the catalog",
    )
    option(
        [refine, embed],
        "--run-id",
        help="a name for the run; give it again to finish a stopped run",
    )
    option(
        [generate],
        "--periods",
        type=int,
        default=synthetic.PERIODS,
        help="the number of datasets",
    )
    option(
        [generate],
        "--rows",
        type=int,
        nargs=2,
        default=synthetic.ROWS_PER_PERIOD,
        metavar=("MIN", "MAX"),
    )
    option([generate], "--seed", type=int, default=DEFAULT_SEED)
    option(
        [refine],
        "--infer-columns",
        action="store_true",
        help="load and fit whatever columns the files have",
    )
    option(
        [refine],
        "--per-dataset",
        action="store_true",
        help="also offer tables such as bronze_7 and gold_7",
    )
    option(
        [refine],
        "--heights",
        type=int,
        nargs=2,
        default=DEFAULT_HEIGHT_BOUNDS,
        metavar=("MIN", "MAX"),
    )
    option([embed], "--decoder", choices=DECODERS, default="plain")
    option([embed], "--chunk-size", type=int, default=ChunkShape.size)
    option([embed], "--overlap", type=int, default=ChunkShape.overlap)
    option(
        [embed, ask],
        "--model",
        help="an ONNX file or sentence-transformers model; by default words are hashed",
    )
    option([ask], "--hits", type=int, default=HITS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the session that the environment configures."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("smeltwork").setLevel(logging.INFO)
    args.command(build_session(), args)
