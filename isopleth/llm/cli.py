"""The corpus operators as commands: ``python -m isopleth.llm <command> <table> <out>``.

Each reads a Parquet table and writes to a new folder, so the output of one can be the table of the next.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from isopleth.llm import (
    credentials,
    decontamination,
    languages,
    packing,
    quality,
    simhash,
    substrings,
    urls,
)
from isopleth.llm.graph_search import nearest_neighbours
from isopleth.llm.neighbour_graph import build_graph
from isopleth.llm.token_files import write_token_files
from isopleth.llm.tokenizing import TextEncoder
from isopleth.session import build_session
from isopleth.sources import files


def keep_good(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Learn quality from the labelled documents, and keep those that score well enough."""
    model = quality.fit_quality_model(docs, docs.sparkSession.read.parquet(args.labels))
    return quality.drop_low_quality(docs, model, args.min_score)


def dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def cut_repeats(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Cut out every long passage that occurs more than once."""
    return substrings.remove_repeated_passages(docs, args.window_words)


def decontaminate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark, or cut those passages out."""
    remove = (
        decontamination.cut_contaminated_spans
        if args.cut
        else decontamination.drop_contaminated
    )
    return remove(
        docs, docs.sparkSession.read.parquet(args.benchmark), args.window_words
    )


def mask_secrets(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Mask the credentials that patterns find, and other tokens in the formats of those."""
    return credentials.mask_secrets(
        docs,
        credentials.fit_secret_formats(credentials.extract_labelled_tokens(docs)),
        args.mask,
    )


def label_languages(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Learn from the documents whose lang is known, and predict the language of all."""
    return languages.identify_languages(docs, languages.fit_language_models(docs))


def judge_urls(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Allow or block every page by the longest rule that fits its url, or else by a list of single URLs."""
    listed_urls = (
        pages.sparkSession.read.parquet(args.listed_urls) if args.listed_urls else None
    )
    return urls.filter_urls(
        pages, pages.sparkSession.read.parquet(args.rules), args.default, listed_urls
    )


def search(embeddings: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Index all embeddings, and find the nearest ones for each query."""
    return nearest_neighbours(
        build_graph(embeddings),
        embeddings.sparkSession.read.parquet(args.queries),
        args.k,
    )


def pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return packing.pack_sequences(
        docs,
        TextEncoder(args.tokenizer, args.end_id),
        args.capacity,
        pad_id=args.pad_id,
    )


def tokenize(docs: DataFrame, args: argparse.Namespace) -> None:
    """Encode the documents into flat files that a trainer can memory-map."""
    write_token_files(docs, args.out, TextEncoder(args.tokenizer, args.end_id))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m isopleth.llm", description="Turn a corpus into training data."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        sub.set_defaults(handler=handler)
        sub.add_argument("table", help="the Parquet table to read")
        sub.add_argument("out", help="the new folder for the result")
        return sub

    sub = command(keep_good)
    sub.add_argument(
        "--labels", required=True, help="a table of doc_id and quality, which is 0 or 1"
    )
    sub.add_argument("--min-score", type=float, default=quality.MIN_SCORE)

    sub = command(dedup)
    sub.add_argument("--shingle-words", type=int, default=simhash.SHINGLE_WORDS)
    sub.add_argument(
        "--max-distance",
        type=int,
        default=simhash.MAX_DISTANCE,
        help="in bits of the fingerprint",
    )

    command(cut_repeats).add_argument(
        "--window-words", type=int, default=substrings.WINDOW_WORDS
    )

    sub = command(decontaminate)
    sub.add_argument("--benchmark", required=True, help="a table of item_id and text")
    sub.add_argument("--window-words", type=int, default=decontamination.WINDOW_WORDS)
    sub.add_argument(
        "--cut", action="store_true", help="keep the documents, without the passages"
    )

    command(mask_secrets).add_argument("--mask", default=credentials.MASK)
    command(label_languages)

    sub = command(judge_urls)
    sub.add_argument("--rules", required=True, help="a table of verdict, host and path")
    sub.add_argument(
        "--listed-urls", help="a table of verdict and url, for pages that no rule fits"
    )
    sub.add_argument(
        "--default",
        choices=[urls.ALLOW, urls.BLOCK],
        default=urls.ALLOW,
        help="where no rule fits",
    )

    sub = command(search)
    sub.add_argument("--queries", required=True, help="a table of vec_id and embedding")
    sub.add_argument(
        "-k", type=int, default=5, help="the number of neighbours per query"
    )

    packer, writer = command(pack), command(tokenize)
    for sub in (packer, writer):
        sub.add_argument(
            "--tokenizer", required=True, help="a JSON file of the tokenizers library"
        )
        sub.add_argument(
            "--end-id",
            type=int,
            required=True,
            help="the id that follows every document",
        )
    packer.add_argument(
        "--capacity", type=int, default=packing.CAPACITY, help="the tokens per sequence"
    )
    packer.add_argument("--pad-id", type=int, default=0)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    # Spark would only notice when it writes, which is after most of the work.
    if files.exists(spark, args.out):
        parser.error(f"{args.out} exists already")
    result = args.handler(spark.read.parquet(args.table), args)
    if result is not None:
        result.write.parquet(args.out)
