"""Jobs that run the operators on the tables in a data directory. Each takes ``(spark, data_dir)`` and returns a report.

Reports contain digests instead of texts and token ids, so two runs can be compared without storing their full output.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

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
from isopleth.llm.token_files import read_token_files, write_token_files
from isopleth.llm.tokenizing import TextEncoder
from isopleth.session import new_work_dir
from isopleth.sources import files

TOKENIZER_FILE = "word_bpe_49k.json"
# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def default_encoder(end_id: int, tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the word-level tokenizer from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return TextEncoder(path, end_id, word_by_word=True)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by CRC32 of doc_id, so other tools can reproduce the split. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def fit_corpus_quality(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality model on a data directory, holding out a fifth of the labels for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return quality.fit_quality_model(docs, labels.where(~_in_fold(0, 5)))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, with a count and digest of those items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return decontamination.find_contamination(
        docs.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through token files and return each document's offset, length and checksum."""
    output_dir = new_work_dir(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        default_encoder(end_id=2),
    )
    files.delete_on_exit(spark, output_dir)
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out of training."""
    score = quality.quality_score(spark, fit_corpus_quality(spark, data_dir)).alias(
        "score"
    )
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(0, 5).alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.MIN_SCORE).cast("int")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and return the five nearest neighbours of every fiftieth one."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_graph(embeddings), embeddings.where("vec_id % 50 = 0"), k=5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words passage deduplication removes from each document, with a digest of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    # Single spaces are already normalised, and skipping them avoids nearly all replacements.
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    cleaned = substrings.remove_repeated_passages(docs)
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts by kind, a digest of the pattern matches, and all spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    docs = read_corpus_table(spark, data_dir, "documents")
    formats = credentials.fit_secret_formats(credentials.extract_labelled_tokens(docs))
    *counts, n_inferred = (
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in credentials.KINDS
    )
    return docs.select(
        "doc_id", credentials.secret_spans(spark, formats).alias("found")
    ).select(
        "doc_id",
        *counts,
        F.sha2(format_spans(filter_by_kind(*credentials.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
        n_inferred,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and by which rule.

    If the directory has a ``listed_urls`` table of verdict and url, it is the fallback for pages that match no rule.
    """
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = spark.range(1).select(F.inline(rules)).toDF("verdict", "host", "path")
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    has_url_list = files.exists(spark, f"{data_dir}/listed_urls.parquet")
    listed_urls = (
        read_corpus_table(spark, data_dir, "listed_urls") if has_url_list else None
    )
    return urls.filter_urls(pages, rules_df, listed_urls=listed_urls).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the location and checksum of each document piece."""
    return pack_into_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def pack_into_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with its token ids and their checksum."""
    pieces = packing.explode_pieces(
        packing.pack_sequences(docs, default_encoder(end_id=1))
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    models = languages.fit_language_models(docs.where(~held_out))
    return languages.identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), models
    ).drop("text")
