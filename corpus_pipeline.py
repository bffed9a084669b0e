"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input columns. Each output
is materialized as Parquet before the next stage starts, so executor loss never recomputes an earlier stage. Null text
is treated as empty, rows with null or duplicate ids are processed normally, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.llm import credentials, decontamination, jobs, quality, simhash
from isopleth.session import stage_as_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in ``sf_dir``. Keep all rows if none exist."""
    return quality.drop_low_quality(docs, jobs.fit_corpus_quality(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with the smallest doc_id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, jobs.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute n_chars. No documents are dropped."""
    masked = credentials.mask_secrets(
        docs, credentials.fit_secret_formats(credentials.extract_labelled_tokens(docs))
    )
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, its sequence and its offset in that sequence."""
    return jobs.pack_into_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", mask_credentials),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``. The caller must write the result to persist it."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs
