"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isopleth.llm.components import connected_components
from isopleth.llm.frames import join_lookup, document_key, temp_column_name
from isopleth.llm.hamming import hamming_links
from isopleth.llm.tasks import map_texts
from isopleth.session import stage_as_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint of the ``text`` column. Each bit is the majority vote of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A-Z are lowercased, and every occurrence of a shingle counts. A text with too
    few words is a single shingle. Tied bits are 0, as are all bits of a text that is null or has no words.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(compute_fingerprints, "long")


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``, including duplicate rows.

    Fingerprints within Hamming distance ``max_distance`` are linked, and component_id is the smallest doc_id in the
    connected component. Texts without words form one group. A row with a null doc_id is linked like any other, but
    nulls are skipped when choosing component_id. Other columns are ignored, and empty input gives an empty result.
    """
    doc_fingerprints, representatives = _group_by_fingerprint(
        docs, shingle_words, max_distance
    )
    component_id = F.coalesce("keeper.doc_id", "key.doc_id").alias("component_id")
    return _join_representatives(doc_fingerprints, representatives).select(
        "key.doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of ``near_duplicate_groups``.

    The row with the smallest doc_id is kept, with nulls ordered last. Ties are broken by the hash of the text, and
    the choice among rows with the same id and text is arbitrary.
    """
    doc_fingerprints, representatives = _group_by_fingerprint(
        docs, shingle_words, max_distance
    )
    keep_col = temp_column_name()
    group_members = _join_representatives(doc_fingerprints, representatives).where(
        "keeper IS NOT NULL"
    )
    keep_flags = group_members.groupBy(
        "key", F.expr("key = keeper").alias(keep_col)
    ).count()
    duplicate_keys = stage_as_parquet(
        keep_flags.where(~F.col(keep_col) | (F.col("count") > 1)).drop("count")
    )
    flagged = join_lookup(docs, document_key(), duplicate_keys, try_broadcast=True)
    deduplicated = flagged.where(F.col(keep_col).isNull())
    if not duplicate_keys.where(keep_col).isEmpty():
        deduplicated = deduplicated.union(
            flagged.where(keep_col).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(keep_col)


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's key and fingerprint, and the representative of each fingerprint in a multi-row group."""
    doc_fingerprints = stage_as_parquet(
        docs.select(document_key(), simhash(shingle_words).alias("fingerprint"))
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("is_anonymous"), "key")
    fingerprints = stage_as_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("senior"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        hamming_links(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = fingerprints.join(components, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    group_stats = with_roots.groupBy(F.col("root").alias("key")).agg(
        F.min("senior").key.alias("keeper"), F.sum("n").alias("n")
    )
    joined = join_lookup(
        with_roots,
        F.col("root"),
        group_stats.where("n > 1").drop("n"),
        spread_by=F.col("fingerprint"),
    )
    return doc_fingerprints, stage_as_parquet(
        joined.where("keeper IS NOT NULL").select(
            F.col("fingerprint").alias("key"), "keeper"
        )
    )


def _join_representatives(
    doc_fingerprints: DataFrame, representatives: DataFrame
) -> DataFrame:
    return join_lookup(
        doc_fingerprints,
        F.col("fingerprint"),
        representatives,
        spread_by=F.col("key"),
        try_broadcast=True,
    )
