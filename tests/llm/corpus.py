"""Small synthetic corpora and simple reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}
# Column names that the operators also use, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "count",
    "spans",
    "fingerprint",
    "n_words",
    "score",
    "start",
    "half",
    "host",
    "Rule",
    "block",
    "a.b",
)


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ne ri so lu me ka di fo wen"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Covers nulls, blank texts, a text longer than one slice, a very long word, duplicate rows and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (9004, "One"),
    (9005, "Ünïcode ÉTÉ İ 😀 é ΟΔΟΣ \x00 \x01 it's <|endoftext|>\x1c12.5"),
    (9006, generate_text(9006, 200_000)),
    (9007, "x" * 30_000),
    (9008, generate_text(9008, 50)),
    (9008, generate_text(9008, 50)),
    (9009, generate_text(1, 7)),
    (9009, generate_text(2, 60)),
    (None, generate_text(3, 45)),
    (None, None),
    (-5, generate_text(4, 36)),
]


def create_df(spark: SparkSession, table: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with the table's schema plus CONFLICTING_COLUMNS. Missing values are null."""
    df = spark.createDataFrame(_to_arrow_table(table, rows)).repartition(3)
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def write_corpus(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    for table in SCHEMAS:
        pq.write_table(
            _to_arrow_table(table, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def _to_arrow_table(table: str, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table], row)) for row in rows], pa.schema(SCHEMAS[table])
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return sum(
        (2 * bits.count("1") > len(hashes)) << (63 - position)
        for position, bits in enumerate(zip(*hashes))
    )


def reference_simhash_groups(
    fingerprints: Iterable[int], max_distance: int
) -> dict[int, frozenset]:
    """Map each fingerprint to its connected component, using brute-force pairwise Hamming distances."""
    groups, unvisited = {}, set(fingerprints)
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            group += neighbours
        groups |= dict.fromkeys(group, frozenset(group))
    return groups
