"""Vector and nearest-neighbour list helpers shared by neighbour graph construction and search."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isopleth.llm.arrays import positions_in_runs, run_offsets

# The neighbours of an owner (a node or a query), with their cosine similarities and a flag for newly found ones.
NEIGHBOUR_LIST_SCHEMA = (
    "owner long, nodes array<long>, scores array<double>, is_new array<boolean>"
)
_BLOCK_SIZE, _MIN_BLOCK_SIZE = 4096, 128


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one valid ``(vec_id, embedding)`` per id, keeping the first embedding in sort order.

    Rows with a null id are dropped, as are vectors that are null, zero, or have a null or non-finite component.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def choose_block_count(df: DataFrame, n_rows: int) -> int:
    """Choose how many blocks to partition the rows into, so that each block fits in a task and all cores are used."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_rows // _BLOCK_SIZE + 1, min(n_cores, n_rows // _MIN_BLOCK_SIZE))


def hash_block_id(col_name: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(col_name), F.lit(n_blocks)).alias("block")


def flatten(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def unit_vectors(embeddings: pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    """L2-normalise each vector, then truncate or zero-pad it to ``n_dimensions`` components."""
    lengths = list_lengths(embeddings)
    matrix = np.zeros((len(lengths), lengths.max(initial=n_dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flatten(embeddings)
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :n_dimensions]


def top_k_neighbour_lists(
    owners: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    is_new: np.ndarray,
    k: int,
) -> pa.Table:
    """Return each owner's top ``k`` distinct nodes as a table with ``NEIGHBOUR_LIST_SCHEMA``.

    Ties are broken by the smaller node id. A node that was already known is not flagged as new when found again.
    """
    order = np.lexsort((is_new, nodes, owners))
    order = order[run_offsets(owners[order], nodes[order])[:-1]]
    order = order[np.lexsort((-scores[order], owners[order]))]
    order = order[positions_in_runs(owners[order]) < k]
    offsets = run_offsets(owners[order]).astype(np.int32)
    columns = {"nodes": nodes, "scores": scores, "is_new": is_new}
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.table({"owner": owners[order[offsets[:-1]]]} | list_columns)


def merge_neighbour_lists(
    neighbour_lists: DataFrame, k: int, n_blocks: int
) -> DataFrame:
    """Merge each owner's neighbour lists into a single list of its top ``k`` nodes."""

    def merge_block(table: pa.Table) -> pa.Table:
        owners = np.repeat(table["owner"].to_numpy(), list_lengths(table["nodes"]))
        return top_k_neighbour_lists(
            owners, *(flatten(table[name]) for name in ("nodes", "scores", "is_new")), k
        )

    return (
        neighbour_lists.select("*", hash_block_id("owner", n_blocks))
        .groupBy("block")
        .applyInArrow(merge_block, NEIGHBOUR_LIST_SCHEMA)
    )


def admission_threshold(k: int) -> Column:
    """Return the score that a node needs to enter a top-``k`` neighbour list."""
    return F.coalesce(F.get("scores", k - 1), F.lit(-2.0)).alias("entry_score")


def count_new_neighbours(neighbour_lists: DataFrame) -> int:
    return (
        neighbour_lists.agg(F.sum(F.size(F.array_remove("is_new", False)))).first()[0]
        or 0
    )
