"""Pack documents into training sequences with the Harmonic bin-packing algorithm (Lee and Lee, 1985).

A piece is in size class k if k pieces of its length fit into a sequence and k + 1 don't. A sequence of class k holds
exactly k pieces of that class, so pieces never need to be compared. Each task packs its own partition in one streaming
pass, with one open sequence per class and no shuffle.

Plain Harmonic leaves about a sixth of the space empty. Here, a piece that would waste more than ``max_slack`` tokens
of its slot is first split to fill a slot of the next class exactly, and the remainder is reclassified.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isopleth.llm.tasks import broadcast_model, text_slices, sanitized_text
from isopleth.llm.tokenizing import ENCODING_SLICE_BYTES, TOKEN_ID_DTYPE, TextEncoder

CAPACITY = 2048
# Size class of the few sequences that a task builds from the pieces left in its open bins.
MIXED_CLASS = 0
_SEQUENCE_SCHEMA = """sequence_id long, size_class int, n_tokens long, token_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A slice of a document's token ids, beginning at ``start``. ``doc_tokens`` is the full document's length."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split after ``length`` tokens. The head is copied so that it doesn't keep the whole batch in memory."""
        head = Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length].copy())
        return head, Piece(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


def pack_sequences(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = CAPACITY,
    max_slack: int = 16,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences ``(sequence_id, size_class, n_tokens, token_ids, pieces)``.

    ``token_ids`` holds little-endian unsigned 32-bit ids, padded to ``capacity`` unless n_tokens is a power of two.
    Sequence ids are unique but not consecutive. A larger ``max_slack`` splits fewer documents but adds more padding.

    Every row is packed, including duplicates and rows with a null id. A null or empty text encodes to just the end id,
    and a long text spans several sequences. Other columns are ignored. An empty input produces no sequences.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive and max_slack not negative")
    encoder_bc = broadcast_model(docs.sparkSession, encoder)
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = harmonic_bin_pack(
            _encode_documents(batches, encoder_bc.value), capacity, max_slack
        )
        indexed_bins = enumerate(bins, TaskContext.get().partitionId() << 32)
        sequences = (
            _build_sequence(sequence_id, *packed_bin, capacity, pad_id)
            for sequence_id, packed_bin in indexed_bins
        )
        for rows in batched(sequences, max(_TOKENS_PER_BATCH // capacity, 1)):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    # Sort within partitions so that a retried task builds the same sequences as its first attempt.
    sorted_docs = docs.select(
        F.col("doc_id").cast("long"), sanitized_text()
    ).sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: ``(doc_id, start, length, doc_tokens, offset, sequence_id, token_ids)``."""
    pieces = sequences.select(F.inline("pieces"), "sequence_id", "token_ids")
    byte_offset, byte_length = (
        (F.col(name) * TOKEN_ID_DTYPE.itemsize).cast("int")
        for name in ("offset", "length")
    )
    return pieces.withColumn(
        "token_ids", F.substring("token_ids", byte_offset + 1, byte_length)
    )


def harmonic_bin_pack(
    documents: Iterable[Piece], capacity: int, max_slack: int
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield the size class and pieces of each sequence as soon as it is complete."""
    open_bins = defaultdict(list)
    for remainder in documents:
        while length := min(len(remainder.ids), capacity):
            size_class = capacity // length
            if capacity // size_class - length > max_slack:
                length = capacity // (size_class + 1)
                size_class = capacity // length
            piece, remainder = remainder.cut(length)
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class:
                yield size_class, open_bins.pop(size_class)
    for pieces in _pack_leftovers(
        [piece for pieces in open_bins.values() for piece in pieces], capacity
    ):
        yield MIXED_CLASS, pieces


def _pack_leftovers(leftovers: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    pieces, free_space = [], capacity
    for remainder in leftovers:
        while len(remainder.ids):
            piece, remainder = remainder.cut(min(free_space, len(remainder.ids)))
            pieces.append(piece)
            free_space -= len(piece.ids)
            if not free_space:
                yield pieces
                pieces, free_space = [], capacity
    if pieces:
        yield pieces


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[Piece]:
    for batch in batches:
        for chunk in text_slices(batch["text"], ENCODING_SLICE_BYTES):
            token_ids, offsets = encoder.encode(batch["text"][chunk])
            for doc_id, start, end in zip(
                batch["doc_id"][chunk].to_pylist(),
                offsets.tolist(),
                offsets[1:].tolist(),
            ):
                yield Piece(doc_id, end - start, 0, token_ids[start:end])


def _build_sequence(
    sequence_id: int, size_class: int, pieces: list[Piece], capacity: int, pad_id: int
) -> dict:
    *offsets, n_tokens = accumulate((len(piece.ids) for piece in pieces), initial=0)
    padding = np.full(
        0 if n_tokens.bit_count() == 1 else capacity - n_tokens, pad_id, TOKEN_ID_DTYPE
    )
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "n_tokens": n_tokens,
        "token_ids": b"".join([*(piece.ids for piece in pieces), padding]),
        "pieces": [
            (p.doc_id, p.start, len(p.ids), p.doc_tokens, offset)
            for p, offset in zip(pieces, offsets)
        ],
    }
