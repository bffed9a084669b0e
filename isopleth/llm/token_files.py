"""Read and write a tokenised corpus as flat binary files that a trainer can memory-map.

A folder holds shards in ascending order of doc_id, each as three files:

- ``<name>.bin``: the token ids, as little-endian uint16, or uint32 if the vocabulary requires it.
- ``<name>.idx``: the start offset of each document and the end offset of the last one, as little-endian uint64.
- ``<name>.ids``: the doc_ids, as an Arrow stream.

``manifest.json`` lists the shards with their sizes and base offsets (the prefix sums of the sizes). It is written last
and lists only the files of successful task attempts, so lost executors and task retries don't affect it.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.llm.arrays import run_offsets
from isopleth.llm.tasks import broadcast_model, text_slices, sanitized_text
from isopleth.llm.tokenizing import ENCODING_SLICE_BYTES, TOKEN_ID_DTYPE, TextEncoder
from isopleth.sources import files

_OFFSET_DTYPE = np.dtype("<u8")
_DOC_ID_SCHEMA = pa.schema({"doc_id": pa.int64()})
_SHARD_SCHEMA = "name string, dtype string, n_documents long, n_tokens long"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(docs: DataFrame, folder: str, encoder: TextEncoder) -> list[dict]:
    """Tokenise ``docs`` into a new ``folder``, which every executor must be able to access, and return its shards.

    Every row is written as a document, including duplicates. A null or empty text encodes to just the end-of-document
    id. Null doc_ids sort first, and ties are broken by the hash of the text. Other columns are ignored. Empty input
    gives no shards, and there is at most one shard per shuffle partition.
    """
    spark = docs.sparkSession
    manifest_path = f"{folder}/manifest.json"
    if files.exists(spark, manifest_path):
        raise FileExistsError(manifest_path)
    encoder_broadcast = broadcast_model(spark, encoder)
    folder_uri = files.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield pa.RecordBatch.from_pylist(
                [
                    _write_shard(
                        chain([first_batch], batches),
                        folder_uri,
                        encoder_broadcast.value,
                    )
                ]
            )

    df = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    # The last key is only a salt that spreads identical rows across shards to avoid skew.
    keyed = df.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    ordered = keyed.repartitionByRange(
        "doc_id", "text_hash", "origin"
    ).sortWithinPartitions("doc_id", "text_hash")
    shards, base_offset = [], 0
    for shard in sorted(ordered.mapInArrow(write_partition, _SHARD_SCHEMA).collect()):
        shards.append(shard.asDict() | {"base": base_offset})
        base_offset += shard.n_tokens
    files.create_file(
        spark,
        manifest_path,
        json.dumps({"end_id": encoder.end_id, "shards": shards}, indent=1).encode(),
    )
    return shards


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents in ``folder`` as ``(doc_id, start, n_tokens, token_ids)``.

    ``start`` is the document's token offset in the corpus, and ``token_ids`` holds little-endian uint32 ids.
    """
    shards = json.loads(files.read_bytes(spark, f"{folder}/manifest.json"))["shards"]
    shards_broadcast = broadcast_model(spark, shards)
    folder_uri = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_index in batch["id"].to_pylist():
                yield from TokenShard(
                    folder_uri, shards_broadcast.value[shard_index]
                ).batches()

    shard_indices = spark.range(len(shards), numPartitions=max(len(shards), 1))
    return shard_indices.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: TextEncoder
) -> dict:
    file_system, path = pafs.FileSystem.from_uri(folder)
    file_system.create_dir(path)
    name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"
    dtype = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
    n_documents = n_tokens = 0
    with ExitStack() as stack:
        streams = (
            file_system.open_output_stream(f"{path}/{name}.{ext}")
            for ext in ("bin", "idx", "ids")
        )
        token_stream, offset_stream, doc_id_stream = map(stack.enter_context, streams)
        doc_id_writer = stack.enter_context(
            pa.ipc.new_stream(doc_id_stream, _DOC_ID_SCHEMA)
        )
        offset_stream.write(np.zeros(1, _OFFSET_DTYPE))
        for batch in batches:
            doc_id_writer.write_batch(
                pa.record_batch([batch["doc_id"]], _DOC_ID_SCHEMA)
            )
            n_documents += len(batch)
            for chunk in text_slices(batch["text"], ENCODING_SLICE_BYTES):
                token_ids, offsets = encoder.encode(batch["text"][chunk])
                token_stream.write(token_ids.astype(dtype))
                offset_stream.write((n_tokens + offsets[1:]).astype(_OFFSET_DTYPE))
                n_tokens += len(token_ids)
    return {
        "name": name,
        "dtype": dtype,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }


class TokenShard:
    """Reader for one shard in a manifest. ``shard[i]`` returns the token ids of its i-th document.

    Files on a mounted file system are memory-mapped; those in a remote store are accessed with range reads.
    """

    def __init__(self, folder: str, manifest_entry: dict):
        file_system, path = pafs.FileSystem.from_uri(folder)
        open_file = (
            pa.memory_map
            if isinstance(file_system, pafs.LocalFileSystem)
            else file_system.open_input_file
        )
        path_prefix = f"{path}/{manifest_entry['name']}"
        self.base = manifest_entry["base"]
        self.dtype = np.dtype(manifest_entry["dtype"])
        self.offsets = np.frombuffer(
            open_file(f"{path_prefix}.idx").read_buffer(), _OFFSET_DTYPE
        ).view(np.int64)
        self.doc_ids = (
            pa.ipc.open_stream(open_file(f"{path_prefix}.ids"))
            .read_all()["doc_id"]
            .combine_chunks()
        )
        self._tokens = open_file(f"{path_prefix}.bin")

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        start = int(self.offsets[:-1][index])
        end = int(self.offsets[1:][index])
        self._tokens.seek(start * self.dtype.itemsize)
        return np.frombuffer(
            self._tokens.read_buffer((end - start) * self.dtype.itemsize), self.dtype
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        bounds = run_offsets(self.offsets[:-1] // _TOKENS_PER_BATCH).tolist()
        for start, end in zip(bounds, bounds[1:]):
            offsets = self.offsets[start : end + 1]
            token_ids = [
                self[index].astype(TOKEN_ID_DTYPE).tobytes()
                for index in range(start, end)
            ]
            columns = {
                "doc_id": self.doc_ids[start:end],
                "start": self.base + offsets[:-1],
            }
            yield pa.record_batch(
                columns | {"n_tokens": np.diff(offsets), "token_ids": token_ids}
            )
