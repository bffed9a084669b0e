"""Helpers for running vectorised code in Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from isopleth.llm.arrays import lengths_to_offsets, run_offsets

# Vectorised code needs tens of bytes of memory per byte of text, so text is processed in slices of about this size.
SLICE_BYTES = 1 << 20


def sanitized_text() -> Column:
    """Return the ``text`` column as all operators read it: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``slice_bytes`` each, without splitting any text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    bounds = run_offsets(offsets // slice_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def map_texts(
    func: Callable[..., pa.Array], return_type: str, *extra_cols: Column | str
) -> Column:
    """Apply ``func(texts, *extra_cols)`` to slices of the ``text`` column. It must return one value per text."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in text_slices(columns[0])
            ]
        )

    # Mark the UDF as nondeterministic so that the optimiser doesn't re-evaluate it in every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(
        sanitized_text(), *extra_cols
    )


def make_struct_array(**fields: object) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``keys`` into batches of about ``batch_size`` rows, without splitting any group.

    The caller must ensure that group sizes are bounded.
    """
    pending = []
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            rows = pa.concat_batches([*pending, batch.slice(start, batch_size)])
            last_group_start = run_offsets(*(rows[key].to_numpy() for key in keys))[-2]
            if last_group_start:
                yield rows.slice(0, last_group_start)
            pending = [rows.slice(last_group_start)]
    yield from pending


class _CloudpickleWrapper:
    """Unpickles to the wrapped value even if its class can't be imported. Needed as broadcasts use plain pickle."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserialises it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))
