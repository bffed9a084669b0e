"""Interpolated Kneser-Ney character language models (Chen and Goodman, 1998), estimated with Spark.

A symbol is a non-zero 16-bit integer, so an n-gram of up to four symbols packs into one 64-bit integer. Shifting gives
its context, masking gives its suffix, and n-grams of different orders never collide.

A context's *position* is a sort key formed by reversing its symbols, which orders it right after the shorter contexts
it backs off to. A model can therefore be range-partitioned by position, and each partition needs at most three
contexts from outside its range to score exactly.
"""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isopleth.llm.arrays import lengths_to_offsets, splitmix64

ORDER = 4
DISCOUNT = 0.75
_SYMBOL_BITS = 16
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1
_SPACE = ord(" ")
ALL_CONTEXT_POSITIONS = range(1 << _SYMBOL_BITS * (ORDER - 1))
# For each context symbol, its bit offset in the n-gram and in the position.
_REVERSAL_SHIFTS = [
    (_SYMBOL_BITS * lag, _SYMBOL_BITS * (ORDER - 1 - lag)) for lag in range(1, ORDER)
]


class Alphabet:
    """Encodes texts as n-grams. Letters and marks are lower-cased; runs of other characters collapse to one space."""

    def __init__(self):
        self.symbols = np.full(sys.maxunicode + 1, _SPACE, np.uint16)
        for code_point in range(sys.maxunicode + 1):
            if unicodedata.category(chr(code_point))[0] in "LM":
                lower = ord(chr(code_point).lower()[0])
                # Map the rare letters beyond 16 bits into the surrogate range, which valid text never uses.
                self.symbols[code_point] = (
                    lower if lower <= 0xFFFF else 0xD800 + lower % 0x800
                )

    def ngrams(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the 4-gram ending at each symbol and the offsets of each text. Texts are space-padded at both ends."""
        symbols = self.symbols[
            np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
        ]
        is_space = symbols == _SPACE
        keep_indices = np.flatnonzero(~(is_space[1:] & is_space[:-1]))
        offsets = np.searchsorted(
            keep_indices, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        symbols = symbols[1:][keep_indices]
        windows = np.full((len(symbols) + ORDER, ORDER), _SPACE, "<u2")
        for lag in range(ORDER):
            windows[lag : len(symbols) + lag, lag] = symbols
            windows[(offsets[:-1, None] + np.arange(lag)).ravel(), lag] = _SPACE
        return windows[: len(symbols)].view("<u8").ravel(), offsets


@dataclass(frozen=True)
class SortedHashArray:
    """A map from n-grams to numbers, stored as parallel arrays of sorted hashes and values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "SortedHashArray":
        hashes = splitmix64(ngrams)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order])

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        hashes = splitmix64(ngrams)
        indices = np.searchsorted(self.hashes, hashes) % len(self.hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """P(symbol | context) = weight(context, symbol) + backoff(context) * P(symbol | shorter context)."""

    weights: SortedHashArray
    backoffs: SortedHashArray

    @classmethod
    def of(cls, ngrams: np.ndarray, weights: np.ndarray) -> "CharacterModel":
        """Build a model. Backoff takes each context's remaining mass, so it sums to 1 for any subset of n-grams."""
        contexts, inverse = np.unique(ngrams >> _SYMBOL_BITS, return_inverse=True)
        return cls(
            SortedHashArray.of(ngrams, weights),
            SortedHashArray.of(contexts, 1 - np.bincount(inverse, weights)),
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        probabilities = np.full(len(ngrams), 2.0**-_SYMBOL_BITS)
        for order in range(1, ORDER + 1):
            suffixes = ngrams & ((1 << _SYMBOL_BITS * order) - 1)
            backoffs = self.backoffs.get(suffixes >> _SYMBOL_BITS, 1.0)
            probabilities = self.weights.get(suffixes, 0.0) + backoffs * probabilities
        return probabilities


def context_position() -> Column:
    """Return the context position (sort key) of the ``gram`` column."""
    return sum(
        F.shiftleft(F.shiftrightunsigned("gram", src).bitwiseAND(_SYMBOL_MASK), dst)
        for src, dst in _REVERSAL_SHIFTS
    )


def is_needed_for(positions: range) -> Column:
    """Test whether the weight of ``gram`` is needed to score any symbol whose context is in ``positions``."""
    backoff_positions = [
        positions.start >> _SYMBOL_BITS * n << _SYMBOL_BITS * n for n in range(1, ORDER)
    ]
    return context_position().between(
        positions.start, positions.stop - 1
    ) | context_position().isin(backoff_positions)


def text_surprisal(
    models: list[CharacterModel],
    positions: range,
    ngrams: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return the surprisal in bits of each text (rows) under each model (columns).

    Only symbols whose context is in ``positions`` are counted. Every text must have at least one symbol.
    """
    encoded = pa.array(ngrams).dictionary_encode()
    unique = encoded.dictionary.to_numpy()
    inverse = encoded.indices.to_numpy()
    position = sum(
        (unique >> src & _SYMBOL_MASK) << dst for src, dst in _REVERSAL_SHIFTS
    )
    in_range = (position >= positions.start) & (position < positions.stop)
    surprisal, columns = np.zeros(len(unique)), []
    for model in models:
        surprisal[in_range] = -np.log2(model.probabilities(unique[in_range]))
        columns.append(np.add.reduceat(surprisal.take(inverse), offsets[:-1]))
    return np.column_stack(columns)


def discounted_weights(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute ``(gram, weight)`` for all orders from highest-order ``(gram, n)`` counts, grouped by ``group_cols``.

    Lower orders use continuation counts: the number of distinct symbols seen before the n-gram.
    """
    order_counts = all_counts = counts.select(*group_cols, "gram", "n")
    for order in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND((1 << _SYMBOL_BITS * order) - 1).alias("gram")
        order_counts = order_counts.groupBy(*group_cols, suffix).agg(
            F.count("*").alias("n")
        )
        all_counts = all_counts.unionByName(order_counts)
    context_window = Window.partitionBy(
        *group_cols, F.shiftrightunsigned("gram", _SYMBOL_BITS)
    )
    weight = (F.col("n") - DISCOUNT) / F.sum("n").over(context_window)
    return all_counts.select(*group_cols, "gram", weight.alias("weight"))
