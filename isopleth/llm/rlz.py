"""Relative Lempel-Ziv parsing (Kuruppu et al., 2010) of passages against a reference block of words."""

import numpy as np

from isopleth.llm.arrays import concat_ranges


class ReferenceBlock:
    """Passages of word ids, indexed by a suffix array. Each is parsed against all other positions in the block.

    A passage that occurs several times in the corpus is stored once and flagged in ``has_copy``.
    """

    def __init__(self, word_ids: np.ndarray, offsets: np.ndarray, has_copy: np.ndarray):
        passage_ids = np.arange(len(has_copy))
        # Terminate each passage with a unique sentinel so that no match crosses into the next passage.
        self.symbols = np.insert(
            word_ids.astype(np.int64) + len(passage_ids), offsets[1:], passage_ids
        )
        self.starts = offsets[:-1] + passage_ids
        self.ends = offsets[1:] + passage_ids
        self.has_copy = has_copy
        self.suffixes, self.ranks = _build_suffix_array(self.symbols)

    def longest_matches(
        self, passage_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length at each position. The best match is a neighbour in the suffix array."""
        lengths = self.ends[passage_ids] - positions
        is_unique = ~self.has_copy[passage_ids]
        neighbours = (
            self.suffixes.take(self.ranks[positions[is_unique]] + step, mode="wrap")
            for step in (-1, 1)
        )
        lengths[is_unique] = np.maximum(
            *(self._common_lengths(positions[is_unique], other) for other in neighbours)
        )
        return lengths

    def factors(self) -> np.ndarray:
        """Greedily factorise all passages at once. Return four rows: passage id, previous factor's start, start, end.

        A word that occurs nowhere else gives a zero-length factor, after which the parse advances by one word.
        """
        passage_ids = np.arange(len(self.starts))
        prev_starts = self.starts
        positions = self.starts
        factors = []
        while len(passage_ids):
            ends = positions + self.longest_matches(passage_ids, positions)
            factors.append(np.stack([passage_ids, prev_starts, positions, ends]))
            next_positions = np.maximum(ends, positions + 1)
            is_active = next_positions < self.ends[passage_ids]
            passage_ids = passage_ids[is_active]
            prev_starts = positions[is_active]
            positions = next_positions[is_active]
        return np.concatenate(factors, axis=1)

    def repeats(self, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return spans (passage id, start, end) covering exactly the words in repeats of ``min_words`` or more.

        Long factors are such repeats. Any other repeat starts inside a factor, crosses its end and, because the parse
        is greedy, stops within the next factor. So only the few start positions before each boundary need checking.
        """
        passage_ids, prev_starts, starts, ends = self.factors()
        min_starts = np.maximum(prev_starts + 1, starts - min_words + 1)
        n_candidates = np.maximum(
            np.minimum(starts, ends - min_words + 1) - min_starts, 0
        )
        candidate_ids = np.repeat(passage_ids, n_candidates)
        candidate_starts = concat_ranges(min_starts, n_candidates)
        candidates = np.stack(
            [
                candidate_ids,
                candidate_starts,
                candidate_starts
                + self.longest_matches(candidate_ids, candidate_starts),
            ]
        )
        matches = np.concatenate(
            [np.stack([passage_ids, starts, ends]), candidates], axis=1
        )
        passage_ids, starts, ends = matches[:, matches[2] - matches[1] >= min_words]
        return (
            passage_ids,
            starts - self.starts[passage_ids],
            ends - self.starts[passage_ids],
        )

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        matching = np.arange(len(left))
        step = 0
        while len(matching):
            lengths[matching] = step
            matching = matching[
                self.symbols[left[matching] + step]
                == self.symbols[right[matching] + step]
            ]
            step += 1
        return lengths


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse (the rank of each position) by prefix doubling."""
    ranks, width = symbols.copy(), 1
    while True:
        keys = ranks << 32 | np.roll(ranks, -width)
        suffixes = np.argsort(keys)
        ranks[suffixes] = np.cumsum(
            np.diff(keys[suffixes], prepend=keys[suffixes[0]]) != 0
        )
        if ranks[suffixes[-1]] == len(symbols) - 1:
            return suffixes, ranks
        width *= 2
