"""Detect and mask secrets using fixed regex patterns and formats learned from their matches.

The patterns label credentials in the corpus, and one automaton per kind learns their format (see ``automata``).
Every other candidate token is then scored by the likelihood ratio of its best format to a background model of
ordinary corpus tokens. This detects keys that are truncated or have no identifying keyword next to them.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from operator import getitem
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.llm.automata import Automaton, infer_automaton
from isopleth.llm.tasks import map_texts, broadcast_model
from isopleth.session import stage_as_parquet

# Maps each kind to (regex, capture group containing the credential, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
INFERRED = "inferred"
KINDS = (*PATTERNS, INFERRED)
MASK = "[SECRET]"

# A candidate is a run of characters allowed in labelled credentials, at least as long as the shortest one allowed.
_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
# Dots and equals signs can also be punctuation, so these substrings are candidates too: the run without leading or
# trailing dots, each side of an equals sign including its padding, and each segment delimited by either character.
_PARTS = (
    re.compile(r"[^.=].{6,}[^.]"),
    re.compile(r"[^.=][^=]{4,}[^.=]=*"),
    re.compile(r"[^.=]{8,}"),
)
# Any text containing a match or a candidate also matches this, and Arrow evaluates it much faster than Python.
_PREFILTER_PATTERN = _TOKEN.pattern
# Every assignment contains one of these (ignoring case), and a substring check is much faster than the regex.
_SECRET_KEYWORDS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
# Most candidates are recurring words, so scores are cached. These limit the cache size and cached token length.
_REMEMBERED_TOKENS = 200_000
_REMEMBERED_LENGTH = 32
_SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_TOKEN_RECORD = pa.struct({"kind": pa.string(), "token": pa.string()})
# Pseudocount weight of the prior that ordinary tokens stay within one class: digits, uppercase or lowercase.
_PRIOR_PAIRS = 20.0


class Span(NamedTuple):
    """The location of a secret, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretFormats:
    """One automaton per credential kind, and a background model of log2 P(next character | character)."""

    automata: dict[str, Automaton]
    ordinary: np.ndarray
    min_bits: float
    _remembered: dict[str, float] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @cached_property
    def _ordinary_rows(self) -> list[list[float]]:
        return self.ordinary.tolist()

    def evidence(self, token: str) -> float:
        """Return the token's log-likelihood ratio, in bits, of the most likely format to the background model."""
        if token in self._remembered:
            return self._remembered[token]
        codes = f" {token} ".encode()
        max_log_likelihood = max(
            (automaton.log_likelihood(token) for automaton in self.automata.values()),
            default=-np.inf,
        )
        log_ratio = max_log_likelihood - sum(
            map(getitem, map(self._ordinary_rows.__getitem__, codes), codes[1:])
        )
        if len(token) <= _REMEMBERED_LENGTH:
            if len(self._remembered) >= _REMEMBERED_TOKENS:
                self._remembered.clear()
            self._remembered[token] = log_ratio
        return log_ratio

    def spans(self, text: str) -> list[Span]:
        """Return the spans of pattern matches and of candidates that score at least ``min_bits``.

        Among overlapping candidates, prefer those without leading or trailing dots, then the highest score.
        """
        matches, candidates = _scan(text)
        spans = [Span(kind, *match.span()) for kind, match in matches]
        likely_secrets = [
            token for token in candidates if self.evidence(token[0]) >= self.min_bits
        ]
        is_covered = np.zeros(len(text), bool)
        for token in sorted(
            likely_secrets,
            key=lambda token: (
                token[0] != token[0].strip("."),
                -self.evidence(token[0]),
            ),
        ):
            if not is_covered[token.start() : token.end()].any():
                is_covered[token.start() : token.end()] = True
                spans.append(Span(INFERRED, *token.span()))
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def extract_labelled_tokens(docs: DataFrame) -> DataFrame:
    """Return ``(kind, token)`` for each credential matched by a pattern, and with a null kind for other candidates."""

    def extract_tokens(text: str) -> list[tuple]:
        matches, candidates = _scan(text)
        return [(kind, match[PATTERNS[kind][1]]) for kind, match in matches] + [
            (None, t[0]) for t in candidates
        ]

    def extract_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_tokens(text) if text else [] for text in _prefilter_texts(texts)],
            pa.list_(_TOKEN_RECORD),
        )

    tokens = map_texts(extract_batch, "array<struct<kind: string, token: string>>")
    return docs.select(tokens.alias("tokens")).select(F.inline("tokens"))


def fit_secret_formats(
    tokens: DataFrame,
    max_examples: int = 1000,
    max_example_length: int = 256,
    min_bits: float = 12.0,
) -> SecretFormats:
    """Fit formats to ``(kind, token)`` rows from ``extract_labelled_tokens``. Known credentials may be added.

    Each format is inferred from at most ``max_examples`` distinct credentials of up to ``max_example_length``
    characters, sampled by hash. The background model uses all distinct unlabelled tokens. ``min_bits`` is the
    detection threshold for candidates. Without credentials no format is learned, and only the patterns detect secrets.
    """
    tokens = stage_as_parquet(
        tokens.select("kind", "token").where("token IS NOT NULL").distinct()
    )
    credentials = tokens.where(
        F.col("kind").isNotNull() & (F.length("token") <= max_example_length)
    )
    automata = {}
    for (kind,) in credentials.select("kind").distinct().collect():
        sample = (
            credentials.where(F.col("kind") == kind)
            .orderBy(F.xxhash64("token"))
            .take(max_examples)
        )
        automata[kind] = infer_automaton(row.token for row in sample)
    return SecretFormats(
        automata, _fit_background_model(tokens.where("kind IS NULL")), min_bits
    )


def secret_spans(spark: SparkSession, formats: SecretFormats) -> Column:
    """Return the ``(kind, start, end)`` of every secret in the ``text`` column, sorted by start, then KINDS order.

    A pattern's span is its full match; matches are leftmost and don't overlap within a kind. An inferred span never
    overlaps another span. Null or empty text yields an empty array.
    """
    broadcast_formats = broadcast_model(spark, formats)

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_formats.value.spans(text) if text else []
                for text in _prefilter_texts(texts)
            ],
            pa.list_(_SPAN),
        )

    return map_texts(find_spans, "array<struct<kind: string, start: long, end: long>>")


def mask_secrets(
    docs: DataFrame, formats: SecretFormats, mask: str = MASK
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping spans. All rows and nulls are preserved."""
    broadcast_formats = broadcast_model(docs.sparkSession, formats)

    def mask_text(text: str) -> str:
        parts, position = [], 0
        for span in broadcast_formats.value.spans(text):
            if span.start >= position:
                parts += [text[position : span.start], mask]
            position = max(position, span.end)
        return "".join([*parts, text[position:]])

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and mask_text(text) for text in _prefilter_texts(texts)], pa.string()
        )

    return docs.withColumn("text", F.coalesce(map_texts(mask_batch, "string"), "text"))


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts as a list, with None for those that cannot contain a match or a candidate."""
    prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        text.as_py() if needs_scan else None
        for text, needs_scan in zip(texts, prefilter_mask)
    ]


def _scan(text: str) -> tuple[list[tuple[str, re.Match]], list[re.Match]]:
    """Return the pattern matches as ``(kind, match)`` pairs, and the candidates that don't overlap them."""
    matches, is_matched, tokens = (
        [],
        np.zeros(len(text), bool),
        list(_TOKEN.finditer(text)),
    )
    words = [token[0] for token in tokens]
    lowercase_bytes = text.encode().lower()
    max_token_length = max(map(len, words), default=0)
    for kind, (pattern, group, min_length) in PATTERNS.items():
        if max_token_length < min_length or (
            kind == "assign"
            and not any(keyword in lowercase_bytes for keyword in _SECRET_KEYWORDS)
        ):
            continue
        for match in re.finditer(pattern, text):
            if len(match[group]) >= min_length:
                matches.append((kind, match))
                is_matched[match.start() : match.end()] = True
    for run in [
        token for token, word in zip(tokens, words) if "." in word or "=" in word
    ]:
        parts = {
            part.span(): part
            for pattern in _PARTS
            for part in pattern.finditer(text, *run.span())
        }
        tokens += [
            part
            for span, part in parts.items()
            if span != run.span() and _TOKEN.match(part[0])
        ]
    if matches:
        tokens = [
            token
            for token in tokens
            if not is_matched[token.start() : token.end()].any()
        ]
    return matches, tokens


def _fit_background_model(tokens: DataFrame) -> np.ndarray:
    """Fit a first-order Markov chain over ASCII characters, with a space marking the start and end of a token."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = " ".join(["", *batch["token"].to_pylist(), ""])
            codes = np.frombuffer(text.encode("ascii", "replace"), np.uint8).astype(
                np.int16
            )
            bigram_ids, counts = np.unique(
                codes[:-1] * 128 + codes[1:], return_counts=True
            )
            yield pa.record_batch({"cell": bigram_ids, "n": counts})

    bigram_counts = np.full((128, 128), 0.1 * _PRIOR_PAIRS / 64)
    bigram_counts[ord(" ")] = _PRIOR_PAIRS / 64
    bigram_counts[:, ord(" ")] = _PRIOR_PAIRS / 16
    for char_class in (string.digits, string.ascii_uppercase, string.ascii_lowercase):
        codes = list(char_class.encode())
        bigram_counts[np.ix_(codes, codes)] += _PRIOR_PAIRS / len(codes)
    for bigram_id, n in (
        tokens.select("token")
        .mapInArrow(count_bigrams, "cell short, n long")
        .groupBy("cell")
        .sum("n")
        .collect()
    ):
        bigram_counts.flat[bigram_id] += n
    return np.log2(bigram_counts / bigram_counts.sum(axis=1, keepdims=True))
