"""Match URLs against allow and block rules, using only built-in Spark functions.

Each URL is expanded into the few join keys that a matching rule could have: each of its parent domains paired with
each prefix of its path. A blocked Bloom filter of the rule keys (Putze et al., 2007) discards nearly all non-matching
keys before any shuffle, and an exact hash join with the rules removes the filter's false positives.
A list of individual URLs is matched in the same way, with the canonical URL as the only key.
"""

import functools
import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isopleth.llm.frames import join_lookup, temp_column_name, expand_struct
from isopleth.session import stage_as_parquet

ALLOW, BLOCK = "allow", "block"
BITS_PER_RULE = 16
# Caps the Bloom filter at 32 MiB. Exceeding 16 million rules only sends more false positives to the join.
MAX_BLOCKS = 1 << 19
# A block is eight 64-bit words, and a key sets one bit in each.
_BLOOM_WORD_COLUMNS = [f"word{i}" for i in range(8)]
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Captures scheme, host, port, path and query. User info and fragment are skipped.
_URL_PARTS = r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^/?#\]]*\]|[^/?#:]*)(?::([^/?#]*))?([^?#]*)([^#]*)"
_DEFAULT_PORTS = ("http:80", "https:443", "ws:80", "wss:443", "ftp:21")
_UNRESERVED = r"A-Za-z0-9._~\-"
_LITERAL = _UNRESERVED + r":/?@!$&'()*+,;=\[\]"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    listed_urls: DataFrame | None = None,
) -> DataFrame:
    """Add or replace the columns host, path, rule and verdict for every row of ``pages``, based on its ``url``.

    The host follows the first ``://`` and has A-Z lowercased; the path ends before any query or fragment. Both are
    empty if the URL is null or has no ``://``. Duplicate pages get the same verdict.

    A rule ``(verdict, host, path)`` matches its host and all subdomains if its path is a prefix of the URL's path.
    The longest rule takes precedence, then the longer host, then block. A null path is treated as empty, and rules
    without a host or verdict are ignored. If no rule matches, or there are no rules, rule is null and the verdict is
    ``default_verdict``.

    Before the default applies, the page is looked up in ``listed_urls``, a table of ``(verdict, url)``. Both sides are
    compared by ``canonical_url``, which becomes the page's rule on a match. Block takes precedence when entries
    conflict, and entries without a URL or verdict are ignored.
    """
    normalised_rules = stage_as_parquet(_normalise_rules(rules))
    n_rules, max_labels, path_lengths = normalised_rules.agg(
        F.count("*"),
        F.max(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
    ).first()
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = expand_struct(
        pages, F.struct(_ascii_lower(host).alias("host"), path.alias("path"))
    )

    # Truncate host and path to the longest that any rule can match, so pages with the same key are evaluated together.
    max_labels = max_labels or 1
    path_lengths = sorted(path_lengths) or [0]
    join_key = F.struct(
        F.substring_index("host", ".", -max_labels).alias("host"),
        F.substring("path", 1, path_lengths[-1]).alias("path"),
    )
    rule_keys = _candidate_rule_keys(
        parsed.select(join_key.alias("key")), max_labels, path_lengths
    )
    candidates = bloom_prefilter(rule_keys, normalised_rules, n_rules).distinct()
    verdicts = stage_as_parquet(
        _select_best_rules(stage_as_parquet(candidates), normalised_rules)
    )
    with_verdicts = join_lookup(
        parsed, join_key, verdicts, spread_by=F.col("url"), try_broadcast=True
    )
    if listed_urls is not None:
        with_verdicts = _apply_url_list(
            with_verdicts, parsed.select("url"), listed_urls
        )
    return with_verdicts.withColumn(
        "verdict", F.coalesce("verdict", F.lit(default_verdict))
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL (RFC 3986, section 6), or null if it has no scheme or no host.

    Scheme and host have A-Z lowercased. Surrounding whitespace, user info, the host's trailing dots, a default port and
    the fragment are removed, dot segments are resolved, and an empty path becomes ``/``. The query keeps its order.
    Unreserved characters are percent-decoded, and disallowed ones are encoded. Hosts aren't converted to Punycode.
    """

    def build_url(parts: Column) -> Column:
        scheme = _ascii_lower(parts[0])
        host = F.regexp_replace(_ascii_lower(parts[1]), r"\.+$", "")
        port = F.regexp_replace(parts[2], "^0+(?=[0-9])", "")
        is_default_port = (port == "") | F.concat_ws(":", scheme, port).isin(
            *_DEFAULT_PORTS
        )
        authority = F.concat_ws(":", host, F.when(~is_default_port, port))
        return F.when(
            host != "",
            F.concat(
                scheme,
                F.lit("://"),
                authority,
                _remove_dot_segments(parts[3]),
                parts[4],
            ),
        )

    trimmed = F.btrim(url, F.lit(" \t\n\r"))
    parts = F.transform(
        F.array(*(F.regexp_extract(trimmed, _URL_PARTS, n) for n in range(1, 6))),
        _normalise_percent_encoding,
    )
    # Pass the parts as a lambda argument so that they are evaluated once, however often they are referenced.
    return F.transform(F.array(parts), build_url)[0]


def bloom_prefilter(
    keys: DataFrame,
    rules: DataFrame,
    n_rules: int,
    columns: Sequence[str] = ("host", "path"),
) -> DataFrame:
    """Return the ``keys`` whose ``columns`` pass a Bloom filter of ``rules``: all matches and a few false positives."""
    n_blocks = min(
        math.ceil(max(n_rules, 1) * BITS_PER_RULE / (64 * len(_BLOOM_WORD_COLUMNS))),
        MAX_BLOCKS,
    )
    hash_cols = {
        "block": F.pmod(F.hash(*columns), F.lit(n_blocks)),
        "hash": F.xxhash64(*columns),
    }
    bits = [
        F.expr(f"shiftleft(1L, int(shiftrightunsigned(hash, {6 * i}) & 63))")
        for i in range(len(_BLOOM_WORD_COLUMNS))
    ]
    blocks = (
        rules.withColumns(hash_cols)
        .groupBy("block")
        .agg(*(F.bit_or(b).alias(w) for w, b in zip(_BLOOM_WORD_COLUMNS, bits)))
    )
    all_bits_set = functools.reduce(
        operator.and_,
        (
            F.col(word).bitwiseAND(bit) != 0
            for word, bit in zip(_BLOOM_WORD_COLUMNS, bits)
        ),
    )
    return (
        keys.withColumns(hash_cols)
        .join(F.broadcast(blocks), "block")
        .where(all_bits_set)
        .select(*keys.columns)
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _normalise_percent_encoding(text: Column) -> Column:
    def normalise_token(token: Column) -> Column:
        decoded = F.char(F.conv(F.substring(token, 2, 2), 16, 10).cast("int"))
        unescaped = F.when(decoded.rlike(f"[{_UNRESERVED}]"), decoded).otherwise(
            F.translate(token, "abcdef", "ABCDEF")
        )
        escaped = F.regexp_replace(F.hex(token), "(..)", "%$1")
        return (
            F.when(token.rlike("^%.."), unescaped)
            .when(token.rlike(f"^[{_LITERAL}]"), token)
            .otherwise(escaped)
        )

    tokens = F.regexp_extract_all(
        text, F.lit(f"(?s)%[0-9A-Fa-f]{{2}}|[{_LITERAL}]+|."), 0
    )
    return F.when(
        text.rlike(f"[^{_LITERAL}]"),
        F.array_join(F.transform(tokens, normalise_token), ""),
    ).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*$", "")
        return (
            F.when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit("/[^/]*"), 0
    )
    resolved = F.aggregate(segments, F.lit(""), apply_segment)
    return F.when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)


def _apply_url_list(
    with_verdicts: DataFrame, pages: DataFrame, listed_urls: DataFrame
) -> DataFrame:
    """Fill in null rule and verdict values for pages found in ``listed_urls``."""
    join_key = canonical_url(F.col("url"))
    match_col = temp_column_name()
    valid_entries = listed_urls.where(F.col("verdict").isin(ALLOW, BLOCK)).select(
        join_key.alias("key"), "verdict"
    )
    url_rules = stage_as_parquet(
        valid_entries.groupBy("key").agg(
            F.bool_or(F.col("verdict") == BLOCK).alias("blocks")
        )
    )
    candidates = bloom_prefilter(
        pages.select(join_key.alias("key")), url_rules, url_rules.count(), ["key"]
    ).distinct()
    rule_match = F.struct(
        F.col("key").alias("rule"),
        F.when(F.col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
    )
    verdicts = stage_as_parquet(
        candidates.join(url_rules.hint("shuffle_hash"), "key").select(
            "key", rule_match.alias(match_col)
        )
    )
    joined = join_lookup(
        with_verdicts, join_key, verdicts, spread_by=F.col("url"), try_broadcast=True
    )
    return joined.withColumns(
        {name: F.coalesce(name, F.col(match_col)[name]) for name in ("rule", "verdict")}
    ).drop(match_col)


def _normalise_rules(rules: DataFrame) -> DataFrame:
    keys = _ascii_lower(F.col("host")).alias("host"), F.coalesce(
        "path", F.lit("")
    ).alias("path")
    valid_rules = rules.where(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return valid_rules.groupBy(*keys).agg(
        F.bool_or(F.col("verdict") == BLOCK).alias("blocks")
    )


def _candidate_rule_keys(
    url_keys: DataFrame, max_labels: int, path_lengths: list[int]
) -> DataFrame:
    hosts = F.array(
        *(
            F.substring_index("key.host", ".", -count)
            for count in range(1, max_labels + 1)
        )
    )
    lengths = F.filter(
        F.lit(path_lengths), lambda length: length <= F.length("key.path")
    )
    paths = F.transform(lengths, lambda length: F.substring("key.path", 1, length))
    return url_keys.withColumn("host", F.explode(F.array_distinct(hosts))).withColumn(
        "path", F.explode(paths)
    )


def _select_best_rules(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    lookup = rules.select(F.struct("host", "path").alias("key"), "blocks")
    joined = join_lookup(
        candidates,
        F.struct("host", "path"),
        lookup.hint("shuffle_hash"),
        F.col("key"),
        try_broadcast=True,
    )
    rule = F.concat("host", "path")
    rule_match = F.struct(
        rule.alias("rule"),
        F.when(F.col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
    )
    best_match = F.max_by(rule_match, F.struct(F.length(rule), F.length("host")))
    return (
        joined.where("blocks IS NOT NULL")
        .groupBy("key")
        .agg(best_match.alias("best"))
        .select("key", "best.*")
    )
