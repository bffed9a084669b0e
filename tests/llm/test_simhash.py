import random
from collections import Counter

import numpy as np
import pytest

from isopleth.llm import hamming
from isopleth.llm.components import connected_components
from isopleth.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    create_df,
    reference_simhash_groups,
    reference_simhash,
    generate_text,
)

DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *((i, generate_text(100 + i, 80)) for i in range(20)),
    *((100 + i, f"{generate_text(50, 600)} edit{i}") for i in range(30)),
    *((200 + i, generate_text(51, 90).upper()) for i in range(30)),
    (None, generate_text(51, 90)),
]


@pytest.fixture(scope="module")
def expected():
    """Return the expected (doc_id, unsigned fingerprint, component_id) for each row."""
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in DOCUMENTS]
    groups = reference_simhash_groups((fingerprint for _, fingerprint in rows), 4)
    ids_by_group = {
        group: [i for i, fingerprint in rows if fingerprint in group and i is not None]
        for group in groups.values()
    }
    return [
        (doc_id, fingerprint, min(ids_by_group[groups[fingerprint]], default=None))
        for doc_id, fingerprint in rows
    ]


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate fingerprints by random walks, with steps both within and beyond the Hamming distance threshold."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 5, 5, 6, 30]))
        )
        fingerprints.append(rng.choice(fingerprints[-20:]) ^ flip_mask)
    return sorted(set(fingerprints))


def test_near_duplicate_groups_match_brute_force(spark, expected):
    rows = near_duplicate_groups(create_df(spark, "documents", DOCUMENTS)).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in rows
    ) == Counter(expected)
    assert sum(row.component_id == 100 for row in rows) == 30


def test_drop_near_duplicates_keeps_one_row_per_group(
    spark, expected, nothing_is_small
):
    docs = create_df(spark, "documents", DOCUMENTS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    groups = reference_simhash_groups(
        (fingerprint for _, fingerprint, _ in expected), 4
    )
    canonical_ids = {
        groups[fingerprint]: component_id for _, fingerprint, component_id in expected
    }
    assert collect_row_counts(deduplicated_df, "doc_id", "key") == Counter(
        (doc_id, "theirs") for doc_id in canonical_ids.values()
    )


@pytest.mark.parametrize("max_distance", [0, 2, 4, 7])
def test_trie_traversal_clusters_all_pairs_within_max_distance(max_distance):
    fingerprints = make_clustered_fingerprints(max_distance, 800)
    labels = hamming.cluster_subtrees(
        np.array(fingerprints, np.uint64),
        np.array([0, len(fingerprints)]),
        max_distance,
    )
    groups = reference_simhash_groups(fingerprints, max_distance)
    assert [fingerprints[label] for label in labels] == [
        min(groups[fingerprint]) for fingerprint in fingerprints
    ]


def test_oversized_subtrees_and_extra_blocks_preserve_components(spark, monkeypatch):
    monkeypatch.setattr(hamming, "SUBTREE_SIZE", 1)
    fingerprints = (
        np.array(make_clustered_fingerprints(5, 4200), np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    roots = dict(
        connected_components(hamming.hamming_links(fingerprints_df, 4)).collect()
    )
    groups = reference_simhash_groups(fingerprints, 4)
    assert [roots.get(value, value) for value in fingerprints] == [
        min(groups[value]) for value in fingerprints
    ]
