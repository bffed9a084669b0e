import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from isopleth.llm.jobs import TOKENIZER_FILE, default_encoder
from isopleth.llm.packing import (
    MIXED_CLASS,
    Piece,
    harmonic_bin_pack,
    pack_sequences,
    explode_pieces,
)
from isopleth.llm.token_files import TokenShard, read_token_files, write_token_files
from isopleth.llm.tokenizing import TextEncoder
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_df, generate_text

DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *((i * 7 % 100, generate_text(i, i * 9)) for i in range(100)),
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder():
    return default_encoder(end_id=2)


@pytest.fixture(scope="module")
def expected():
    """Return the expected (doc_id, token IDs) counts, computed by tokenizing each full text directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    return Counter(
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2))
        for doc_id, text in DOCUMENTS
    )


def unpack_token_ids(token_ids: bytes) -> tuple:
    return tuple(np.frombuffer(token_ids, "<u4").tolist())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \n\t\v\f'sAΣ1.\x01́ ") | st.characters(codec="utf-8")
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected_ids = [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected_ids


def test_encoding_matches_tokenizer_across_code_points(encoder):
    text = " ".join(
        f"{char} {char}{char}. É{char}z, {char}!?" for char in map(chr, range(0x600))
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == [
        *encoder.tokenizer.encode(text).ids,
        2,
    ]


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, expected):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output_dir = tmp_path / "token files"
    shards = write_token_files(
        create_df(session, "documents", DOCUMENTS),
        str(output_dir),
        default_encoder(end_id=2),
    )
    rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert len(shards) > 1
    assert (
        Counter((row.doc_id, unpack_token_ids(row.token_ids)) for row in rows)
        == expected
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in DOCUMENTS if doc_id is not None),
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()

    all_token_ids = np.concatenate(
        [np.memmap(output_dir / f"{shard['name']}.bin", "<u2", "r") for shard in shards]
    )
    assert tuple(all_token_ids.tolist()) == unpack_token_ids(
        b"".join(row.token_ids for row in rows)
    )
    assert (
        np.memmap(output_dir / f"{shards[0]['name']}.idx", "<u8", "r")[-1]
        == shards[1]["base"]
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            create_df(spark, "documents", []),
            str(output_dir),
            default_encoder(end_id=2),
        )


def test_uint32_token_ids_are_written_correctly_after_task_retry(spark, tmp_path):
    class FailOnceEncoder(TextEncoder):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")
            return TextEncoder.encode(self, texts)

    encoder = FailOnceEncoder(tokenizer_path("byte_bpe_50k.json"), end_id=70_000)
    (shard,) = write_token_files(
        create_df(spark, "documents", [(1, "Two  spaces\n")]), str(tmp_path), encoder
    )
    *ids, end_id = TokenShard(str(tmp_path), shard)[0].tolist()
    assert (encoder.tokenizer.decode(ids), end_id, shard["dtype"]) == (
        "Two  spaces\n",
        70_000,
        "<u4",
    )
    assert read_token_files(spark, str(tmp_path)).count() == 1


def test_packed_sequences_contain_every_token_exactly_once(spark, expected):
    packed_df = pack_sequences(
        create_df(spark, "documents", DOCUMENTS), default_encoder(end_id=2)
    ).checkpoint()
    token_counts = Counter()
    sequence_lengths = defaultdict(int)
    for piece in explode_pieces(packed_df).orderBy("sequence_id", "offset").collect():
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        tokens = enumerate(unpack_token_ids(piece.token_ids), piece.start)
        token_counts.update(
            (piece.doc_id, piece.doc_tokens, *token) for token in tokens
        )
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected.elements()
        for token in enumerate(ids)
    )
    assert max(sequence_lengths.values()) == 2048
    assert sum(length < 0.9 * 2048 for length in sequence_lengths.values()) <= 3
    for sequence in packed_df.collect():
        assert len(sequence.token_ids) == 4 * (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 2048
        )


@pytest.mark.parametrize("max_slack, least_fill", [(0, 0.99), (16, 0.98), (2048, 0.75)])
def test_harmonic_bin_of_class_k_contains_k_pieces_of_that_class(max_slack, least_fill):
    lengths = np.random.default_rng(1).lognormal(6.3, 1.2, 4000).astype(int) + 1
    documents = (
        Piece(doc_id, length, 0, np.zeros(length))
        for doc_id, length in enumerate(lengths)
    )
    bins = list(harmonic_bin_pack(documents, 2048, max_slack))
    for size_class, pieces in bins:
        assert sum(len(piece.ids) for piece in pieces) <= 2048
        assert (
            size_class == MIXED_CLASS
            or [2048 // len(piece.ids) for piece in pieces] == [size_class] * size_class
        )
    assert sum(size_class == MIXED_CLASS for size_class, _ in bins) < 0.02 * len(bins)
    assert lengths.sum() > least_fill * 2048 * len(bins)
