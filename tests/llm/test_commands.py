"""Test that each CLI command passes its options to the operator and writes the result. All texts and the password are synthetic."""

import os

import pytest

from isopleth.llm.cli import main
from isopleth.llm.token_files import read_token_files
from tests.llm.corpus import generate_text, write_corpus
from tests.support import collect_column

TEXTS = ["red green blue", "blue green red", "say red green password=made-up-1234"]


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, *options, table="documents", **rows_by_table):
        write_corpus(tmp_path, **{"documents": list(enumerate(TEXTS))} | rows_by_table)
        main(
            [
                command,
                f"{tmp_path}/{table}.parquet",
                f"{tmp_path}/out",
                *map(str, options),
            ]
        )
        output_dir = f"{tmp_path}/out"
        return (
            read_token_files(spark, output_dir)
            if command == "tokenize"
            else spark.read.parquet(output_dir)
        )

    return run_command


@pytest.fixture
def encoding():
    return (
        "--tokenizer",
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        "--end-id",
        50256,
    )


def collect_remaining_words(df):
    return [text.split() for text in collect_column(df, "text", "doc_id")]


def test_keep_good_without_labels_drops_all_documents_at_high_threshold(run, tmp_path):
    assert run(
        "keep-good", "--labels", tmp_path / "labels.parquet", "--min-score", 0.6
    ).isEmpty()


def test_dedup_with_single_word_shingles_ignores_word_order(run):
    assert collect_column(run("dedup", "--shingle-words", 1), "doc_id", "doc_id") == [
        0,
        2,
    ]


def test_cut_repeats_removes_repeated_passages(run):
    expected = [["blue"], ["blue", "green", "red"], ["say", "password=made-up-1234"]]
    assert collect_remaining_words(run("cut-repeats", "--window-words", 2)) == expected


def test_decontaminate_removes_benchmark_passages(run, tmp_path):
    result = run(
        "decontaminate",
        "--benchmark",
        tmp_path / "benchmark.parquet",
        "--cut",
        benchmark=[(1, "Green red")],
    )
    assert collect_remaining_words(result) == [
        TEXTS[0].split(),
        ["blue"],
        TEXTS[2].split(),
    ]


def test_mask_secrets_uses_custom_mask(run):
    assert collect_column(run("mask-secrets", "--mask", "*"), "text", "doc_id") == [
        *TEXTS[:2],
        "say red green *",
    ]


def test_label_languages_predicts_missing_languages(run):
    syllables = {"aa": "ta ne ri so lu", "bb": "kux zog vyp qib"}
    labelled_rows = [
        (doc_id, generate_text(doc_id, 200, syllables[lang]), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 10)
    ]
    result = run(
        "label-languages",
        documents=[*labelled_rows, (99, generate_text(99, 200, syllables["bb"]))],
    )
    assert collect_column(result.where("lang IS NULL"), "lang_pred") == ["bb"]


def test_judge_urls_applies_rules_table(spark, run, tmp_path):
    spark.sql(
        "SELECT 'allow' AS verdict, 'example.org' AS host, '/' AS path"
    ).write.parquet(f"{tmp_path}/rules")
    pages = [(1, "https://www.example.org/a"), (2, "https://example.com/a")]
    result = run(
        "judge-urls",
        "--rules",
        tmp_path / "rules",
        "--default",
        "block",
        table="pages",
        pages=pages,
    )
    assert collect_column(result, "verdict", "page_id") == ["allow", "block"]


def test_search_returns_nearest_neighbours(run, tmp_path):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.2]), (3, [0.0, 1.0])]
    result = run(
        "search",
        "--queries",
        tmp_path / "embeddings.parquet",
        "-k",
        1,
        table="embeddings",
        embeddings=rows,
    )
    assert collect_column(result, "vec_id", "query_id") == [2, 1, 2]


def test_pack_fills_sequences_to_capacity(run, encoding):
    result = run(
        "pack", *encoding, "--capacity", 4, documents=list(enumerate(TEXTS[:2]))
    )
    assert collect_column(result, "n_tokens") == [4, 4]


def test_tokenize_writes_token_files_and_refuses_to_overwrite(run, encoding):
    assert collect_column(run("tokenize", *encoding), "start", "doc_id") == [0, 4, 8]
    with pytest.raises(SystemExit):
        run("tokenize", *encoding)
