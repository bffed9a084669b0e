import hashlib

import pytest

import corpus_pipeline
from isopleth.llm import jobs
from isopleth.session import stage_as_parquet
from isopleth.specs import load_sql_spec
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    generate_text,
    run_sql,
    write_corpus,
)
from tests.support import assert_tables_equal, get_test_data_dir

EXPECTED_SCHEMAS = {
    jobs.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    jobs.benchmark_overlap: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string",
    jobs.token_file_index: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    jobs.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    jobs.packed_pieces: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint",
    jobs.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    jobs.secret_findings: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    jobs.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    jobs.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    corpus_pipeline.run: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint",
}


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS)
def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, job):
    result = job(spark, write_corpus(tmp_path))
    assert result.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[job]}")
    assert result.collect() == []


@pytest.mark.parametrize("job", [job for job in EXPECTED_SCHEMAS if load_sql_spec(job)])
def test_job_matches_sql_spec(spark, job):
    assert_tables_equal(
        job(spark, get_test_data_dir("sf0.01")),
        run_sql(load_sql_spec(job), get_test_data_dir("sf0.01")),
    )


def test_secret_findings_report_type_and_offsets(spark, tmp_path):
    # The credential is synthetic.
    (row,) = jobs.secret_findings(
        spark, write_corpus(tmp_path, documents=[(7, "ß token=" + "1f" * 16)])
    ).collect()
    assert row[:6] == (
        7,
        1,
        0,
        1,
        hashlib.sha256(b"assign:2:40,hex:8:40").hexdigest(),
        "assign:2:40,hex:8:40",
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The spam and the password are synthetic.
    clean_rows = [(i, generate_text(500 + i, 300)) for i in range(40)]
    spam_rows = [
        (100 + i, generate_text(i, 50).replace(" ", "$$$ ")) for i in range(20)
    ]
    dirty_rows = [
        (200, clean_rows[0][1]),
        (201, clean_rows[1][1].replace(" ", "\n")),
        (202, f"{generate_text(600, 100)} {generate_text(601, 12)}"),
        (203, f"{generate_text(602, 100)} password=made-up-1234"),
    ]
    rows = clean_rows + spam_rows + dirty_rows + EDGE_CASE_DOCUMENTS
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in clean_rows[:30] + spam_rows[:15]
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, generate_text(601, 12))]
    )

    docs, dropped_ids_by_stage = create_df(spark, "documents", rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, stage_as_parquet(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        input_ids, output_ids = (
            {row.doc_id for row in df.select("doc_id").collect()}
            for df in (input_docs, docs)
        )
        dropped_ids_by_stage.append((input_ids - output_ids) & set(range(1000)))
    assert dropped_ids_by_stage == [
        {doc_id for doc_id, _ in spam_rows},
        {200, 201},
        {202},
        set(),
    ]
    masked_row = docs.where("doc_id = 203").first()
    assert (
        masked_row.text == f"{generate_text(602, 100)} [SECRET]"
        and masked_row.n_chars == len(masked_row.text)
    )

    first_pieces = corpus_pipeline.run(spark, data_dir).where("start = 0")
    assert sorted(map(str, first_pieces.select("doc_id").collect())) == sorted(
        map(str, docs.select("doc_id").collect())
    )
