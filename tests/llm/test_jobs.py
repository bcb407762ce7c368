"""Output schema tests for every job, and an end-to-end pipeline test."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from parcelvault.llm import queries
from parcelvault.sources.scratch import pin
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EXTENDED_EDGE_CASE_DOCUMENTS,
    create_corpus_df,
    write_corpus,
)
from tests.support import collect_sorted

PREDICTIONS_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
EXPECTED_LEADING_COLUMNS = {
    corpus_pipeline.run: PIECES_SCHEMA,
    queries.line_frequency_rules: "doc_id bigint, n_words bigint, word_chars bigint",
    queries.lattice_likelihood: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    queries.packed_pieces: PIECES_SCHEMA,
    queries.quality_predictions: PREDICTIONS_SCHEMA,
    queries.source_mix: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    ),
    queries.language_predictions: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.embedding_duplicates: (
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    ),
    queries.simhash_duplicates: "doc_id bigint, fingerprint string, component_id bigint",
    queries.secret_findings: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "spans string"
    ),
    queries.toxicity_predictions: PREDICTIONS_SCHEMA,
}


@pytest.fixture(scope="module")
def results(spark, odd_corpus, empty_corpus):
    """Run every job on both corpora concurrently, since a single job leaves most cores idle."""

    def run_job(job, corpus_dir):
        result_df = job(spark, corpus_dir)
        return ", ".join(map(" ".join, result_df.dtypes)), collect_sorted(result_df)

    with ThreadPoolExecutor(4) as pool:
        corpus_dirs = (odd_corpus, empty_corpus)
        return {
            job: [pool.submit(run_job, job, path) for path in corpus_dirs]
            for job in EXPECTED_LEADING_COLUMNS
        }


@pytest.mark.parametrize("job", EXPECTED_LEADING_COLUMNS, ids=lambda job: job.__name__)
def test_job_returns_expected_schema_for_edge_case_and_empty_inputs(results, job):
    (edge_case_schema, edge_case_rows), (empty_schema, empty_rows) = (
        future.result() for future in results[job]
    )
    assert (
        edge_case_schema.startswith(EXPECTED_LEADING_COLUMNS[job])
        and empty_schema == edge_case_schema
    )
    assert edge_case_rows and not empty_rows
    if job not in (corpus_pipeline.run, queries.embedding_duplicates):
        assert {row[0] for row in edge_case_rows} == {
            row[0] for row in EDGE_CASE_DOCUMENTS
        }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_returns_subset_of_edge_case_rows(
    spark, odd_corpus, name, stage
):
    docs_df = pin(create_corpus_df(spark, EXTENDED_EDGE_CASE_DOCUMENTS))
    output_df = stage(spark, docs_df, odd_corpus)
    assert output_df.dtypes == docs_df.dtypes, name
    assert set() < set(collect_sorted(output_df)) <= set(collect_sorted(docs_df))


def test_pipeline_filters_deduplicates_upsamples_and_redacts(
    spark, delivered, tmp_path, tokenizer_dir
):
    docs = collect_sorted(pq.read_table(f"{delivered}/documents.parquet"))
    labels = collect_sorted(pq.read_table(f"{delivered}/labels.parquet"))
    texts_by_id = {row[0]: row[1] for row in docs}
    low_quality_ids = {doc_id for doc_id, quality, _ in labels if quality == 0}
    high_quality_texts = [
        texts_by_id[doc_id] for doc_id, quality, _ in labels if quality == 1
    ]
    first, second, third = sorted(set(high_quality_texts), key=len)[-3:]

    # The injected documents form a small source, which is upsampled to two epochs.
    # The password is a fake test value.
    secret_text = f"{second[:2000]} password=Zq81madeUP7xk {third[:2000]}"
    injected_texts = {
        10**9: first,
        10**9 + 1: f"{first} edited",
        10**9 + 2: secret_text,
    }
    docs += [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_texts.items()
    ]
    pieces_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    )

    packed_ids = {doc_id for (doc_id,) in collect_sorted(pieces_df.select("doc_id"))}
    assert len(packed_ids & low_quality_ids) <= 0.1 * len(low_quality_ids) and len(
        packed_ids
    ) > 0.6 * len(docs)
    assert packed_ids & set(injected_texts) == {10**9 + 2}
    redacted_pieces = collect_sorted(
        pieces_df.where(f"doc_id = {10**9 + 2}").select("start", "token_ids")
    )
    assert redacted_pieces[0::2] == redacted_pieces[1::2]
    *token_ids, end_token_id = np.frombuffer(
        b"".join(id_bytes for _, id_bytes in redacted_pieces[0::2]), "<u4"
    ).tolist()
    text = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json")).decode(
        token_ids
    )
    assert (text, end_token_id) == (
        secret_text.replace("Zq81madeUP7xk", "[REDACTED]"),
        1,
    )
