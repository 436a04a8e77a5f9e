"""The columns that the corpus jobs return, with their types, on the smallest tables."""

from __future__ import annotations

import pytest

from deedflow.llm import jobs

COLUMNS = {
    "group_near_duplicates": "doc_id:bigint fingerprint:string component_id:bigint",
    "predict_languages": "doc_id:bigint held_out:boolean lang_pred:string score:double",
    "pack_sequences": "doc_id:bigint start:bigint length:bigint ids_crc32:bigint doc_tokens:bigint sequence_id:bigint offset:bigint",
    "extract_pages": "page_id:bigint url:string text:string n_chars:bigint",
    "judge_quality": "doc_id:bigint n_words:bigint word_chars:bigint n_symbols:bigint n_dup_lines:bigint n_repeat_words:bigint base_failed:boolean kept:boolean",
    "align_tokenizers": "doc_id:bigint n_a:bigint n_b:bigint n_groups:bigint n_links:bigint n_best:bigint count_sum:bigint groups_sha256:string",
    "deal_shards": "doc_id:bigint size:bigint text_crc32:bigint law:string shard:int slot:bigint grown_shard:int",
    "find_repeated_passages": "doc_id:bigint start:bigint end:bigint of_doc_id:bigint",
    "find_benchmark_leaks": "doc_id:bigint",
    "scan_secrets": "doc_id:bigint number:int length:int finding:string probability:double is_secret:boolean",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_of_corpus_jobs(spark, data_dir, name):
    tables = f"{data_dir}/sf0.001"
    found = getattr(jobs, name)(spark, tables)
    types = {f"{c}:{t}" for c, t in found.dtypes}
    assert set(COLUMNS[name].split()) <= types
    whole = spark.read.parquet(f"{tables}/{'pages' if name == 'extract_pages' else 'documents'}.parquet").count()
    per_document = name not in ("pack_sequences", "find_repeated_passages", "find_benchmark_leaks", "scan_secrets")
    assert found.count() == whole if per_document else found.count() > 0


def test_columns_of_digests(spark):
    runs = jobs.digest_periodic_runs(spark.createDataFrame([(1, "a a a a a a")], "doc_id long, text string"))
    wanted = "doc_id:bigint n_runs:bigint start:bigint length:bigint period:bigint exponent_milli:bigint runs_sha256:string collapsed_sha256:string"
    assert [f"{c}:{t}" for c, t in runs.dtypes] == wanted.split()
    record = '{"prompt": "made up", "response": "for the test"}'
    chats = jobs.chat_digests(spark.createDataFrame([(1, record)], "conv_id long, record string"))
    wanted = "conv_id:bigint n_turns:bigint turns_sha256:string loss_chars:bigint loss_sha256:string formatted_chars:bigint"
    assert [f"{c}:{t}" for c, t in chats.dtypes][:6] == wanted.split()
