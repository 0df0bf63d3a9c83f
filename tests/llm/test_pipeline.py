"""End-to-end tests for the corpus pipeline. The documents and email address are synthetic."""

from hashlib import sha256

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)
from tidelog.storage.scratch import stage

BENCHMARK_TEXT = prose(99, 30)


def write_corpus_dir(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = table(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = prose(1, 100)
    pii_template = prose(2, 100) + " {}"
    low_quality = prose(3, 100).replace(" ", " | ")
    contaminated = f"{prose(4, 100)} {BENCHMARK_TEXT}"
    texts = [
        clean,
        low_quality,
        clean.replace(" ", "\n", 1),
        contaminated,
        pii_template.format("kim@example.org"),
    ]
    result_df = corpus_pipeline.run(
        spark, write_corpus_dir(spark, tmp_path, enumerate(texts))
    )
    expected = {0: clean, 4: pii_template.format("[EMAIL]")}
    digests = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in expected.items()
    ]
    assert_same_rows(result_df.select("doc_id", "decoded_sha256"), digests)


@pytest.mark.parametrize(("number", "rows_kept"), [*enumerate([8, 13, 17, 17, 17])])
def test_stage_handles_edge_case_rows_with_extra_columns(
    spark, tmp_path, number, rows_kept
):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    result_df = stage(
        corpus_pipeline.STAGES[number][1](
            spark, docs_df, write_corpus_dir(spark, tmp_path, [])
        )
    )
    assert result_df.count() == rows_kept
    assert (
        result_df.dtypes == docs_df.dtypes or number == len(corpus_pipeline.STAGES) - 1
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_dir(spark, tmp_path, [])).collect()
        == []
    )
