"""Tests for quality counts against a Python reference and for per-group outlier fences."""

import pytest

from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tidelog.llm import queries
from tidelog.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityRules,
    QualitySignal,
    filter_by_quality,
    compute_group_fences,
    evaluate_quality,
)


def make_text_with_symbols(seed, count):
    return "#" * count + prose(seed, 100)


def test_counts_match_reference_for_edge_cases_and_base_rule_boundaries(spark):
    repeated_text = f"{prose(1, 15)} between {prose(1, 15)} "
    texts = [
        prose(2, 19),
        prose(2, 20),
        repeated_text + prose(3, 69),
        repeated_text + prose(3, 68),
        "a " * 8,
        "a " * 9,
    ]
    texts += ["x\n\n \nx\nx \n \nx\r\nx", "<a|b> #1 *&* 5% $"]
    rows = make_edge_case_rows() + list(enumerate(texts, 20))
    verdicts = evaluate_quality(with_conflicting_columns(documents(spark, rows)))
    expected = [(doc_id, *plain.compute_base_counts(text)) for doc_id, text in rows]
    assert [row[-1] for row in expected[-8:-4]] == [True, False, False, True]
    assert_same_rows(verdicts.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert verdicts.filter("kept IS NULL OR base_failed AND kept").isEmpty()


def test_fences_fall_back_from_source_to_language_to_corpus(spark, salted_lookups):
    baseline_rows = [(n, make_text_with_symbols(n, 0), "en", "news") for n in range(60)]
    baseline_rows += [
        (n, make_text_with_symbols(n, 30), "sh", None) for n in range(60, 75)
    ]
    group_keys = [
        ("en", "news"),
        ("sh", None),
        ("sh", "small"),
        ("en", "small"),
        (None, None),
    ]
    probe_rows = [
        (n, make_text_with_symbols(n, 30), *group_key)
        for n, group_key in enumerate(group_keys, 100)
    ]
    docs = with_conflicting_columns(documents(spark, baseline_rows + probe_rows))
    filtered_df = filter_by_quality(docs, QualityRules(min_group_docs=10))
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        filtered_df.select("doc_id"), [(n,) for n in [*range(75), 101, 102]]
    )


@pytest.mark.parametrize("join", ["broadcast", "salted"])
def test_filter_applies_verdicts_without_recomputing_counts(
    spark, request, capsys, join
):
    if join == "salted":
        request.getfixturevalue("salted_lookups")
    baseline_rows = [
        (n, make_text_with_symbols(n, 0), "en", "news") for n in range(100, 130)
    ]
    baseline_rows += [
        (n, make_text_with_symbols(n, 30), "en", "code") for n in range(130, 160)
    ]
    duplicate_rows = [
        (99, make_text_with_symbols(99, 30), "en", source)
        for source in ("news", "code")
    ] * 5
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + baseline_rows + duplicate_rows)
    )
    rules = QualityRules(min_group_docs=10)
    filtered_df = filter_by_quality(docs, rules)
    verdicts = evaluate_quality(docs, rules).filter("kept").collect()
    assert_same_rows(filtered_df.select("doc_id"), [(row.doc_id,) for row in verdicts])
    assert_same_rows(
        filtered_df.filter("doc_id = 99").select("source"), [("code",)] * 5
    )
    filtered_df.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out


def test_signal_equal_to_fence_is_not_an_outlier(spark):
    rules = QualityRules(
        signals=(QualitySignal("symbols", "n_symbols", "n_words", 0.25),),
        fence_spreads=2,
    )
    docs = documents(
        spark, [(n, make_text_with_symbols(n, n if n >= 50 else 0)) for n in range(52)]
    )
    assert_same_rows(
        compute_group_fences(docs, rules).select("fences.symbols.*").distinct(),
        [(None, 0.5)],
    )
    (rejected,) = evaluate_quality(docs, rules).filter("NOT kept").collect()
    assert (rejected.doc_id, rejected.outliers) == (51, ["symbols"])


def test_handles_empty_input_and_empty_text(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
    assert_same_rows(
        evaluate_quality(documents(spark, [(1, "")])).select("kept"), [(False,)]
    )


def test_query_verdicts_match_quality_labels(spark, medium_data):
    verdicts = {
        row.doc_id: row
        for row in queries.quality_rule_verdicts(spark, medium_data).collect()
    }
    for doc_id, text in read_sample_rows(medium_data, "documents", "doc_id", "text"):
        assert verdicts[doc_id][1:7] == plain.compute_base_counts(text)
    labels = read_sample_rows(medium_data, "labels", "doc_id", "quality")
    is_correct = [
        verdicts[n].kept == label for n, label in labels if not verdicts[n].base_failed
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
