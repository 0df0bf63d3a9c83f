"""Tests for identifier detection against reference regexes and for redaction of revealing terms.

All names, addresses and numbers here are synthetic test data.
"""

import math
import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tidelog.llm import identifiers, queries
from tidelog.llm.sanitising import (
    DisclosureRule,
    find_personal_data,
    find_revealing_terms,
    sanitise,
)

EMAIL_ADDRESS = "kim@example.org"
FILLER_ROWS = [(n, f"write to the quay {prose(n, 5)}") for n in range(100, 160)]


def spans_to_tuples(spans):
    return tuple((span.kind, span.start, span.end) for span in spans)


def replaced(spark, texts):
    spans = identifiers.identifier_spans(F.col("text"))
    spans_df = documents(spark, enumerate(texts)).select(
        "doc_id", "text", spans.alias("spans")
    )
    result = identifiers.replace_spans(F.col("text"), F.col("spans")).alias("result")
    return sorted(spans_df.select("doc_id", "text", "spans", result).collect())


def test_spans_match_reference_patterns(spark):
    rng = random.Random(4)
    parts = [
        *"a.@+- (😀",
        "255",
        "256.",
        "1.",
        "007",
        "b.co",
        EMAIL_ADDRESS,
        "4111 1111 1111 1111",
        "+1 555",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1_500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "1.1.1." + "9" * 30,
        "0" * 30 + "1.1.1.1",
    ]
    rows = replaced(spark, texts)
    for row in rows:
        assert list(spans_to_tuples(row.spans)) == plain.find_identifier_spans(
            row.text
        ), row.text
    assert {span.kind for row in rows for span in row.spans} == set(
        identifiers.IDENTIFIER_KINDS
    )


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 200_000,
        "a" * 200_000 + "@",
        "x@y" + ".z" * 50_000,
        f"é {EMAIL_ADDRESS}" * 20_000,
    ]
    results = [row.result for row in replaced(spark, texts)]
    assert results == [*texts[:2], "[EMAIL]", "é [EMAIL]" * 20_000]


def test_overlapping_spans_are_fully_redacted(spark):
    texts = ["😀 root@10.0.0.1\ufeff!", "+1 555 010 10.2.3.4@b.co end"]
    assert [row.result for row in replaced(spark, texts)] == [
        "😀 [EMAIL]\ufeff!",
        "[PHONE][EMAIL] end",
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (None, f"mail {EMAIL_ADDRESS}"),
        *[(20, "at 10.0.0.1 only")] * 5,
    ]
    actual = find_personal_data(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = [
        (doc_id, tuple(plain.find_identifier_spans(text))) for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, spans_to_tuples(row.spans)) for row in actual
    ) == Counter(expected)
    assert Counter(
        (row.doc_id, row.sanitised) for row in actual if not row.spans
    ) == Counter(make_edge_case_rows())


def test_revealing_terms_are_generalised_or_removed(spark, salted_lookups):
    rows = [
        (
            n,
            f"Quandor Zyx {n}: write to {EMAIL_ADDRESS.upper() if n else EMAIL_ADDRESS}",
        )
        for n in range(3)
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, *FILLER_ROWS]))
    result = sanitise(docs)
    assert result.dtypes == docs.dtypes
    # Many documents contain a word with the same prefix as "Quandor"; none does for "Zyx".
    redacted_rows = [(n, f"qua* [REMOVED] {n}: write to [EMAIL]", 34) for n in range(3)]
    expected = [*redacted_rows, *((*row, None) for row in FILLER_ROWS)]
    assert_same_rows(result.select("doc_id", "text", "n_chars"), expected)


def test_disclosure_is_pmi_divided_by_entity_information_content(spark):
    rows = [(n, f"quandor {n} {EMAIL_ADDRESS}") for n in (0, 1, 2, 2)] + [
        (3, "quandor"),
        (4, EMAIL_ADDRESS),
    ]
    terms = find_revealing_terms(
        documents(spark, rows + FILLER_ROWS), DisclosureRule(max_disclosure=0.8)
    )
    mutual_information = math.log2((4 / 66) / (5 / 66 * 5 / 66))
    term_row = terms.filter("term = 'quandor'").first()
    assert term_row.disclosure == pytest.approx(mutual_information / -math.log2(5 / 66))


def test_revealing_term_is_removed_even_where_protected_term_is_absent(spark):
    rows = [(n, f"Glimpox wants vexacin {n}") for n in range(4)] + [
        (9, "write vexacin")
    ]
    rule = DisclosureRule(max_disclosure=0.8, protected_terms=("GLIMPOX",))
    texts = dict(
        sanitise(documents(spark, rows + FILLER_ROWS), rule)
        .select("doc_id", "text")
        .collect()
    )
    assert texts[9] == "write [REMOVED]" and texts[0].startswith("[REMOVED]")


def test_name_near_identifier_in_one_or_two_documents_is_removed_by_default(spark):
    rows = [
        (1, "Zyxwell: write to one@example.org"),
        (2, "write to two@example.org, Jorvath"),
        (3, "Jorvath: two@example.org"),
        *[(4, "Wexcombe: write to 10.0.0.4")] * 2,
        (5, "Fyndale: write to +1 555 010 0005"),
        (6, "write to Fyndale, +1 555 010 0005"),
        (7, "write to Fyndale"),
    ]
    result = sanitise(documents(spark, rows + FILLER_ROWS * 20)).filter("doc_id < 100")
    expected = [
        (1, "[REMOVED]: write to [EMAIL]"),
        (2, "write to [EMAIL], [REMOVED]"),
        (3, "[REMOVED]: [EMAIL]"),
        *[(4, "[REMOVED]: write to [IP]")] * 2,
        (5, "[REMOVED]: write to [PHONE]"),
        (6, "write to [REMOVED], [PHONE]"),
        (7, "write to [REMOVED]"),
    ]
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_rare_term_far_from_identifier_is_flagged_only_on_frequent_cooccurrence(spark):
    gap = "the quay " * 150
    rows = [
        (
            1,
            f"Oxbarrow \0 {gap} Zyxwell one@example.org Jorvath {gap} Ulmstead {gap} Zyxwell",
        )
    ]
    rows += [(n, f"Fyndale {gap * n} {EMAIL_ADDRESS}") for n in (2, 3, 4)]
    terms = {
        row.term
        for row in find_revealing_terms(
            documents(spark, rows + FILLER_ROWS * 20)
        ).collect()
    }
    assert terms >= {"zyxwell", "jorvath", "fyndale"}
    assert not terms & {"oxbarrow", "ulmstead", "the", "quay"}


def test_handles_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_query_on_sample_data(spark, medium_data):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, medium_data).collect()
    }
    for doc_id, text in read_sample_rows(medium_data, "documents", "doc_id", "text"):
        spans, row = plain.find_identifier_spans(text), rows_by_id[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in spans) for kind in identifiers.IDENTIFIER_KINDS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("term")
        ] == serialized_spans
