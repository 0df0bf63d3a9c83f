"""Test each named query against its reference SQL."""

from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql
from tidelog.plans.catalog import has_sql, discover_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]

# Physical operators that compare every pair of rows or run Python code outside the JVM.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_on_edge_cases_with_forced_skew_handling(
    spark, awkward_data, tiny_slices, name, capsys
):
    result_df = QUERIES[name](spark, awkward_data)
    assert (
        assert_matches_sql(result_df, name, awkward_data) > 0
    ), "the data must exercise the query"

    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name",
    [
        "word_tokens",
        "word_count_windowed",
        "word_count_running_total",
        "document_word_count",
        "stream_word_count_windowed",
        "device_ingest",
        "device_history",
        "device_export",
        "event_history_by_user",
        "stream_device_history",
        "last_seen_asof_join",
        "window_count_join",
        "collect_list_windowed",
        "block_count_lookup",
    ],
)
def test_query_on_sample_data(spark, small_data, name):
    assert_matches_sql(QUERIES[name](spark, small_data), name, small_data)


@pytest.mark.parametrize(
    "name",
    [
        "word_count_merge",
        "word_count_lookup",
        "stream_word_count_resume",
        "device_quarantine",
        "device_tap",
        "device_history_incremental",
        "open_window_scan",
        "stream_device_reingest",
        "retention_tradeoff",
        "silent_devices",
    ],
)
def test_query_on_empty_data(spark, empty_data, name):
    assert_matches_sql(QUERIES[name](spark, empty_data), name, empty_data)


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert all(
        query.__doc__ and f"`{name}`" in docs_text for name, query in QUERIES.items()
    )
