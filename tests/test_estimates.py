"""Test that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import run_sql, run_sql_as_dicts
from tidelog.functions.times import DAY_MS
from tidelog.operators.bloom import build_bloom_filter, with_membership
from tidelog.plans.blocks.queries import approx_distinct_devices, approx_gap_quantiles
from tidelog.plans.devices.queries import approx_seen_before
from tidelog.plans.words.queries import approx_heavy_words
from tidelog.reports.words import find_heavy_hitters


@pytest.fixture(params=["awkward_data", "medium_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_devices_within_error_bound(spark, data):
    exact = {row[:4]: row[4] for row in run_sql("exact_distinct_devices", data)[1]}
    estimated = {
        row[:4]: row[4] for row in approx_distinct_devices(spark, data).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - count) <= 0.03 * count for group, count in exact.items()
    )


def test_approx_heavy_words_within_error_bound(spark, data):
    daily_counts = defaultdict(Counter)
    for row in run_sql_as_dicts("hourly_word_counts", data):
        daily_counts[row["hour_start"] // DAY_MS * DAY_MS][row["word"]] += row[
            "word_count"
        ]
    reported = {
        (row.day_start, row.word): row
        for row in approx_heavy_words(spark, data).collect()
    }
    for (day, word), row in reported.items():
        assert (
            row.total_words
            == daily_counts[day].total()
            <= 2_000 * daily_counts[day][word]
        )
        assert (
            abs(row.count_estimate - daily_counts[day][word]) <= row.total_words / 4_000
        )
    for day, counts in daily_counts.items():
        total = counts.total()
        assert all(
            (day, word) in reported for word, n in counts.items() if 1_000 * n >= total
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    line = "CASE WHEN id % 1000 = 0 THEN 'heavy' WHEN id % 2100 = 1 THEN 'light' ELSE 'w' || id END"
    lines_df = spark.range(600_000).selectExpr("0L AS event_ms", f"{line} AS line")
    ((_, word, estimate, total),) = find_heavy_hitters(lines_df).collect()
    assert (word, total) == ("heavy", 600_000)
    assert abs(estimate - 600) <= total / 4_000


def test_approx_gap_quantiles_within_rank_error(spark, data):
    gaps = defaultdict(list)
    for event in run_sql_as_dicts("enriched_events", data):
        if event["previous_ms"] is not None:
            gaps[event["record_key"]].append(event["event_ms"] - event["previous_ms"])
    rows = approx_gap_quantiles(spark, data).collect()
    assert {row.record_key: row.gap_count for row in rows} == {
        k: len(v) for k, v in gaps.items()
    }
    for key, count, *estimates in rows:
        sorted_gaps = sorted(gaps[key])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in sorted_gaps
            assert bisect_left(sorted_gaps, estimate) <= (quantile + 0.005) * count
            assert bisect_right(sorted_gaps, estimate) >= (quantile - 0.005) * count


def test_approx_seen_before_has_no_false_negatives_and_few_false_positives(spark, data):
    exact = {row[:2]: row[2] for row in run_sql("exact_seen_before", data)[1]}
    estimated = {row[:2]: row[2] for row in approx_seen_before(spark, data).collect()}
    assert estimated.keys() == exact.keys()
    assert all(estimated[device] for device, seen in exact.items() if seen)
    new_devices = [device for device, seen in exact.items() if not seen]
    assert (
        sum(estimated[device] for device in new_devices) <= 0.02 * len(new_devices) + 5
    )


def test_bloom_filter_scales_with_input_size(spark):
    values_df = spark.range(200_000).withColumn(
        "name", F.concat(F.lit("device-"), "id")
    )
    bloom_filter = build_bloom_filter(values_df.filter("id < 100000"), "name")
    probed_df = with_membership(values_df, "name", bloom_filter, "found")
    hits = dict(
        probed_df.groupBy(F.col("id") < 100_000).agg(F.count_if("found")).collect()
    )
    assert hits[True] == 100_000
    assert hits[False] < 600
