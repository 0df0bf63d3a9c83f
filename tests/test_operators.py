"""Test late flags, offset filters, range lookups and connected components against plain Python."""

import random
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows, run_sql_as_dicts
from tidelog.operators import broadcasts
from tidelog.operators.components import find_connected_components
from tidelog.operators.lateness import with_late_flag
from tidelog.operators.lookups import lookup_window_counts
from tidelog.plans.blocks.queries import linked_block_groups
from tidelog.sources import offsets
from tidelog.sources.logs import scan_log
from tidelog.sources.offsets import MAX_FILTER_POSITIONS
from tidelog.storage.scratch import stage


@pytest.mark.parametrize(
    ("grace_ms", "broadcast_rows"), [(0, 1_000), (25, 1_000), (20, 0)]
)
def test_late_flag_uses_per_partition_stream_time(
    spark, monkeypatch, grace_ms, broadcast_rows
):
    monkeypatch.setattr(broadcasts, "MAX_SMALL_ROWS", broadcast_rows)
    rng = random.Random(grace_ms)
    rows = [
        (rng.randrange(3), offset, offset - 50 - rng.randrange(60))
        for offset in range(400)
    ]
    expected, stream_times = [], {}
    for partition, offset, event_ms in rows:
        stream_times[partition] = max(event_ms, stream_times.get(partition, event_ms))
        expected.append(
            (offset, event_ms // 10 * 10 + 10 + grace_ms <= stream_times[partition])
        )

    df = spark.createDataFrame(
        rows, "log_partition long, log_offset long, event_ms long"
    )
    assert_same_rows(
        with_late_flag(df, 10, grace_ms).select("log_offset", "overdue"), expected
    )


@pytest.mark.parametrize(
    "partitions", [0, 3, MAX_FILTER_POSITIONS, MAX_FILTER_POSITIONS + 1]
)
def test_offset_filters_split_log_at_read_positions(spark, partitions):
    columns = ("id % 600 AS log_partition", "id div 600 AS log_offset")
    log_df = stage(spark.range(3_000).selectExpr(*columns))
    positions_df = spark.range(partitions).selectExpr(
        "id AS log_partition", "2L AS next_offset"
    )
    consumed = [
        (partition, offset) for partition in range(partitions) for offset in (0, 1)
    ]
    assert_same_rows(offsets.filter_before_positions(log_df, positions_df), consumed)
    assert offsets.filter_from_positions(log_df, positions_df).count() == 3_000 - len(
        consumed
    )


def test_offset_filter_is_pushed_down_to_scan(spark, small_data, capsys):
    positions_df = spark.sql("SELECT 1L AS log_partition, 77L AS next_offset")
    log_df = scan_log(spark, f"{small_data}/text_log.parquet")
    offsets.filter_from_positions(log_df, positions_df).explain("formatted")
    assert "GreaterThanOrEqual(log_offset,77)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "windows", [range(64), range(-700, 700, 3)], ids=["aligned", "wide"]
)
def test_range_lookups_match_brute_force_scan(spark, windows):
    rng = random.Random(2)
    counts = [
        (key, window * 10, rng.randint(1, 4)) for key in ("a", "") for window in windows
    ]
    bounds = range(windows[0] * 10 - 25, windows[-1] * 10 + 25)
    keys = rng.choices(["a", "a", "", "b", None], k=400)
    requests = [(n, key, *rng.choices(bounds, k=2)) for n, key in enumerate(keys)]
    requests.append((400, "a", -(2**60), 2**60))

    expected = []
    for request_id, lookup_key, from_ms, to_ms in requests:
        hits = [
            (n, -ms)
            for key, ms, n in counts
            if key == lookup_key and from_ms <= ms <= to_ms
        ]
        peak = (max(hits)[0], -max(hits)[1]) if hits else (0, None)
        expected.append((request_id, len(hits), sum(n for n, _ in hits), *peak))

    result_df = lookup_window_counts(
        spark.createDataFrame(
            requests, ["request_id", "lookup_key", "from_ms", "to_ms"]
        ),
        spark.createDataFrame(counts, "key string, window_start long, n long"),
        "key",
        "n",
        window_ms=10,
    )
    assert_same_rows(result_df.drop("lookup_key", "from_ms", "to_ms"), expected)


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 560)),
        (7_000, 7_000),
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    expected_star = [(node, 500) for node in (*range(501, 560), 999)]
    assert_same_rows(roots_df, [(node, 0) for node in range(1, 100)] + expected_star)


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_linked_block_groups_match_naive_set_merging(spark, request, data):
    data_dir = request.getfixturevalue(data)
    device_blocks = defaultdict(set)
    for event in run_sql_as_dicts("device_events", data_dir):
        device_blocks[event["device_id"]].add(event["record_key"])
    groups = []
    for blocks in device_blocks.values():
        overlapping = [group for group in groups if group & blocks]
        groups = [group for group in groups if not group & blocks] + [
            blocks.union(*overlapping)
        ]

    expected = [
        (
            block,
            min(group),
            len(group),
            sum(blocks <= group for blocks in device_blocks.values()),
        )
        for group in groups
        for block in group
    ]
    assert_same_rows(linked_block_groups(spark, data_dir), expected)
