"""Twelve synthetic events that cover each history enrichment rule, using one-minute windows."""

from tests.building import Record, document

RESULT_COLUMNS = (
    "log_partition",
    "log_offset",
    "device_count",
    "block_count",
    "last_seen_ms",
)

# Input: partition, offset, event time, block, device and the payload's last-seen time.
# Expected output: device count, block count and enriched last-seen time.
_CASES = [
    (0, 0, 60_000, "A", "d1", None, 0, 0, 0),
    # Counts exclude the current event.
    (0, 1, 70_000, "A", "d1", None, 1, 1, 60_000),
    # A device's first event keeps the last-seen time from its payload.
    (0, 2, 80_000, "A", "d2", 42, 0, 2, 42),
    # Device history carries across blocks, and the last-seen time can be after the event time.
    (0, 3, 65_000, "B", "d1", 99, 2, 0, 70_000),
    (0, 4, 119_999, "A", "d1", None, 3, 3, 65_000),
    # This event opens a new window, which expires the previous one for every device.
    (0, 5, 120_000, "B", "d3", None, 0, 0, 0),
    # Late events in an expired window aren't counted, but still update the last-seen time.
    (0, 6, 110_000, "A", "d1", None, 0, 0, 119_999),
    (0, 7, 111_000, "A", "d1", None, 0, 0, 110_000),
    (0, 8, 125_000, "A", "d1", None, 0, 0, 111_000),
    # Retries are not deduplicated.
    (0, 9, 125_000, "A", "d1", None, 1, 1, 125_000),
    # History and stream time are tracked per partition.
    (1, 0, 61_000, "C", "d1", None, 0, 0, 0),
    (1, 1, 62_000, "C", "d1", None, 1, 1, 61_000),
]

EVENTS = [
    Record(
        partition,
        offset,
        event_ms,
        block,
        document(device, history={"lastSeenTimestamp": last_seen_ms}),
    )
    for partition, offset, event_ms, block, device, last_seen_ms, *_ in _CASES
]
EXPECTED = [(*case[:2], *case[6:]) for case in _CASES]
