"""Time helpers that use epoch milliseconds, so results don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def window_start(window_ms: int, time_ms: Column | str = "event_ms") -> Column:
    """Return the start of the epoch-aligned tumbling window that contains `time_ms`."""
    if window_ms <= 0:
        raise ValueError(f"a window must be longer than 0 ms, not {window_ms}")
    time_col = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    return time_col - F.pmod(time_col, F.lit(window_ms))


def window_index(window_ms: int, time_ms: Column | str = "event_ms") -> Column:
    """Return the index of the window that contains `time_ms`; window 0 starts at the epoch."""
    return F.call_function("div", window_start(window_ms, time_ms), F.lit(window_ms))


def watermark_shift_ms(window_ms: int = 1) -> int:
    """Return the shift to add to watermarked timestamps: about 100,000 years, in whole windows.

    Spark's watermark starts at the epoch, so it would otherwise drop all records from before 1970.
    """
    return 36_500_000 * DAY_MS // window_ms * window_ms
