"""Column lists that identify and order the records of a log."""

# Uniquely identifies a record within one log.
POSITION_COLUMNS = ("log_partition", "log_offset")

# Offsets order records only within a partition. These columns give a total order across partitions.
TIME_ORDER_COLUMNS = ("event_ms", *POSITION_COLUMNS)

# All record columns except the value.
ENVELOPE_COLUMNS = ("log_offset", "log_partition", "topic", "record_ts", "record_key")

LOG_COLUMNS = (*ENVELOPE_COLUMNS, "record_value")
