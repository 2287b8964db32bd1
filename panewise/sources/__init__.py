"""Table readers, log parsers with rejects, and result sinks."""

from panewise.sources.tables import read_table, LOG_TABLES, EVENT_TABLES
from panewise.sources.logs import (
    parse_behavior_log, parse_access_log, parse_order_log,
    behavior_records, behavior_rejects, behavior_rows, access_records, access_rejects,
    order_records, order_rejects,
)

__all__ = [
    "read_table", "LOG_TABLES", "EVENT_TABLES",
    "parse_behavior_log", "parse_access_log", "parse_order_log",
    "behavior_records", "behavior_rejects", "behavior_rows", "access_records", "access_rejects",
    "order_records", "order_rejects",
]
