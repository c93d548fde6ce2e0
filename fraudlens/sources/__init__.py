"""Readers and writers for the feeds and the published tables."""

from fraudlens.sources.tables import (
    read_table, read_lookback, read_snapshot, latest_snapshot, read_delimited,
    read_recent_months, read_month_folders, read_jdbc, schema_from_names,
)
from fraudlens.sources.sinks import (
    write_snapshot, write_table, write_jdbc, retention_plan, drop_table_partitions,
)

__all__ = [
    "read_table", "read_lookback", "read_snapshot", "latest_snapshot", "read_delimited",
    "read_recent_months", "read_month_folders", "read_jdbc", "schema_from_names", "write_snapshot",
    "write_table", "write_jdbc", "retention_plan", "drop_table_partitions",
]
