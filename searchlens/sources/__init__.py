"""Reading session tables and choosing which shards and sessions a report uses."""

from searchlens.sources.sessions import (
    exclude_network,
    filter_hostname,
    read_sessions,
    read_table,
    scan_shard_date,
    scan_trailing_days,
    shard_suffix,
    trailing_shard_suffix,
    union_sessions,
)

__all__ = [
    "exclude_network",
    "filter_hostname",
    "read_sessions",
    "read_table",
    "scan_shard_date",
    "scan_trailing_days",
    "shard_suffix",
    "trailing_shard_suffix",
    "union_sessions",
]
