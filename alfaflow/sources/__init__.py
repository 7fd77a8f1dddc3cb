"""Sources and sinks: raw tables, landing, dated snapshots, JSON Lines,
table writes and append-only logs."""

from alfaflow.sources.tables import (
    TableSource,
    append_log,
    replace_table,
    replace_table_clustered,
    table_volumes,
)

__all__ = [
    "TableSource",
    "append_log",
    "replace_table",
    "replace_table_clustered",
    "table_volumes",
]
