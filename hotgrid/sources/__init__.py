"""Readers and writers: the raw feed, stage tables, the log and run artifacts."""

from hotgrid.sources.tables import (
    INCIDENT_SOURCE_COLUMNS,
    append_log,
    export_log_csv,
    read_incidents,
    read_stage,
    read_table,
    table_path,
    write_json,
    write_stage,
)

__all__ = [
    "INCIDENT_SOURCE_COLUMNS",
    "append_log",
    "export_log_csv",
    "read_incidents",
    "read_stage",
    "read_table",
    "table_path",
    "write_json",
    "write_stage",
]
