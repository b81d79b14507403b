"""Sources and sinks: declared-schema readers and table writers."""

from sparetrace.sources.readers import read_csv_table, read_seed_list, read_table

__all__ = ["read_table", "read_csv_table", "read_seed_list"]
