"""Sources and sinks: explicit schemas, raw readers, materialised tables."""

from tonefield.sources.tables import materialize, read_csv, read_raw, write_csv, write_table

__all__ = ["materialize", "read_csv", "read_raw", "write_csv", "write_table"]
