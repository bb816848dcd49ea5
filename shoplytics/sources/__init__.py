"""Sources (raw tables, CSV feeds) and sinks (published tables, CSV exports)."""
