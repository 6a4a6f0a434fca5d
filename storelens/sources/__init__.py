"""Sources and sinks: base-table scans, JSON-lines ingestion, JDBC, publishing and export."""
