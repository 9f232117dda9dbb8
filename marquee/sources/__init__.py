"""Data sources and sinks: table schemas, table storage and raw text feeds."""
