"""Data sources and sinks: table schemas, readers, writers and stored tables."""
