"""Data sources and sinks: schema definitions, readers, stored tables and scratch storage."""
