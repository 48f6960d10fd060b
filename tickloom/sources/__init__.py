"""Data sources and sinks: datasets, topics, tables, the schema registry and metadata."""
