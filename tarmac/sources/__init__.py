"""Data sources and sinks: broker, lake, store, database and JSON documents."""
