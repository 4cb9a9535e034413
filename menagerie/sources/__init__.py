"""Data sources and sinks: input tables, the API, landed files and persisted tables."""
