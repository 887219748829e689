"""Data sources and sinks: raw tables, JSON files, the store and databases."""
