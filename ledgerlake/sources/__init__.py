"""Readers and writers: Parquet, CSV extracts, event topics, versioned tables and catalog tables."""
