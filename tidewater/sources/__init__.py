"""Readers and writers: CSV and JSON Lines text, plain text lines, file
listings without contents, and topic transports (Parquet folders or Kafka)."""
