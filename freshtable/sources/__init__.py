"""Readers: Parquet tables, change topics (files or Kafka), JDBC tables."""
