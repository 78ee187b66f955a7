"""Writers: bucketed Parquet targets, rejects tables and JDBC upserts."""
