"""DataFrame operators: records, ordering, batching, lookup, upsert, sketches."""
