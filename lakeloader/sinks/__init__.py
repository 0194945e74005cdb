"""Writers of file targets (truncate, append, upsert, partitioned upsert) and file deliveries."""
