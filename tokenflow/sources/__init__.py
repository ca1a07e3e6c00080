"""Raw table schemas, readers, cleaning rules, ingestion and upserts."""
