"""CSV ingestion into the warehouse: raw loads, typed loads, quarantining and upserts."""
