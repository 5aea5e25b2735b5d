"""Domain-agnostic DataFrame operators: validation, deduplication, joins and upserts."""
