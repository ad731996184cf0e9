"""Source table access, validation and ingestion."""
