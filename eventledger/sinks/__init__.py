"""Record projections and idempotent writers for event tables, files, objects and remote services."""
