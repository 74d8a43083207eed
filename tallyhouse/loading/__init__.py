"""CSV ingestion into typed tables, and order loading with accounting rules enforced."""
