"""Derived tables that are persisted and refreshed by batch jobs."""
