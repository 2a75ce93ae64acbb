"""Schemas, readers, writers and persisted tables shared across jobs."""
