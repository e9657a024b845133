"""Sinks for output tables, upserted tables, model metadata and intermediate results."""
