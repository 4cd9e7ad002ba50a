"""Structured Streaming versions of CSV ingestion, file discovery and the reports."""
