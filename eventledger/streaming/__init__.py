"""Structured Streaming drivers: ingest with checkpoints, de-duplication, and windowed reports."""
