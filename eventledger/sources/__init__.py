"""Readers for message logs and stored tables, batch and stream, always with a declared schema."""
