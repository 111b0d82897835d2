"""Lazy ``DataFrame -> DataFrame`` stages over message and event tables."""
