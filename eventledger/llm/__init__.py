"""Preparation of language-model training text with Spark: scoring, filtering, de-duplication, tokens and archives."""
