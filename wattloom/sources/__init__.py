"""Readers for the input tables and landed documents, and the store that jobs publish to."""
