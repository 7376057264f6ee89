"""Readers for tables and raw text files, and the store that jobs publish to."""
