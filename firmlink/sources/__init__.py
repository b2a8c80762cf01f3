"""Readers for the source tables and the raw crawl and register files."""
