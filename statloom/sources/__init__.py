"""Readers for the landing tables and the documents they contain: HTML, xlsx, CSV, SDMX and JSON."""
