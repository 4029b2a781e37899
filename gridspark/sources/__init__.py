"""Readers for the landed tables, feeds and documents, and the table sinks."""
