"""Readers and parsers for landed tables and vendor payloads."""
