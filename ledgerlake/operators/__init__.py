"""Reusable DataFrame operators: keep-best dedup, merges, quality rules, series windows, text and vector helpers."""
