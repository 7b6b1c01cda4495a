"""Native column expressions: typed parsing, safe arithmetic and text rules."""
