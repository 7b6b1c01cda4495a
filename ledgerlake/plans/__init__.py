"""Query plans over the landed tables: facts, dimensions, analytics, quality, filings and retrieval."""
