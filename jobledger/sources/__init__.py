"""Input readers with explicit schemas, and output tables with atomic replace and append."""
