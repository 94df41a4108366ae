"""Search queries and their SQL definitions."""
