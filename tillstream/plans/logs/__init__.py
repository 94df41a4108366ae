"""Topic log queries and their SQL definitions."""
