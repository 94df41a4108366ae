"""Order queries and their SQL definitions."""
