"""Catalog queries and their SQL definitions."""
