"""Shopper queries and their SQL definitions."""
