"""Screening queries and their SQL definitions."""
