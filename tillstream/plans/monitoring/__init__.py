"""Monitoring queries and their SQL definitions."""
