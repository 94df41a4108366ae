"""Broker metrics and the alerts derived from them."""
