"""Screening of product records against lists of banned terms."""
