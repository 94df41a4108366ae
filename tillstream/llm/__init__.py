"""Prepare text for language-model training: extract, label, deduplicate, mix, pack and archive.

Nothing else in tillstream depends on this package.
"""
