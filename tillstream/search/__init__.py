"""Document indexing and batch full-text search."""
