"""The product catalog: listings, uploaded files, price history and categories."""
