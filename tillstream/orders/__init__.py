"""Orders: parsing, totals, the archive, sales reports and demand models."""
