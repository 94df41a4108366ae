"""Shopper activity in the shop client: commands, baskets, recommendations and accounts."""
