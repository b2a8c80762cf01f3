"""Strategies for linking businesses to pages beyond exact and near-exact name matching."""
