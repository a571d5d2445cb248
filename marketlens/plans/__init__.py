"""Analytical views over the stored bars and news tables."""
