"""Maintenance jobs that keep stored tables up to date as new loads arrive."""
