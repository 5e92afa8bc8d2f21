"""Warehouse jobs: silver cleaning, gold publishing, checks, reports, refresh."""
