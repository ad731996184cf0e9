"""Damage reports by site, item and vendor."""
