"""Incident counts per cell."""
