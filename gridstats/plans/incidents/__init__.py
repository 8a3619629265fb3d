"""Incident cards with their categories and coordinates."""
