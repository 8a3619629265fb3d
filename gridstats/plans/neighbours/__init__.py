"""Neighbour graphs and spatial weights."""
