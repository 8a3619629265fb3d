"""Data quality checks on cards, coordinates and grids, to run before relying on the statistics."""
