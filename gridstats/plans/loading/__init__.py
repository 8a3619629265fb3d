"""Data import and export for files, databases and SQL views."""
