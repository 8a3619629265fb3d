"""Readers and writers for Parquet tables, text files, databases and versioned result tables."""
