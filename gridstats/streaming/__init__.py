"""Incremental jobs that update stored tables from streams or named batches."""
