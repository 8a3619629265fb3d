"""Incremental maintenance of stored tables through batch and streaming jobs."""
