"""Scalar expressions, built as SQL text so that one definition serves DataFrames and SQL alike."""
