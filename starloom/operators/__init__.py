"""Operators on DataFrames: upserts, integrity checks, extract comparison and top-k."""
