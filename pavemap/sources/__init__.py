"""Readers: stored tables, file listings, prediction staging and vector formats."""
