"""Relational operators of the road-surface jobs (DataFrame -> DataFrame)."""
