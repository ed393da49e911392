"""pavemap: road-surface analytics on Spark.

Joins OpenStreetMap road exports with paved/unpaved predictions, fuses mapped
and predicted labels, backfills countries without an export, computes
kilometres by surface class per country, audits coverage and exports the
results.  Every job is a DataFrame plan over all countries at once.
"""

__version__ = "0.1.0"
