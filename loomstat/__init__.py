"""Garment footprint analytics on Spark.

The package turns delivered garment scoring documents into a keyed documents table,
summarises it into statistics tables, answers lookups, maintains the table from request and
result logs (in batch or as streams), plans scoring campaigns from the garment catalogue and
trains the overall-score regressor.  Every job is a DataFrame plan; Python runs on executors
only for small per-row helpers.
"""

__all__ = ["schemas", "session"]
