"""Payment screening on Spark: decisions, a ledger, window statistics, alerts and analytics."""

__version__ = "0.1.0"
