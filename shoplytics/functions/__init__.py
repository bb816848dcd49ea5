"""Reusable ``Column`` expressions; all are Spark built-ins (no Python UDFs)."""

from shoplytics.functions import address, dates, measures, metrics, months

__all__ = ["address", "dates", "measures", "metrics", "months"]
