"""Seller churn analytics on PySpark: cohorts, features, models, scores and monitoring."""

__version__ = "0.1.0"
