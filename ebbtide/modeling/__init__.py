"""Churn model training, validation, tuning and explainability with Spark ML."""
