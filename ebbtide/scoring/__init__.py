"""Converts churn probabilities to scores, ratings and calibrated probabilities."""
