"""Metrics for how well predicted probabilities and ratings separate churners from non-churners."""
