"""Validation and cleaning of the marketplace's raw tables."""
