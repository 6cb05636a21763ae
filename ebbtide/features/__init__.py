"""Trailing-window features per seller and cohort."""
