"""Data profiling of the raw tables and the inactivity analysis behind the churn definition."""
