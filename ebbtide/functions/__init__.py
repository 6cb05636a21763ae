"""Column expressions for dates, numbers, text and geospatial data."""
