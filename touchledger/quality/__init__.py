"""Data quality checks for the input tables and the stored weights."""
