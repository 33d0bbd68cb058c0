"""Data quality checks to run before publishing."""
