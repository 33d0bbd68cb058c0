"""Materialized derived tables, their refresh jobs and their data quality checks."""
