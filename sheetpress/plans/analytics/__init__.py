"""Statistics across respondents, territories and years."""
