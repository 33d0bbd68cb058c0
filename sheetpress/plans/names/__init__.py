"""Search for and track respondents by name and other attributes."""
