"""Operators that prepare a text corpus for training language models.

Most modules implement one job: a DataFrame operator, followed by a query that applies it to the tables in a
folder. The remaining modules provide shared helpers. Nothing else in the library depends on this package.
"""
