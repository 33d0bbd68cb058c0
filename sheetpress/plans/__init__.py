"""Jobs and queries, grouped by topic.

A query takes a SparkSession and the input table directory, and returns a DataFrame. Queries that write
data also take an ``output`` directory, which defaults to a new one in the cluster's shared folder. A ``.sql``
file named after a query holds its DuckDB reference implementation; the tests compare the two results.
"""
