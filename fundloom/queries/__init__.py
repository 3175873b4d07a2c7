"""Built-in reports. Each function takes a SparkSession and a warehouse directory and returns a DataFrame.

Reports bind operators to their input tables and default parameters. They never modify the warehouse:
those that load or stream data run on a temporary copy in the shared checkpoint directory.

Each `*_SQL` constant is the equivalent DuckDB reference query, over views named after the tables.
These queries are written for clarity rather than scale, and the tests compare the two results.
"""
