"""Table-level transformations. Each takes DataFrames and returns a DataFrame."""
