"""Batch jobs that update a table directory by validating input, merging it and publishing the result."""
