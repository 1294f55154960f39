"""Relational operators over DataFrames: facts, splits, statistics, tags,
bias models and merges. Each is a plain function from DataFrames to a
DataFrame built from Spark's own operators."""
