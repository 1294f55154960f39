"""cinemetric: ratings analytics on Spark.

Load rating logs and a movie catalogue, clean and merge them, make a
repeatable stratified holdout split with no cold-start rows, profile ratings
by genre, title and year, and fit, tune and evaluate regularized movie and
user bias models. Every job is a plain function over DataFrames.
"""

__version__ = "0.1.0"
