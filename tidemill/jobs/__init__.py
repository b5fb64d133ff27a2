"""Built-in jobs, grouped by dataset.

A job is a function that takes a SparkSession and the input data directory and returns a
DataFrame. Its keyword arguments are also its command-line options; see ``python -m tidemill``.
"""
