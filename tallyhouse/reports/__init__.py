"""Read-only reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Results are unordered. Where order matters, it is a column: ``place``, a rank or a page number.
"""
