"""Spark SQL expressions for the chain's encodings.

Each function takes a SQL expression string, usually a column name, and returns one that uses only
built-in functions, for `selectExpr`, `where` or `spark.sql`. Invalid input evaluates to null and
never raises an error.
"""
