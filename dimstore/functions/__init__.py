"""Column expressions: cleaning, typing and calendar arithmetic.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation.
"""
